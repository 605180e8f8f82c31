import random
from collections import Counter, defaultdict

from eventlens.operators.patterns import (
    get_latest_rules,
    match_patterns,
    get_rule_history,
)
from tests.compare import to_multiset

ITEMS_SCHEMA = "seq int, color string, shape string"
RULES_SCHEMA = "seq int, rule_name string, first string, second string"


def matches(items_df, rules) -> Counter:
    matches_df = match_patterns(items_df, rules, ["color"], "seq", "shape")
    return to_multiset(
        matches_df.selectExpr(
            "rule_name", "first.seq AS opened", "second.seq AS closed"
        )
    )


def test_item_completes_all_partial_matches_for_its_key(table):
    shapes_by_color = {
        "blue": "rectangle circle circle square rectangle triangle",
        "red": "rectangle circle rectangle triangle rectangle",
    }
    items = [
        (color, shape)
        for color in shapes_by_color
        for shape in shapes_by_color[color].split()
    ]
    rule_versions_df = table(
        RULES_SCHEMA, (98, "r", "circle", "square"), (99, "r", "rectangle", "triangle")
    )
    assert matches(
        table(ITEMS_SCHEMA, *((seq, *item) for seq, item in enumerate(items))),
        get_latest_rules(rule_versions_df, "seq", "first", "second"),
    ) == Counter([("r", 0, 5), ("r", 4, 5), ("r", 6, 9), ("r", 8, 9)])


def test_versioned_rules_match_reference_implementation(table):
    rng = random.Random(3)
    shapes = ["a", "b", "c", None]
    items = [(seq, rng.choice("xxxy"), rng.choice(shapes)) for seq in range(300)]
    rule_versions = {
        seq: (rng.choice("pq"), *rng.choices(shapes, k=2)) for seq in range(5, 300, 15)
    }

    active_rules = {}
    partial_matches = defaultdict(list)
    expected = Counter()
    for seq, color, shape in items:
        if seq in rule_versions:
            active_rules[rule_versions[seq][0]] = rule_versions[seq][1:]
        for name, (first, second) in active_rules.items():
            if shape and shape == second:
                expected.update(
                    (name, start_seq, seq)
                    for start_seq in partial_matches.pop((name, color), [])
                )
            if shape and shape == first:
                partial_matches[name, color].append(seq)

    rule_versions_df = table(
        RULES_SCHEMA, *((seq, *version) for seq, version in rule_versions.items())
    )
    rule_history = get_rule_history(rule_versions_df, "seq", "first", "second")
    assert matches(table(ITEMS_SCHEMA, *items), rule_history) == expected
