import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, struct

from eventlens.operators.changelog import (
    TableAggregate,
    changelog,
    top_n_of,
    sum_of,
    weighted_average_of,
)
from eventlens.operators.measures import Max, Min
from tests.compare import to_multiset


@pytest.fixture
def log_of(table):
    orders_df = table(
        "seq int, region string, price double, quantity bigint",
        (0, "FRANCE", 1000.0, 1),
        (1, "US", 50.0, 3),
        (2, "FRANCE", 190.0, 5),
        (3, "CHINA", 1000.0, 6),
    )

    def collect_changelog(aggregate, **options):
        rows = sorted(
            to_multiset(
                changelog(orders_df, ["region"], ["seq"], aggregate, **options)
            ).elements()
        )
        return [("+" if is_add else "-", *fields) for _, is_add, *fields in rows]

    return collect_changelog


@pytest.mark.parametrize(
    ("aggregate", "updated"),
    [
        (lambda: sum_of("price", "revenue"), 1190),
        (lambda: weighted_average_of("price", "quantity", "average"), 325),
    ],
)
def test_update_emits_retraction_and_add(log_of, aggregate, updated):
    assert log_of(aggregate()) == [
        ("+", "FRANCE", 1000),
        ("+", "US", 50),
        ("-", "FRANCE", 1000),
        ("+", "FRANCE", updated),
        ("+", "CHINA", 1000),
    ]


def test_top_n_emits_all_ranks_when_only_changes_is_false(log_of):
    assert log_of(top_n_of("price", 2, "price", "rank"), only_changes=False) == [
        ("+", "FRANCE", 1, 1000),
        ("+", "US", 1, 50),
        ("-", "FRANCE", 1, 1000),
        ("+", "FRANCE", 1, 1000),
        ("+", "FRANCE", 2, 190),
        ("+", "CHINA", 1, 1000),
    ]


def test_top_n_emits_only_changed_ranks_by_default(log_of):
    assert log_of(top_n_of("price", 2, "price", "rank")) == [
        ("+", "FRANCE", 1, 1000),
        ("+", "US", 1, 50),
        ("+", "FRANCE", 2, 190),
        ("+", "CHINA", 1, 1000),
    ]


def test_custom_aggregate_can_emit_multiple_rows(log_of):
    def build_min_max_rows(values):
        return array(
            *(struct(lit(k).alias("kind"), v.alias("price")) for k, v in values.items())
        )

    price_range = TableAggregate(
        {"low": Min("price"), "high": Max("price")}, build_min_max_rows
    )
    assert [entry for entry in log_of(price_range) if entry[1] == "FRANCE"] == [
        ("+", "FRANCE", "high", 1000),
        ("+", "FRANCE", "low", 1000),
        ("-", "FRANCE", "low", 1000),
        ("+", "FRANCE", "low", 190),
    ]


def test_retractions_match_adds_exactly_across_segments(spark):
    df = spark.range(1, 2001).withColumn("price", col("id") / 100)
    changelog_df = changelog(df, [], ["id"], sum_of("price", "total"))
    adds, retractions = (
        to_multiset(changelog_df.filter(cond).select("total"))
        for cond in ("is_add", "NOT is_add")
    )
    assert not retractions - adds
    assert adds - retractions == Counter([(20010.0,)])


def test_retractions_match_adds_exactly_at_any_magnitude(table):
    rng = random.Random(3)
    prices = [
        rng.uniform(-1, 1) * 10.0 ** rng.choice([-9, 2, 13, 30, 31]) for _ in range(400)
    ]
    df = table("seq int, price double", *enumerate(prices))
    entries = sorted(changelog(df, [], ["seq"], sum_of("price", "revenue")).collect())
    adds, retractions = (
        [r.revenue for r in entries if r.is_add == is_add] for is_add in (True, False)
    )
    assert retractions == adds[:-1]
    assert (len(adds), adds[-1]) == (400, pytest.approx(sum(prices)))
