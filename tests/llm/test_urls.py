import random
import re

from eventlens.llm import queries
from eventlens.llm.__main__ import main
from eventlens.llm.urls import UrlVocabulary, evaluate_urls

PAGE_SCHEMA = "page_id long, url string"


def collect_url_verdicts(table, urls, *options) -> list:
    return (
        evaluate_urls(table(PAGE_SCHEMA, *enumerate(urls)), *options)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "https://M.Example.org/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.example.org/ES/": (
            "casino.example.org",
            "/ES/",
            "org/",
            "allow",
        ),
        "http://casino.example.org?a=/": ("casino.example.org", "", None, "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/", "block"),
        "ftp://É.example#/": ("É.example", "", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(table, cases, queries.URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(table):
    # All of these URLs are synthetic.
    cases = {
        "http://best-CASINO7.example/": "block",
        "http://a.example/%70orn": "block",
        "http://cheap-pills.example/": "block",
        "http://freebets.example/": "block",
        "http://a.example/adult-education": "allow",
        "http://a.example/poker/poker/poker": "allow",
        "http://a.example/free-farm": "allow",
        "http://essex.example/specialist/alphabet/betterment": "allow",
        f"http://a.example/{'bets' * 50_000}q/free": "allow",
    }
    assert {row.url: row.verdict for row in collect_url_verdicts(table, cases)} == cases


def test_detected_terms_match_reference_regex(table):
    terms = ["ab", "abc", "c", "bca"]
    rng = random.Random(1)
    urls = ["".join(rng.choices([*terms, "a", "-"], k=6)) for _ in range(300)]
    terms_re = f"(?:{'|'.join(terms)})*"
    for row in collect_url_verdicts(table, urls, (), UrlVocabulary(terms, {})):
        expected = [
            t for t in terms if re.search(rf"\b{terms_re}{t}{terms_re}\b", row.url)
        ]
        assert row.strict_terms == sorted(expected)


def test_handles_duplicate_rows_column_collisions_and_empty_rules(table, with_clashes):
    pages_df = with_clashes(
        table(PAGE_SCHEMA, *[(None, "http://a.example/b")] * 2), "verdict", "rule"
    )
    rows = evaluate_urls(pages_df, (), UrlVocabulary((), {})).collect()
    assert [(r.host, r.rule, r.verdict, r.key) for r in rows] == [
        ("a.example", None, "allow", "extra")
    ] * 2
    assert evaluate_urls(pages_df.limit(0)).collect() == []


def test_url_verdicts_query_evaluates_pages_without_shuffle(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_cli_writes_query_result_to_parquet(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")])
    assert "verdict" in spark.read.parquet(str(tmp_path / "verdicts")).columns
