import os
import random
import re
from collections import Counter, defaultdict

from eventlens.llm import queries
from eventlens.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_quality_documents,
)
from eventlens.plans import get_query_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, words_of

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> list:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    ]


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(
    odd_documents, documents
):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b# ", "\n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(70)]
    input_df = odd_documents.unionByName(
        documents(*texts, "a " * 50_000), allowMissingColumns=True
    )
    rows = evaluate_quality(input_df).collect()
    assert len(rows) == input_df.count()
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == measures(row.text)
        assert row.kept == (not row.base_failed and not row.depleted)


def test_quality_query_metrics_match_reference(spark, sample_dir, sample_texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    actual = {row.doc_id: [row[name] for name in METRIC_COLUMNS] for row in rows}
    assert actual == {doc_id: measures(text) for doc_id, text in sample_texts.items()}


def test_quality_query_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    query = queries.quality_verdicts
    expected = run_sql(get_query_sql(query), data_dir)
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
    assert any(expected["n_removed_lines"].to_pylist())


def test_boilerplate_removal_is_scoped_to_host(table):
    notice = "Copyright {} by the  Owners of this site"
    rows = [
        (n, f"{prose(n, 30)}\n\n{notice.format(2000 + n)}", "en", "a") for n in range(6)
    ]
    rows += [
        (6, f"{notice.format(7).upper()}\n{prose(6, 30)}", "en", "a"),
        (7, f"{prose(7, 30)}\n{notice.format(1)}", "en", "b"),
    ]
    actual = dict(
        filter_quality_documents(table(DOCUMENT_SCHEMA, *rows))[
            "doc_id", "text"
        ].collect()
    )
    assert actual == {n: f"{prose(n, 30)}\n" for n in range(6)} | {
        6: prose(6, 30),
        7: rows[7][1],
    }


def test_removes_low_frequency_footer_on_large_host(documents):
    footer = "All rights reserved."
    endings = [footer] * 20 + ["Thank you."] * 20 + ["See you tomorrow."] * 19
    endings += [""] * (4000 - len(endings))
    texts = [f"{prose(n, 20)}\n{ending}" for n, ending in enumerate(endings)]
    rows = filter_quality_documents(documents(*texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        text.removesuffix(f"\n{footer}") for text in texts
    ]


def test_rejects_documents_too_short_after_cleaning_and_keeps_exact_duplicates(
    documents,
):
    menu = prose(100, 30)
    short_texts = [f"{menu}\n{prose(n, 19 + n % 2)}" for n in range(6)]
    rows = (
        evaluate_quality(documents(*short_texts, *[prose(200, 40)] * 10))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [False, True] * 3 + [True] * 10
    assert [row.n_removed_words for row in rows] == [30] * 6 + [0] * 10


def test_removed_lines_match_reference_counts(table, tiny_broadcasts):
    rng = random.Random(2)
    lines = [f"{prose(n, 3)} {n}" for n in range(30)]
    rows = [
        (
            n,
            "\n".join(rng.choices(lines, range(30), k=4)),
            "en",
            rng.choice(["a", None]),
        )
        for n in range(120)
    ]
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, _, host in rows:
        texts_by_host[host].add(text)
        for line in text.split("\n"):
            texts_by_line[host, line].add(text)
    boilerplate = {
        key
        for key, texts in texts_by_line.items()
        if len(texts) > 0.15 * len(texts_by_host[key[0]])
    }

    results = evaluate_quality(
        table(DOCUMENT_SCHEMA, *rows), QualityRules(max_line_percent=15)
    ).collect()
    assert 5 < len(boilerplate) < 55
    for row in results:
        remaining = [
            line
            for line in row.text.split("\n")
            if (row.source, line) not in boilerplate
        ]
        assert (row.clean_text, row.n_removed_lines) == (
            "\n".join(remaining),
            4 - len(remaining),
        )


def test_filter_preserves_columns_and_uses_no_python_udfs(odd_documents):
    filtered_df = filter_quality_documents(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [1, 1, 2, 7, 9, 9, None]
    )
    assert {row.kept for row in filtered_df.collect()} == {"extra"}
    assert not re.search(
        "Python|Arrow", filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filter_quality_documents(odd_documents.limit(0)).collect() == []
