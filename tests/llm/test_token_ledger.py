from collections import Counter

import pytest
import tokenizers

from eventlens.folders import Folder
from eventlens.llm.bpe import DEFAULT_FILE
from eventlens.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletes,
    build_insert_deltas,
    build_update_deltas,
)
from eventlens.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)
FIRST = ("a", "en", "v1", 10, 40)
SECOND = ("a", "en", "v1", 5, 20)
THIRD = ("b", None, "v1", 7, 30)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def counts(table):
    return lambda *rows: table(TOKEN_COUNT_SCHEMA, *rows)


def test_totals_reflect_inserts_deletes_and_updates(ledger, counts):
    assert ledger.totals().collect() == []
    ledger.commit(0, build_insert_deltas(counts(FIRST, SECOND, SECOND, THIRD)))
    ledger.commit(1, deletes(counts(THIRD)))
    ledger.commit(
        2, build_update_deltas(counts(FIRST), counts(("a", "en", "v2", 8, 40)))
    )
    assert set(ledger.totals().collect()) == {
        ("a", "en", "v1", 2, 10, 40),
        ("a", "en", "v2", 1, 8, 40),
    }
    assert set(ledger.totals(version=1).collect()) == {
        ("a", "en", "v1", 3, 20, 80),
        ("b", None, "v1", 1, 7, 30),
    }


def test_commit_is_idempotent_across_restarts(spark, ledger, counts, tmp_path):
    assert ledger.commit("crawl 1.5/a:b", build_insert_deltas(counts(FIRST)))
    assert ledger.commit("nothing", build_insert_deltas(counts()))
    assert not TokenLedger(spark, str(tmp_path)).commit(
        "crawl 1.5/a:b", build_insert_deltas(counts(FIRST))
    )
    assert ledger.totals().collect() == [("a", "en", "v1", 1, 10, 40)]


def test_batch_can_be_retried_after_failure_before_commit_marker(
    ledger, counts, monkeypatch
):
    def fail_write(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "write_line", fail_write)
        ledger.commit(0, build_insert_deltas(counts(FIRST)))
    assert ledger.totals().collect() == []
    assert ledger.commit(0, build_insert_deltas(counts(FIRST)))
    assert ledger.totals().collect() == [("a", "en", "v1", 1, 10, 40)]


def test_rejects_deletes_of_rows_never_inserted(ledger, counts):
    ledger.commit(0, build_insert_deltas(counts(FIRST)))
    for missing_row in (SECOND, THIRD):
        with pytest.raises(ValueError, match="never added"):
            ledger.commit(1, deletes(counts(missing_row)))
    assert [commit.batch_id for commit in ledger.history()] == ["0"]


def test_edge_case_token_counts_match_reference_tokenizer(
    ledger, odd_documents, tokenizer
):
    reference = tokenizers.Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_FILE))
    expected = Counter()
    for _, text, lang, source in EDGE_CASE_ROWS:
        expected[source, lang] += len(
            reference.encode(text or "", add_special_tokens=False)
        )
    ledger.commit(0, build_insert_deltas(count_tokens(odd_documents, tokenizer)))
    rows = ledger.totals().collect()
    assert {(row.source, row.lang): row.n_tokens for row in rows} == dict(expected)
    assert sum(row.n_documents for row in rows) == len(EDGE_CASE_ROWS)
