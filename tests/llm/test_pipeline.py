from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventlens.folders import materialize
from eventlens.llm.unigram import UnigramModel, decode_ids
from tests.llm.corpus import prose, replace_words

BENCHMARK_ITEM = prose(99, 30)


@pytest.fixture
def data_dir(table, tmp_path) -> str:
    table("item_id long, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch) -> Path:
    """Provide an isolated scratch root that no other application writes to."""
    root = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr("eventlens.folders._shared_root", lambda _: str(root))
    return root


def test_applies_all_stages_and_cleans_up_intermediate_output(
    spark, documents, data_dir, scratch
):
    clean_texts = [prose(n, 80) for n in range(6)]
    # The password is a dummy value.
    secret_template = f"{prose(12, 40)} password: {{}}"
    texts = [f"{text}\nSign up for our letter" for text in clean_texts]
    texts += [
        "too short",
        replace_words(clean_texts[0], 7),
        f"{prose(11, 40)} {BENCHMARK_ITEM}",
    ]
    documents(*texts, secret_template.format("hunter2hunter2")).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    result_df = decode_ids(
        corpus_pipeline.run(spark, data_dir), UnigramModel.from_file()
    )
    assert len(list(scratch.iterdir())) == 1
    expected = dict(enumerate(clean_texts)) | {9: secret_template.format("[REDACTED]")}
    assert dict(result_df.filter("round_trip")["doc_id", "text"].collect()) == expected


def test_stages_preserve_schema_for_edge_case_rows(spark, odd_documents, data_dir):
    docs_df = odd_documents.withColumn("n_chars", lit(None).cast("long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    encoded = (
        corpus_pipeline.encode(spark, docs_df, data_dir).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in encoded] == [None, 1, 7, 9, 9]


def test_empty_corpus_returns_no_rows(spark, documents, data_dir):
    documents().write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
