"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the columns of ``documents``, including any extra columns regardless of name. Texts
are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from eventlens.folders import materialize, scratch_folder, scratch_scope
from eventlens.llm.decontamination import drop_contaminated
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.quality import filter_quality_documents
from eventlens.llm.secret_scan import NoveltyRule, common_identifiers, redact_secrets
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.unigram import UnigramModel, encode_texts


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as short. Null sources are grouped as one source, and duplicate rows
    are treated identically.
    """
    return _refresh_char_counts(filter_quality_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with a null id or no words are not clustered and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table under ``sf_dir``.

    Null and empty texts never match and are kept. Duplicate rows are treated identically.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped, and null texts stay null."""
    return _refresh_char_counts(
        redact_secrets(docs, NoveltyRule(common_identifiers(docs)))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether it round-trips.

    Returns one row per input row. A null or empty text has no token ids.
    """
    encoded_df = encode_texts(docs, UnigramModel.from_file())
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Once an output is written, the stage's intermediate tables and the previous output are deleted,
    so scratch space never holds more than two stage outputs.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
