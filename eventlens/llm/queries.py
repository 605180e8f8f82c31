"""Queries that run each corpus operator with production settings on a full table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, size

from eventlens.folders import scratch_folder
from eventlens.llm.bpe import Tokenizer
from eventlens.llm.decontamination import flag_contaminated
from eventlens.llm.near_duplicates import near_duplicate_groups
from eventlens.llm.page_templates import extract_main_text
from eventlens.llm.quality import evaluate_quality
from eventlens.llm.secret_scan import (
    PATTERN_KINDS,
    NoveltyRule,
    common_identifiers,
    find_secrets,
    format_spans,
)
from eventlens.llm.sharding import plan_shards
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.token_files import read_documents, write_token_files
from eventlens.llm.unigram import UnigramModel, encode_texts
from eventlens.llm.urls import UrlRule, evaluate_urls

N_SHARDS = 40
END_ID = 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def unigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_texts(documents, UnigramModel.from_file())
    return encoded.select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, removed boilerplate counts and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that contaminate each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (3-word shingles, similarity threshold 0.85)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size.

    Assignments depend on the whole corpus, so there is no guarantee about a document's shard if
    the count grows to 41, and ``grown_shard`` is always null.
    """
    return plan_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and read back each document's position, length and checksum."""
    path = scratch_folder(spark).path
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, path, Tokenizer.from_file(), end_id=END_ID)
    return read_documents(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and why."""
    return evaluate_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern matches.

    Pattern spans cover the whole match, so an assignment's span includes both name and value.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = find_secrets(
        documents, NoveltyRule(common_identifiers(documents)), whole_matches=True
    )

    def filter_spans(*kinds: str):
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
