"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import materialize
from eventlens.session import shuffle_partitions
from eventlens.sources.tables import table_path

# Shuffle partitions are sized for full texts, so this many key-only partitions fit in one file.
PARTITIONS_PER_FILE = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) or
    ``benchmark`` (item_id, text), including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Materialize a narrow shuffle output, compacted into fewer files but at least one per core.

    The upstream stage keeps its parallelism. Rows are then repartitioned round-robin, so task
    retries must be deterministic: collected lists have to be sorted.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_files = max(n_cores, n_partitions // PARTITIONS_PER_FILE)
    return materialize(
        rows.repartition(n_files) if 4 * n_files < n_partitions else rows
    )
