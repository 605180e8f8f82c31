"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Only changed documents are tokenized. A commit processes its batch plus one row per group,
regardless of corpus size or the number of earlier batches.
"""

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, octet_length

from eventlens.folders import Folder
from eventlens.llm.bpe import Tokenizer
from eventlens.llm.columns import text_or_empty, sliced_udf

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in METRIC_COLUMNS),
    ]
)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``tokenizer_version``, ``n_tokens`` and ``n_bytes``. Null text is treated as empty."""

    def make_token_counter():
        encode = tokenizer.encoder()
        return lambda texts: pa.array(encode(texts).lengths())

    count_cols = {
        "tokenizer_version": lit(tokenizer.version),
        "n_tokens": sliced_udf("long", make_token_counter)(text_or_empty("text")),
        "n_bytes": octet_length(text_or_empty("text")).cast("long"),
    }
    return documents.withColumns(count_cols)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from :func:`count_tokens` output. Rows are not deduplicated."""
    return _signed_counts(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Build negative deltas that retract rows previously inserted with these counts."""
    return _signed_counts(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace ``before`` with ``after``. Documents may move between groups."""
    return deletes(before).union(build_insert_deltas(after))


class Commit(NamedTuple):
    version: int
    folder: str
    batch_id: str


class TokenLedger:
    """Versioned token totals with a commit log of applied batches. Supports one writer at a time.

    A commit writes a snapshot of the totals to a new folder, then creates a marker file that
    references the folder and the batch. A crash before the marker is written has no effect, and
    once it exists the batch is never reapplied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently by ``batch_id`` and return whether it was applied.

        Null is a valid source or language, and a group is dropped when its last document is
        deleted. An empty batch is recorded as a no-op. The whole batch is rejected if it would
        subtract more from a group than the group contains.
        """
        history = self.history()
        if any(commit.batch_id == str(batch_id) for commit in history):
            return False
        combined = self._totals_after(history).unionByName(
            deltas.select(*GROUP_COLUMNS, *METRIC_COLUMNS)
        )
        totals = combined.groupBy(*GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
        )
        commit = Commit(len(history) + 1, uuid.uuid4().hex, str(batch_id))
        is_nonzero = greatest(*(F.abs(name) for name in METRIC_COLUMNS)) > 0
        totals.filter(is_nonzero).write.parquet(
            (self._root / "totals" / commit.folder).path
        )

        is_invalid = (least(*METRIC_COLUMNS) < 0) | (col("n_documents") == 0)
        if group := self._totals_after([commit]).filter(is_invalid).first():
            raise ValueError(
                f"batch {batch_id} deletes counts that were never added: {group}"
            )
        marker = (
            f"{commit.version:012d}.{commit.folder}.{quote(commit.batch_id, safe='')}"
        )
        (self._root / "commits").create().write_line(marker, commit.batch_id)
        return True

    def totals(self, version: int | None = None) -> DataFrame:
        """Return per-group totals as of commit ``version``, defaulting to the latest."""
        return self._totals_after(self.history()[:version])

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        markers = (
            name for name in (self._root / "commits").names() if name[0].isdigit()
        )
        parts = (name.split(".", 2) for name in markers)
        commits = [
            Commit(int(version), folder, unquote(batch))
            for version, folder, batch in parts
        ]
        if [commit.version for commit in commits] != list(range(1, len(commits) + 1)):
            raise RuntimeError(
                f"{self._root.path} has lost a commit or had two writers at once"
            )
        return commits

    def _totals_after(self, commits: list[Commit]) -> DataFrame:
        paths = [
            (self._root / "totals" / commit.folder).path for commit in commits[-1:]
        ]
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(*paths)


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    metrics = (lit(1), col("n_tokens"), col("n_bytes"))
    return counts.select(
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        *(
            (sign * coalesce(metric.cast("long"), lit(0))).alias(name)
            for name, metric in zip(METRIC_COLUMNS, metrics)
        ),
    )
