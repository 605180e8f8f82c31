"""Incremental counts across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, least, lit, sequence

from eventlens.functions import ColumnOrName
from eventlens.session import shuffle_partitions
from eventlens.streaming.state import FULL_INPUT_STATE, State

OCCURRENCES_PER_ROW = 10_000


def count_changes(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName = "*",
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Return the ``old_count`` and ``new_count`` of non-null values for each key in ``df``.

    ``old_count`` is null for keys not seen in an earlier micro-batch.
    """
    counts = df.groupBy(*keys).agg(
        lit(None).cast("long").alias("old_count"), count(value).alias("new_count")
    )
    saved_counts = state.read(keys, keys_of=df)
    if saved_counts is not None:
        counts = (
            counts.unionByName(saved_counts.withColumn("old_count", col("new_count")))
            .groupBy(*keys)
            .agg(
                F.sum("old_count").alias("old_count"),
                F.sum("new_count").alias("new_count"),
            )
        )
    state.upsert(counts.drop("old_count"), keys)
    return counts


def number_occurrences(
    df: DataFrame, keys: Sequence[str], output_col: str, state: State = FULL_INPUT_STATE
) -> DataFrame:
    """Return one row per occurrence of a key, with the key's running count in ``output_col``.

    Occurrences of a key are interchangeable, so no sort is needed: they are counted before the
    shuffle, and the numbers are generated afterwards in ranges distributed across all tasks.
    """
    range_start = coalesce("old_count", lit(0)) + 1
    ranges = count_changes(df, keys, state=state).select(
        *keys, range_start.alias("_first"), col("new_count").alias("_last")
    )
    # Split the ranges in two passes to keep arrays small, even for a key with a trillion rows.
    for range_size in (OCCURRENCES_PER_ROW**2, OCCURRENCES_PER_ROW):
        starts = explode(sequence("_first", "_last", lit(range_size)))
        range_end = least(col("_first") + (range_size - 1), "_last")
        ranges = ranges.withColumn("_first", starts).withColumn("_last", range_end)
    # Set the partition count explicitly, because adaptive query execution would size tasks by the
    # ranges rather than by the exploded rows.
    repartitioned = ranges.repartition(
        shuffle_partitions(df.sparkSession), *keys, "_first"
    )
    return repartitioned.select(
        *keys, explode(sequence("_first", "_last")).alias(output_col)
    )
