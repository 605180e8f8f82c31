"""Deduplication by key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from eventlens.streaming.state import FULL_INPUT_STATE, State

# Above this many groups, the range filter falls back to a single global range.
MAX_RANGES = 128


def first_by(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return each key's row with the lowest ``order``, which must be unique and not null."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(min_by(name, order).alias(name) for name in value_cols)
    )


def deduplicate_with_state(
    df: DataFrame,
    keys: Sequence[str],
    state: State = FULL_INPUT_STATE,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per key not seen in earlier batches. Keys failing ``keep`` may be evicted.

    Unlike Spark's streaming deduplication, this drops duplicates within each task before the
    shuffle, so a heavily duplicated record does not cause skew.
    """
    new_rows = df.dropDuplicates(list(keys))
    saved = state.read(keys, keys_of=df)
    if saved is not None:
        seen_keys = saved.select(struct(*keys).alias("_seen"))
        new_rows = new_rows.join(seen_keys, struct(*keys) == col("_seen"), "left_anti")
    if not state.is_last:
        new_rows = state.pin(new_rows)
        state.upsert(new_rows.select(*keys), keys, keep=keep)
    return new_rows


def deduplicate_with_key_log(
    df: DataFrame,
    keys: Sequence[str],
    state: State = FULL_INPUT_STATE,
    ranges_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Like :func:`deduplicate_with_state`, for keys that are never evicted and whose last column is
    a mostly increasing integer, such as an offset.

    Keys are logged in sorted files. For each value of ``ranges_by``, a batch reads only its own
    min/max range of that column, so its cost does not grow with the size of the log.
    If ``num_partitions`` is set, the result has that many partitions.
    """
    if (key_log := state.logged()) is not None:
        keys_in_range = key_log.filter(_build_range_filter(df, ranges_by, keys[-1]))
        seen_keys = keys_in_range.select(struct(*keys).alias("_seen"))
        df = df.join(seen_keys, struct(*keys) == col("_seen"), "left_anti")
    new_rows = (
        df.repartition(num_partitions, *keys) if num_partitions else df
    ).dropDuplicates(list(keys))
    if not state.is_last:
        new_rows = state.pin(new_rows)
        state.log(new_rows.select(*keys).sortWithinPartitions(*ranges_by, keys[-1]))
    return new_rows


def _build_range_filter(
    df: DataFrame, group_cols: Sequence[str], range_col: str
) -> Column:
    """Build a predicate that matches all of ``df`` and can be pushed down to a Parquet scan."""
    ranges = (
        df.groupBy(*group_cols)
        .agg(F.min(range_col), F.max(range_col))
        .take(MAX_RANGES + 1)
    )
    if len(ranges) > MAX_RANGES:
        return _build_range_filter(df, [], range_col)
    predicate = col(range_col).isNull()
    for *group, low, high in ranges:
        group_conditions = (
            col(key).eqNullSafe(value) for key, value in zip(group_cols, group)
        )
        predicate |= reduce(and_, group_conditions, col(range_col).between(low, high))
    return predicate
