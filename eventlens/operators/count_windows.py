"""Tumbling windows with a fixed row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    inline,
    struct,
    when,
)

from eventlens.functions.numbers import floor_div
from eventlens.operators.measures import Count
from eventlens.operators.running import before, running
from eventlens.streaming.state import FULL_INPUT_STATE, State

WINDOW_NO = "window_no"


def count_window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    *aggregates: Column,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Return the keys, 1-based ``window_no`` and ``aggregates`` per ``size`` consecutive rows.

    An incomplete window produces no output; its rows are buffered for the next micro-batch.
    """
    if size < 1:
        raise ValueError(f"expected at least one row per window, got {size}")
    numbered = running(df, keys, order, {"_rows": Count()}, state / "counts")
    window_no = floor_div(col("_rows") - 1, size) + 1
    windowed = numbered.withColumn(WINDOW_NO, window_no).drop("_rows", before("_rows"))
    buffered = (state / "waiting").read(keys, keys_of=df)
    if buffered is not None:
        windowed = windowed.unionByName(buffered.select(inline("rows")))

    if not state.is_last:
        windowed = state.pin(windowed)
        # Only a key's last window can be incomplete, so no list here exceeds the window size.
        window_rows = collect_list(struct(*windowed.columns)).alias("rows")
        pending_rows = flatten(collect_list(when(F.size("rows") < size, col("rows"))))
        windows_by_key = (
            windowed.groupBy(*keys, WINDOW_NO).agg(window_rows).groupBy(*keys)
        )
        (state / "waiting").upsert(windows_by_key.agg(pending_rows.alias("rows")), keys)

    return (
        windowed.groupBy(*keys, WINDOW_NO)
        .agg(count("*").alias("_rows"), *aggregates)
        .filter(col("_rows") == size)
        .drop("_rows")
    )
