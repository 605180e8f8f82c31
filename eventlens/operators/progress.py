"""Watermark tracking and event-time buffering for streams."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, timestamp_micros, unix_micros

from eventlens.functions import ColumnOrName, all_not_null
from eventlens.functions.time import Duration, floor_time, add_duration
from eventlens.operators.measures import Max
from eventlens.operators.running import running
from eventlens.streaming.state import FULL_INPUT_STATE, State

WATERMARK = "watermark"


class ReleasedBatch(NamedTuple):
    """The rows ready to emit and the current watermark, which is None once the input has ended."""

    rows: DataFrame
    watermark: Column | None


def with_watermark(
    df: DataFrame,
    order_cols: Sequence[str],
    time: ColumnOrName,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Add ``watermark`` and ``watermark_before``: the running maximum event time across all keys.

    Spark's built-in watermark advances once per micro-batch. This one advances per row, so results
    derived from it do not depend on micro-batch boundaries.
    """
    return running(df, [], order_cols, {WATERMARK: Max(time)}, state)


def buffer_until_window_close(
    df: DataFrame, time: ColumnOrName, size: Duration, max_delay: Duration, state: State
) -> DataFrame:
    """Buffer each tumbling window's rows and emit them together ``max_delay`` after it ends.

    This lets batch window operators run on a stream. Rows that arrive after their window closes
    are emitted immediately, so filter them out first with :func:`is_overdue`.
    """
    closes_at = add_duration(add_duration(floor_time(time, size), size), max_delay)
    return buffer_until_due(df, time, closes_at, state).rows


def buffer_until_due(
    df: DataFrame, time: ColumnOrName, due_time: Column, state: State
) -> ReleasedBatch:
    """Buffer rows until the watermark reaches ``due_time``, dropping those with a null ``time``."""
    pending_df = df = df.filter(all_not_null(time))
    buffered_df = (state / "held").read()
    if buffered_df is not None:
        pending_df = df.unionByName(
            buffered_df.filter(due_time > load_watermark(state / "clock"))
        )
    if state.is_last:
        return ReleasedBatch(pending_df, None)
    watermark = advance_watermark(df, time, state / "clock")
    (state / "held").append(df.filter(due_time > watermark), keep=due_time > watermark)
    return ReleasedBatch(pending_df.filter(due_time <= watermark), watermark)


def is_overdue(due_time: ColumnOrName, max_delay: Duration, state: State) -> Column:
    """Check if the previous micro-batch's watermark is more than ``max_delay`` past ``due_time``."""
    return coalesce(
        add_duration(due_time, max_delay) < load_watermark(state), lit(False)
    )


def load_watermark(state: State) -> Column:
    """Return the maximum event time of previous micro-batches as a literal, or null if none."""
    saved_df = state.read()
    return (
        lit(None).cast("timestamp")
        if saved_df is None
        else get_max_event_time(saved_df, WATERMARK)
    )


def advance_watermark(df: DataFrame, time: ColumnOrName, state: State) -> Column:
    """Save the maximum event time so far, including this micro-batch, and return it as a literal."""
    watermark = greatest(load_watermark(state), get_max_event_time(df, time))
    state.replace(
        df.sparkSession.range(1, numPartitions=1).select(watermark.alias(WATERMARK))
    )
    return watermark


def get_max_event_time(df: DataFrame, time: ColumnOrName) -> Column:
    """Return the maximum ``time`` in ``df`` as a literal."""
    max_micros = df.agg(F.max(unix_micros(time))).first()[0]
    return timestamp_micros(lit(max_micros).cast("long"))
