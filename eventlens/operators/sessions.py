"""Sessionization: consecutive rows at most ``gap`` apart in event time belong to the same session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, interval, add_duration
from eventlens.operators.measures import frame_through_current_row
from eventlens.operators.segments import SEGMENT, plan_segments
from eventlens.streaming.watermarks import EVENT_CLOCK, Watermark

SESSION_START = "session_start"

# Spark's watermark cannot distinguish timestamps before 1970. Sessions depend only on the gaps
# between rows, so streaming sessionization shifts event time forward by about 2,000 years.
CLOCK_OFFSET_MICROS = 2_000 * 365 * 86_400 * 10**6


def with_sessions(
    df: DataFrame, keys: Sequence[str], time: str, gap: Duration
) -> DataFrame:
    """Add ``session_start`` to a batch DataFrame, dropping rows with a null ``time``.

    Skewed keys are split into segments and sessionized per segment, then sessions that span a
    boundary are merged. Identical rows cannot be split across segments, so include a unique column.
    """
    df = df.filter(all_not_null(time))
    # Use the row hash as a tiebreaker so that rows with the same timestamp can still be split.
    hashed_df = df.withColumn("_tie", xxhash64(*df.columns))
    segments = plan_segments(hashed_df, keys, [time, "_tie"])
    if segments is None:
        return df.withColumn(SESSION_START, _local_session_start(keys, time, gap))

    def sessionize_segments(input_df: DataFrame) -> DataFrame:
        session_start = _local_session_start([*keys, SEGMENT], time, gap)
        return segments.assign(input_df).withColumn(SESSION_START, session_start)

    skewed_sessions_df = sessionize_segments(hashed_df.filter(segments.is_split))
    cross_segment_df = _find_cross_segment_sessions(skewed_sessions_df, keys, time, gap)
    # Safe to broadcast: at most one row per boundary, and the number of boundaries is capped.
    is_first_session = struct(*keys, SEGMENT, col(SESSION_START).alias("first")) == col(
        "_head"
    )
    return (
        sessionize_segments(hashed_df)
        .join(broadcast(cross_segment_df), is_first_session, "left")
        .select(
            *df.columns, coalesce("_true_start", SESSION_START).alias(SESSION_START)
        )
    )


def session_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: Duration,
    *aggregates: Column,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Return the keys, ``session_start`` and ``aggregates`` per session. Streams need a watermark."""
    if watermark is None:
        return (
            with_sessions(df, keys, time, gap)
            .groupBy(*keys, SESSION_START)
            .agg(*aggregates)
        )
    shifted_time = timestamp_micros(unix_micros(time) + CLOCK_OFFSET_MICROS)
    return (
        watermark.apply(df.filter(all_not_null(time)), shifted_time)
        .groupBy(*keys, session_window(EVENT_CLOCK, interval(gap)))
        .agg(F.min(time).alias(SESSION_START), *aggregates)
        .drop("session_window")
    )


def _find_cross_segment_sessions(
    sessions_df: DataFrame, keys: Sequence[str], time: str, gap: Duration
) -> DataFrame:
    """Return the actual start of each segment's first session, if it began in an earlier segment."""
    segment_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    continues_session = col("first") <= add_duration(
        lag("last").over(segment_window), gap
    )
    # A segment that only continues an earlier session propagates that session's start.
    is_continuation_only = col("continues") & (col("last_start") == col("first"))
    new_session_start = when(is_continuation_only, None).otherwise(col("last_start"))
    return (
        sessions_df.groupBy(*keys, SEGMENT)
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.max(SESSION_START).alias("last_start"),
        )
        .withColumn("continues", continues_session)
        .withColumn(
            "open_since",
            F.max(new_session_start).over(frame_through_current_row(segment_window)),
        )
        .withColumn("_true_start", lag("open_since").over(segment_window))
        .filter("continues")
        .select(struct(*keys, SEGMENT, "first").alias("_head"), "_true_start")
    )


def _local_session_start(group_cols: Sequence[str], time: str, gap: Duration) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(time)
    continues_session = col(time) <= add_duration(lag(time).over(window), gap)
    return F.max(when(continues_session, None).otherwise(col(time))).over(
        frame_through_current_row(window)
    )
