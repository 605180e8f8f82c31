"""Tick counts over tumbling windows.

``clock`` names the column holding each row's arrival time. If it is omitted, processing time is
the wall-clock time at the start of the row's micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, timestamp_millis

from eventlens.functions.numbers import remainder
from eventlens.functions.time import Duration, last_instant, processing_time
from eventlens.operators.windows import WINDOW_END, WINDOW_START, window_aggregate
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import Job, append_job, upsert_job
from eventlens.streaming.run import Run
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY, Watermark


def count_by_event_time(
    rate_events: DataFrame,
    run: Run,
    *,
    size: Duration = "10 seconds",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Count ticks per parity and event-time window, emitting each window once it closes.

    Parity has the sign of the id, so it is -1, 0 or 1. Ticks with a null timestamp are dropped,
    and ticks for a closed window go to the ``late`` side output.
    """
    event_time = timestamp_millis("ts_ms")

    def build_job(ticks: DataFrame, watermark: Watermark) -> Job:
        keyed_ticks = ticks.select(_parity(), event_time.alias("time"))
        return append_job(_count(keyed_ticks, "parity", size, watermark), run)

    ticks = rate_events.select("id", "ts_ms")
    return late_filtered_job(
        ticks, run, event_time, max_delay, build_job, due=last_instant(event_time, size)
    )


def count_by_processing_time(
    rate_events: DataFrame,
    run: Run,
    *,
    size: Duration = "10 seconds",
    clock: str | None = None,
) -> Job:
    """Count ticks per parity and processing-time window.

    Counts are upserted incrementally, so the last window is visible even if no more ticks arrive.
    Windows never close, so no tick is late.
    """
    ticks = rate_events.select(_parity(), processing_time(clock).alias("time"))
    return upsert_job(_count(ticks, "parity", size), run, ["parity", WINDOW_START])


def total_by_both_clocks(
    rate_events: DataFrame,
    run: Run,
    *,
    size: Duration = "10 seconds",
    clock: str | None = None,
) -> Job:
    """Count all ticks per window, once by event time and once by processing time.

    A difference between the two counts indicates late delivery. Counts are upserted, so a tick is
    counted in its own window no matter how late it arrives.
    """
    timestamps = rate_events.select(
        timestamp_millis("ts_ms").alias("event"),
        processing_time(clock).alias("processing"),
    )
    ticks = timestamps.unpivot([], timestamps.columns, "clock", "time")
    return upsert_job(_count(ticks, "clock", size), run, ["clock", WINDOW_START])


def _parity() -> Column:
    return remainder("id", 2).alias("parity")


def _count(
    ticks: DataFrame, key: str, size: Duration, watermark: Watermark | None = None
) -> DataFrame:
    event_count = count("*").alias("event_count")
    return window_aggregate(
        ticks, [key], "time", size, event_count, watermark=watermark
    ).drop(WINDOW_END)
