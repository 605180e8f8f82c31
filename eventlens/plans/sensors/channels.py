"""Stream-stream joins of each sensor's channel A (left) and channel B (right) readings.

Readings that arrive more than ``max_delay`` late go to the ``late`` side output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, timestamp_millis, unix_millis, when

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, in_ms
from eventlens.operators.joins import interval_join, session_join, window_join
from eventlens.operators.sessions import SESSION_START
from eventlens.operators.windows import WINDOW_START
from eventlens.streaming.event_time import buffering_job, join_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY, Watermark

SENSOR_KEYS = ["sensor_id"]
CHANNELS = {"left": "A", "right": "B"}
TIME_COLUMNS = ("left_time", "right_time")
PAIR_COLUMNS = ["sensor_id", "left_seq", "left_reading", "right_seq", "right_reading"]


def pair_in_windows(
    sensor_readings: DataFrame,
    run: Run,
    *,
    size: Duration = "2 milliseconds",
    slide: Duration | None = None,
    max_delay: Duration = DEFAULT_MAX_DELAY,
    salts: int = 1,
) -> Job:
    """Join readings once per shared window. Windows are tumbling unless ``slide`` is set."""

    def join(readings: DataFrame, watermark: Watermark | None) -> DataFrame:
        pairs = window_join(
            *_split_by_channel(readings),
            SENSOR_KEYS,
            *TIME_COLUMNS,
            size,
            slide,
            watermark,
            salts,
        )
        return pairs.select(in_ms(WINDOW_START), *PAIR_COLUMNS)

    return join_job(
        [(_select_joinable_readings(sensor_readings), "time")], run, join, max_delay
    )


def pair_in_intervals(
    sensor_readings: DataFrame,
    run: Run,
    *,
    lower: Duration = "-2 milliseconds",
    upper: Duration = "1 millisecond",
    max_delay: Duration = DEFAULT_MAX_DELAY,
    salts: int = 1,
) -> Job:
    """Join readings whose offset (right time minus left time) is between ``lower`` and ``upper``."""
    offset_ms = unix_millis("right_time") - unix_millis("left_time")

    def join(readings: DataFrame, watermark: Watermark | None) -> DataFrame:
        pairs = interval_join(
            *_split_by_channel(readings),
            SENSOR_KEYS,
            *TIME_COLUMNS,
            lower,
            upper,
            watermark,
            salts,
        )
        return pairs.select(*PAIR_COLUMNS, offset_ms.alias("offset_ms"))

    return join_job(
        [(_select_joinable_readings(sensor_readings), "time")], run, join, max_delay
    )


def pair_in_sessions(
    sensor_readings: DataFrame,
    run: Run,
    *,
    gap: Duration = "1 millisecond",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Join readings in the same session window. Readings on either channel extend the session."""

    def transform_batch(readings: DataFrame, state: State) -> DataFrame:
        payloads = (
            when(col("channel") == channel, struct(*_fields(side))).alias(side)
            for side, channel in CHANNELS.items()
        )
        join_input = readings.select(*SENSOR_KEYS, "time", *payloads)
        pairs = session_join(join_input, SENSOR_KEYS, gap, max_delay, state)
        return pairs.select(in_ms(SESSION_START), *PAIR_COLUMNS)

    return buffering_job(
        _select_joinable_readings(sensor_readings),
        run,
        "time",
        max_delay,
        transform_batch,
    )


def _select_joinable_readings(sensor_readings: DataFrame) -> DataFrame:
    is_joinable = all_not_null(*SENSOR_KEYS, "ts_ms") & col("channel").isin(
        *CHANNELS.values()
    )
    event_time = timestamp_millis("ts_ms").alias("time")
    return sensor_readings.filter(is_joinable).select(
        "seq", *SENSOR_KEYS, "channel", "reading", event_time
    )


def _split_by_channel(readings: DataFrame) -> list[DataFrame]:
    return [
        readings.filter(col("channel") == channel).select(
            *SENSOR_KEYS, *_fields(side), col("time").alias(f"{side}_time")
        )
        for side, channel in CHANNELS.items()
    ]


def _fields(side: str) -> list[Column]:
    return [col(name).alias(f"{side}_{name}") for name in ("seq", "reading")]
