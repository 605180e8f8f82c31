"""Event-time window aggregations and side outputs for sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, in_ms, last_instant
from eventlens.operators.lateness import IS_LATE, with_lateness
from eventlens.operators.rows import MAIN_ROUTE, ROUTE, with_route
from eventlens.operators.windows import WINDOW_END, WINDOW_START, window_aggregate
from eventlens.sinks.buckets import read_buckets, write_buckets
from eventlens.sinks.side_outputs import side_output_job, with_route_outputs
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import Job, append_job, custom_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY, Watermark

CAPTURED_READING_SCHEMA = (
    "seq bigint, route string, sensor_id bigint, reading bigint, ts_ms bigint,"
    " window_start_ms bigint"
)


def sum_windows(
    sensor_readings: DataFrame,
    run: Run,
    *,
    size: Duration = "3 milliseconds",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Sum each sensor's readings per tumbling window.

    Readings for a closed window go to the ``late`` side output.
    """
    total = F.sum("reading").alias("total")
    return _window_job(
        sensor_readings, run, size, max_delay, total, WINDOW_START, WINDOW_END
    )


def find_window_minima(
    sensor_readings: DataFrame,
    run: Run,
    *,
    size: Duration = "3 milliseconds",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Find each sensor's minimum reading per tumbling window.

    Readings for a closed window go to the ``late`` side output.
    """
    min_reading = F.min("reading").alias("min_reading")
    return _window_job(sensor_readings, run, size, max_delay, min_reading, WINDOW_START)


def capture_late_readings(
    sensor_readings: DataFrame,
    run: Run,
    *,
    size: Duration = "2 milliseconds",
    max_delay: Duration = "0 seconds",
) -> Job:
    """Route readings for closed windows to ``late`` and positive on-time readings to ``main``.

    A window is closed once any previously received reading is ``max_delay`` past the window's last
    millisecond. Late readings are kept regardless of value, so none is silently dropped.
    """

    def process_batch(readings: DataFrame, state: State) -> None:
        event_time = timestamp_millis("ts_ms")
        flagged = with_lateness(readings, "seq", event_time, size, max_delay, state)
        late_or_positive = flagged.filter(col(IS_LATE) | (col("reading") > 0))
        routed = with_route(late_or_positive, {"late": col(IS_LATE)})
        output_df = routed.select(ROUTE, *readings.columns, in_ms(WINDOW_START))
        write_buckets(output_df, run, ROUTE, str(state.batch_id))

    valid_readings = sensor_readings.filter(all_not_null("ts_ms")).select(
        "seq", "sensor_id", "reading", "ts_ms"
    )
    job = custom_job(
        valid_readings,
        run,
        process_batch,
        {OUTPUT: lambda: read_buckets(run, CAPTURED_READING_SCHEMA)},
    )
    return with_route_outputs(job, MAIN_ROUTE, "late")


def divert_negative_readings(sensor_readings: DataFrame, run: Run) -> Job:
    """Route readings below zero to ``negative`` and all others, including nulls, to ``main``."""
    readings = sensor_readings.select("seq", "sensor_id", "reading")
    job = side_output_job(readings, run, {"negative": col("reading") < 0})
    return job.presented(
        lambda routed: routed.select("seq", ROUTE, "sensor_id", "reading")
    )


def _window_job(
    sensor_readings: DataFrame,
    run: Run,
    size: Duration,
    max_delay: Duration,
    aggregate: Column,
    *window_bounds: str,
) -> Job:
    event_time = timestamp_millis("ts_ms")
    required_columns = ["sensor_id", "reading", "ts_ms"]

    def build_job(readings: DataFrame, watermark: Watermark) -> Job:
        aggregated = window_aggregate(
            readings, ["sensor_id"], event_time, size, aggregate, watermark=watermark
        )
        return append_job(
            aggregated.select(
                "sensor_id", *map(in_ms, window_bounds), aggregated.columns[-1]
            ),
            run,
        )

    readings = sensor_readings.filter(all_not_null(*required_columns)).select(
        "seq", *required_columns
    )
    return late_filtered_job(
        readings,
        run,
        event_time,
        max_delay,
        build_job,
        due=last_instant(event_time, size),
    )
