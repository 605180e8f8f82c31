"""Per-sensor running aggregates, count windows and inactivity detection, in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, timestamp_millis

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, in_ms
from eventlens.operators.count_windows import count_window_aggregate
from eventlens.operators.inactivity import inactivity_counts
from eventlens.operators.measures import First, Max, Min, Sum
from eventlens.operators.running import Measures, running
from eventlens.streaming.job import Job, stateful_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State

SENSOR_KEYS = ["sensor_id"]


def track_totals(sensor_readings: DataFrame, run: Run) -> Job:
    """For each reading, emit the sensor's running total and maximum event time.

    Late readings add to the total but never lower the timestamp. Null readings are excluded.
    """
    measures = {"running_total": Sum("reading"), "latest_ts_ms": Max("ts_ms")}
    return _running_measures_job(sensor_readings, run, measures, list(measures))


def track_minimum(sensor_readings: DataFrame, run: Run) -> Job:
    """For each reading, emit the sensor's running minimum and its first row's channel and time."""
    measures = {
        "min_reading": Min("reading"),
        "first": First(struct("channel", "ts_ms")),
    }
    return _running_measures_job(
        sensor_readings, run, measures, ["min_reading", "first.*"]
    )


def track_minimum_row(sensor_readings: DataFrame, run: Run) -> Job:
    """For each reading, emit the row with the sensor's running minimum (first arrival on ties)."""
    row_struct = struct(
        col("reading").alias("min_reading"),
        col("seq").alias("min_seq"),
        "channel",
        "ts_ms",
    )
    output_columns = [
        f"holder.{name}" for name in ("min_seq", "min_reading", "channel", "ts_ms")
    ]
    return _running_measures_job(
        sensor_readings, run, {"holder": Min(row_struct)}, output_columns
    )


def average_count_windows(
    sensor_readings: DataFrame, run: Run, *, size: int = 3
) -> Job:
    """Sum and average each sensor's readings in tumbling count windows of ``size`` rows.

    Event time is ignored. Incomplete windows are not emitted.
    """
    last_seq = F.max("seq").alias("last_seq")
    total = F.sum("reading").alias("total")
    mean = (F.sum("reading") / size).alias("mean")

    def process_batch(readings: DataFrame, state: State) -> DataFrame:
        return count_window_aggregate(
            readings, SENSOR_KEYS, ["seq"], size, last_seq, total, mean, state=state
        )

    return stateful_job(
        _filter_valid_readings(sensor_readings).select("seq", *SENSOR_KEYS, "reading"),
        run,
        process_batch,
    )


def average_pairs(sensor_readings: DataFrame, run: Run) -> Job:
    """Average each sensor's readings in consecutive, non-overlapping pairs."""
    last_seq = F.max("seq").alias("seq")
    average = avg("reading").alias("average")

    def process_batch(readings: DataFrame, state: State) -> DataFrame:
        pairs = count_window_aggregate(
            readings, SENSOR_KEYS, ["seq"], 2, last_seq, average, state=state
        )
        return pairs.select("seq", *SENSOR_KEYS, "average")

    return stateful_job(
        _filter_valid_readings(sensor_readings).select("seq", *SENSOR_KEYS, "reading"),
        run,
        process_batch,
    )


def report_quiet_sensors(
    sensor_readings: DataFrame, run: Run, *, timeout: Duration = "1 second"
) -> Job:
    """Emit a sensor's cumulative row count on each inactivity timeout.

    Event time advances only when rows arrive, so a timeout is not reported if the first row past
    the deadline comes from the same sensor. The count never resets.
    """

    def process_batch(readings: DataFrame, state: State) -> DataFrame:
        inactive_sensors = inactivity_counts(
            readings, SENSOR_KEYS, ["seq"], timestamp_millis("ts_ms"), timeout, state
        )
        return inactive_sensors.select(
            "seq", *SENSOR_KEYS, in_ms("quiet_at"), "row_count"
        )

    timestamped_readings = sensor_readings.filter(all_not_null(*SENSOR_KEYS, "ts_ms"))
    return stateful_job(
        timestamped_readings.select("seq", *SENSOR_KEYS, "ts_ms"), run, process_batch
    )


def _running_measures_job(
    sensor_readings: DataFrame,
    run: Run,
    measures: Measures,
    output_columns: Sequence[str],
) -> Job:
    def process_batch(readings: DataFrame, state: State) -> DataFrame:
        return running(readings, SENSOR_KEYS, ["seq"], measures, state).select(
            "seq", *SENSOR_KEYS, *output_columns
        )

    return stateful_job(_filter_valid_readings(sensor_readings), run, process_batch)


def _filter_valid_readings(sensor_readings: DataFrame) -> DataFrame:
    return sensor_readings.filter(all_not_null(*SENSOR_KEYS, "reading"))
