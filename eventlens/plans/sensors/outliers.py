"""User-defined Python functions over per-sensor windows, including outlier detection."""

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, in_ms
from eventlens.operators.user_aggregate import Aggregator
from eventlens.operators.windows import (
    WINDOW_END,
    WINDOW_START,
    WindowFunction,
    apply_to_windows,
    reduce_windows,
    select_in_windows,
)
from eventlens.streaming.event_time import closed_window_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY

MEDIANS_SCHEMA = "median_reading double, median_deviation double"


def find_outliers(
    sensor_readings: DataFrame,
    run: Run,
    *,
    size: Duration = "1 hour",
    factor: float = 3.0,
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Find outliers per sensor and window using the median absolute deviation (MAD).

    A reading is an outlier if it deviates from the median by more than ``factor`` times the MAD.
    Readings for a closed window go to the ``late`` side output.
    """
    outlier_fn = partial(_outliers, factor)
    select_outliers = partial(
        select_in_windows, value="reading", function=outlier_fn, schema=MEDIANS_SCHEMA
    )
    job = _window_job(sensor_readings, run, size, max_delay, select_outliers)
    median_columns = ("median_reading", "median_deviation")
    window_bounds = map(in_ms, (WINDOW_START, WINDOW_END))
    columns = ["seq", "sensor_id", "reading", *window_bounds, *median_columns]
    return job.presented(lambda rows: rows.select(*columns))


def apply_to_sensor_windows(
    sensor_readings: DataFrame,
    run: Run,
    function: WindowFunction,
    schema: str,
    *,
    size: Duration,
    passes: int = 1,
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Apply a user-defined function to each sensor's readings in each closed window."""
    window_operator = partial(
        apply_to_windows, function=function, schema=schema, passes=passes
    )
    return _window_job(sensor_readings, run, size, max_delay, window_operator)


def reduce_sensor_windows(
    sensor_readings: DataFrame,
    run: Run,
    aggregator: Aggregator,
    *,
    size: Duration,
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Reduce each sensor's closed windows, passing their bounds to the aggregator's final step."""
    window_operator = partial(reduce_windows, aggregator=aggregator)
    return _window_job(sensor_readings, run, size, max_delay, window_operator)


def _window_job(
    sensor_readings: DataFrame,
    run: Run,
    size: Duration,
    max_delay: Duration,
    window_operator,
):
    required_columns = ["sensor_id", "reading", "ts_ms"]
    event_time = timestamp_millis("ts_ms")
    readings = sensor_readings.filter(all_not_null(*required_columns)).select(
        "seq", *required_columns
    )
    compute_windows = partial(
        window_operator, keys=["sensor_id"], time=event_time, size=size
    )
    return closed_window_job(
        readings, run, event_time, size, max_delay, compute_windows
    )


def _outliers(
    factor: float,
    key: tuple,
    start: datetime,
    end: datetime,
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield (reading, median, MAD) for each outlier in a window's (reading, count) rows."""
    value_counts = pa.Table.from_batches(
        batch.select(["reading", "count"]) for batch in rows
    )
    readings = value_counts["reading"].to_numpy()
    counts = value_counts["count"].to_numpy()
    median = _median(readings.astype(float), counts)
    deviations = np.abs(readings - median)
    median_deviation = _median(deviations, counts)
    for reading in readings[deviations > factor * median_deviation]:
        yield reading, median, median_deviation


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cum_counts = counts[order].cumsum()
    low_idx, high_idx = order[
        cum_counts.searchsorted(
            [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], "right"
        )
    ]
    return (values[low_idx] + values[high_idx]) / 2
