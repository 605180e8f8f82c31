"""Queries that run the sensor jobs to completion over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.sensors import arrivals, channels, outliers, windows
from eventlens.streaming.backfill import run_backfill


def running_sum_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's running sum and latest event time so far."""
    return run_backfill(arrivals.track_totals, spark, data_dir, "sensor_readings")


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running minimum at each reading, with other fields from its first row."""
    return run_backfill(arrivals.track_minimum, spark, data_dir, "sensor_readings")


def running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the full row that holds its sensor's running minimum."""
    return run_backfill(arrivals.track_minimum_row, spark, data_dir, "sensor_readings")


def count_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and mean of every three consecutive readings per sensor."""
    return run_backfill(
        arrivals.average_count_windows, spark, data_dir, "sensor_readings"
    )


def pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of every two consecutive readings per sensor."""
    return run_backfill(arrivals.average_pairs, spark, data_dir, "sensor_readings")


def sensor_quiet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sensor's row count each time it has been inactive for one second."""
    return run_backfill(
        arrivals.report_quiet_sensors, spark, data_dir, "sensor_readings"
    )


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of readings per sensor and 3-millisecond window."""
    return run_backfill(windows.sum_windows, spark, data_dir, "sensor_readings")


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum reading per sensor and 3-millisecond window."""
    return run_backfill(windows.find_window_minima, spark, data_dir, "sensor_readings")


def sensor_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their sensor's hourly median."""
    return run_backfill(outliers.find_outliers, spark, data_dir, "sensor_readings")


def late_reading_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late readings and positive on-time readings, each with its route."""
    return run_backfill(
        windows.capture_late_readings, spark, data_dir, "sensor_readings"
    )


def negative_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its route, ``negative`` or ``main``."""
    return run_backfill(
        windows.divert_negative_readings, spark, data_dir, "sensor_readings"
    )


def tumbling_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join channel A and B readings in the same 2-millisecond tumbling window."""
    return run_backfill(channels.pair_in_windows, spark, data_dir, "sensor_readings")


def sliding_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join channel A and B readings once per shared sliding window (2 ms size, 1 ms slide)."""
    job = channels.pair_in_windows
    return run_backfill(job, spark, data_dir, "sensor_readings", slide="1 millisecond")


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each channel A reading to channel B readings from 2 ms before to 1 ms after it."""
    return run_backfill(channels.pair_in_intervals, spark, data_dir, "sensor_readings")


def session_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join channel A and B readings in the same session window, with gaps of at most 1 ms."""
    return run_backfill(channels.pair_in_sessions, spark, data_dir, "sensor_readings")
