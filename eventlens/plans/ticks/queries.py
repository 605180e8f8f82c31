"""Queries that run the tick jobs to completion over a directory of tables.

The ``arrived_at`` column is used as processing time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.plans.ticks import counts, delivery
from eventlens.sources.tables import stream_table
from eventlens.streaming.backfill import run_backfill
from eventlens.streaming.restarts import RestartsExhaustedError, run_with_restarts
from eventlens.streaming.run import Run

POISON_ID = 77


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per parity and 10-second event-time window."""
    return run_backfill(counts.count_by_event_time, spark, data_dir, "rate_events")


def processing_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per parity and 10-second processing-time window."""
    job = counts.count_by_processing_time
    return run_backfill(job, spark, data_dir, "rate_events", clock="arrived_at")


def window_totals_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ticks per 10-second window, by both event time and processing time."""
    job = counts.total_by_both_clocks
    return run_backfill(job, spark, data_dir, "rate_events", clock="arrived_at")


def split_by_key_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines written to each bucket."""
    return run_backfill(delivery.split_to_text, spark, data_dir, "rate_events")


def split_multi_schema_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines written to each bucket; odd buckets contain only ids."""
    job = delivery.split_to_text
    return run_backfill(
        job, spark, data_dir, "rate_events", narrow_buckets=delivery.ODD_BUCKETS
    )


def split_by_key_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet rows written to each bucket."""
    return run_backfill(delivery.split_to_parquet, spark, data_dir, "rate_events")


def split_multi_schema_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet rows written to each bucket; only odd buckets have a ``flag`` column."""
    job = delivery.split_to_parquet
    return run_backfill(
        job, spark, data_dir, "rate_events", flagged_buckets=delivery.ODD_BUCKETS
    )


def hourly_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines written to each hourly archive partition."""
    job = delivery.archive_hourly
    return run_backfill(job, spark, data_dir, "rate_events", clock="arrived_at")


def csv_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks to the CSV table and read them back."""
    return run_backfill(delivery.insert_into_csv_table, spark, data_dir, "rate_events")


def print_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines of a print table named ``hello`` without printing them."""
    job = delivery.log_ticks
    return run_backfill(
        job, spark, data_dir, "rate_events", identifier="hello", console=None
    )


def fail_fast_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: fail on id 77 until restarts are exhausted, then resume without the check.

    Returns the stored rows with the number of failed runs.
    """
    ticks = stream_table(spark, data_dir, "rate_events")
    run = Run.fresh(spark)
    try:
        guarded_job = delivery.store_guarded(ticks, run, poison_id=POISON_ID)
        failed_runs = run_with_restarts(guarded_job, delay="0 seconds")
    except RestartsExhaustedError as exc:
        failed_runs = exc.failed_runs
    stored_ticks = delivery.store_guarded(ticks, run).catch_up().result()
    return stored_ticks.withColumn("failed_runs", lit(failed_runs))
