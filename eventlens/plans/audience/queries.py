"""Queries that run the page view jobs to completion on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import scratch_folder
from eventlens.plans.audience import active_users, journeys, view_counts
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.backfill import run_backfill
from eventlens.streaming.run import Run


def cumulative_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative distinct users per 5-minute period, every minute and at a final tick."""
    return run_backfill(active_users.track_active_users, spark, data_dir, "page_views")


def active_users_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users per open UTC day in processing time, after ingestion and again when idle."""
    views = stream_table(spark, data_dir, "page_views")
    return active_users.report_active_users(views, Run.fresh(spark)).finish()


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users from the start of the UTC day to the end of each hour."""
    return run_backfill(
        active_users.estimate_daily_users, spark, data_dir, "page_views"
    )


def daily_active_users_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative users for each hour of each day in the Asia/Shanghai time zone."""
    views = read_table(spark, data_dir, "page_views")
    return active_users.backfill_daily_users(views, scratch_folder(spark))


def hourly_views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URL counts per user and hourly window, labelled by window end."""
    return run_backfill(view_counts.count_hourly_views, spark, data_dir, "page_views")


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL count for each user."""
    return run_backfill(view_counts.maintain_view_counts, spark, data_dir, "page_views")


def views_per_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add/retract changelog of URL counts per user."""
    return run_backfill(
        view_counts.log_view_count_changes, spark, data_dir, "page_views"
    )


def running_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with its per-user row number."""
    return run_backfill(view_counts.number_views, spark, data_dir, "page_views")


def view_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of users by URL count."""
    return run_backfill(
        view_counts.maintain_view_histogram, spark, data_dir, "page_views"
    )


def late_corrected_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time, late and total view counts per URL and hour."""
    return run_backfill(view_counts.correct_hourly_views, spark, data_dir, "page_views")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity gap."""
    return run_backfill(journeys.summarise_sessions, spark, data_dir, "page_views")


def views_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the user's views in the preceding 30 minutes."""
    orders = read_table(spark, data_dir, "shop_orders")
    return journeys.attribute_orders(orders, read_table(spark, data_dir, "page_views"))


def approx_disorder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantiles of page view lag behind the watermark."""
    return journeys.measure_disorder(read_table(spark, data_dir, "page_views"))


def late_views_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views that miss their hourly window under each of five watermark delays."""
    return journeys.count_late_views_by_delay(read_table(spark, data_dir, "page_views"))
