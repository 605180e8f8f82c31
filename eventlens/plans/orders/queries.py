"""Queries that run the order jobs to completion on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.orders import backfill, peaks, prices, tables
from eventlens.sources.replay import replay
from eventlens.sources.tables import read_table
from eventlens.streaming.backfill import run_backfill
from eventlens.streaming.run import Run


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of order prices per region."""
    return run_backfill(prices.maintain_revenue, spark, data_dir, "shop_orders")


def revenue_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add/retract changelog of revenue per region."""
    return run_backfill(prices.log_revenue_changes, spark, data_dir, "shop_orders")


def weighted_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity-weighted average price per region."""
    return prices.average_prices(read_table(spark, data_dir, "shop_orders"))


def weighted_price_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add/retract changelog of the quantity-weighted average price per region."""
    return run_backfill(
        prices.log_average_price_changes, spark, data_dir, "shop_orders"
    )


def top_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two prices per region."""
    return prices.rank_prices(read_table(spark, data_dir, "shop_orders"))


def top_prices_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the top two prices per region, re-emitting all ranks per order."""
    return run_backfill(prices.log_top_price_changes, spark, data_dir, "shop_orders")


def top_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the top two prices per region, emitting only changed ranks."""
    job = prices.log_top_price_changes
    return run_backfill(job, spark, data_dir, "shop_orders", only_changes=True)


def running_point_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intermediate result of folding each region's (price, quantity) points."""
    return run_backfill(prices.fold_price_points, spark, data_dir, "shop_orders")


def order_cost_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders with their cost to CSV and read them back."""
    return run_backfill(tables.export_order_costs, spark, data_dir, "shop_orders")


def order_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and per-column non-null counts of a newly loaded order table."""
    return tables.profile_order_table(read_table(spark, data_dir, "shop_orders"))


def order_peaks_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and busiest minute per region and hour, using streaming SQL."""
    return run_backfill(peaks.query_orders, spark, data_dir, "shop_orders")


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer IDs and names, deduplicated by ID."""
    return tables.list_buyers(read_table(spark, data_dir, "shop_orders"))


def order_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the view with business-facing column names."""
    return run_backfill(tables.publish_order_view, spark, data_dir, "shop_orders")


def region_prefix_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the two-character prefix of their region name."""
    return run_backfill(tables.abbreviate_regions, spark, data_dir, "shop_orders")


def region_words_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order into one row per word in its region name."""
    return run_backfill(tables.split_region_words, spark, data_dir, "shop_orders")


def replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders in arrival order and return each order's micro-batch ID and watermark."""
    orders = read_table(spark, data_dir, "shop_orders").select("seq", "order_time")
    run = Run.fresh(spark)
    return (
        backfill.trace_order_progress(replay(orders, ["seq"], run), run)
        .catch_up()
        .result()
    )
