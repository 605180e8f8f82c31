"""Order table and view definitions, and jobs that apply SQL functions to orders."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventlens.folders import Folder, materialize
from eventlens.functions.registry import SPLIT_WORDS, SUBSTRING_BETWEEN
from eventlens.operators.rows import rename_by_position
from eventlens.sinks.csv_table import CsvTable
from eventlens.sources.catalog import (
    describe,
    query_as_view,
    scratch_table,
    temporary_view,
)
from eventlens.streaming.job import Job, append_job
from eventlens.streaming.run import Run

ORDER_FIELDS = ["region_name", "user_id", "user_name", "price", "quantity"]
ORDER_LINE_SCHEMA = "user_id bigint, price double, quantity bigint"
ORDER_REPORT_SCHEMA = "country string, customer_id bigint, customer_name string, revenue double, event_time timestamp"


def cost_table(run: Run) -> CsvTable:
    """Return the run's CSV table of order lines. Cost is computed on read and never stored."""
    return CsvTable(
        run.output(), ORDER_LINE_SCHEMA, computed={"cost": "price * quantity"}
    )


def load_cost_table(
    shop_orders: DataFrame, output: Folder, *, append: bool = False
) -> DataFrame:
    """Load orders into a new CSV table, or append to the latest one, and return its contents.

    Only user_id, price and quantity are stored. Cost is a computed column, so it stays consistent.
    """
    table = cost_table((Run.latest if append else Run.fresh)(output.spark, output.path))
    table.insert(shop_orders.select("user_id", "price", "quantity"))
    return table.read()


def export_order_costs(shop_orders: DataFrame, run: Run) -> Job:
    """Export orders with their cost to a CSV table that skips malformed lines on read."""
    table = CsvTable(
        run.output(), f"{ORDER_LINE_SCHEMA}, cost double", skip_malformed=True
    )
    order_lines = shop_orders.select("user_id", "price", "quantity")
    return table.insert_stream(
        order_lines.withColumn("cost", col("quantity") * col("price")), run
    )


def profile_order_table(shop_orders: DataFrame) -> DataFrame:
    """Load orders into a temporary table and report its view's schema and non-null counts.

    This is a dry run of a real load: the table and view are dropped from the catalog afterwards.
    """
    spark = shop_orders.sparkSession
    source_orders = shop_orders.select(
        "region_name", "user_id", "user_name", "price", "order_time"
    )
    with scratch_table(
        spark, f"orders_{uuid.uuid4().hex}", ORDER_REPORT_SCHEMA
    ) as table:
        source_orders.write.insertInto(table)
        with temporary_view(spark.table(table), f"{table}_view", "event_time") as view:
            orders = spark.table(view)
            non_null_counts = orders.agg(
                *(count(name).alias(name) for name in orders.columns)
            )
            column_counts = non_null_counts.unpivot(
                [], orders.columns, "column_name", "filled_rows"
            )
            schema_info = describe(spark, view)
            report = schema_info.join(column_counts, "column_name").select(
                *schema_info.columns, "filled_rows"
            )
            return materialize(report)


def list_buyers(shop_orders: DataFrame) -> DataFrame:
    """Deduplicate buyers by user_id, keeping an arbitrary one of each user's name variants."""
    return shop_orders.select("user_id", "user_name").dropDuplicates(["user_id"])


def publish_order_view(
    shop_orders: DataFrame, run: Run, *, view: str = "order_stream"
) -> Job:
    """Register an order view with business-facing column names and append its rows to the output.

    The view stays registered, so other queries in the session can read the same stream by name.
    """
    orders = shop_orders.select(*ORDER_FIELDS)
    renamed_orders = rename_by_position(
        orders, "country", "customer_id", "customer_name", "revenue"
    )
    return append_job(
        query_as_view(renamed_orders, view, "SELECT * FROM IDENTIFIER(:view)"), run
    )


def abbreviate_regions(
    shop_orders: DataFrame, run: Run, *, begin: int = 0, end: int = 2
) -> Job:
    """Abbreviate each order's region name using the SQL function substring_between.

    Offsets are zero-based Unicode code point positions, and ``end`` is exclusive. Shorter names are
    not truncated.
    """
    SUBSTRING_BETWEEN.register(run.spark)
    prefix = SUBSTRING_BETWEEN("region_name", begin, end).alias("prefix")
    return append_job(shop_orders.select("seq", "region_name", prefix), run)


def split_region_words(shop_orders: DataFrame, run: Run, *, inner: bool = False) -> Job:
    """Lateral join orders to their region name's words, using an outer join unless ``inner``."""
    SPLIT_WORDS.register(run.spark)
    orders = shop_orders.select("seq", "region_name")
    return append_job(SPLIT_WORDS.join(orders, "region_name", outer=not inner), run)
