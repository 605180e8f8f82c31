"""Schemas and batch and streaming readers for the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.folders import Folder

# ``seq`` is a unique sequence number assigned by the ingestion log, increasing in arrival order.
# ``arrived_at`` is the ingestion time, and ``ts_ms`` is the event time in epoch milliseconds.
SCHEMAS = {
    "page_views": "seq bigint, user_name string, url string, view_time timestamp",
    "shop_orders": (
        "seq bigint, region_name string, user_id bigint, user_name string, price double,"
        " quantity bigint, order_time timestamp"
    ),
    "taxi_rides": (
        "seq bigint, ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp,"
        " start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint,"
        " taxi_id bigint, driver_id bigint, arrived_at timestamp"
    ),
    "taxi_fares": (
        "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp,"
        " payment_type string, tip float, tolls float, total_fare float, arrived_at timestamp"
    ),
    "driver_directory": "driver_id bigint, driver_name string",
    "card_transactions": "seq bigint, account_id bigint, ts_ms bigint, amount double",
    "sensor_readings": "seq bigint, sensor_id bigint, channel string, reading bigint, ts_ms bigint",
    "rate_events": "id bigint, ts_ms bigint, arrived_at timestamp",
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary,"
        " sent_at timestamp"
    ),
    "shape_events": "seq bigint, color string, shape string",
    "pattern_rules": "seq bigint, rule_name string, first_shape string, second_shape string",
    "text_lines": "seq bigint, file_name string, line_text string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Stream a Parquet file or folder. By default, each micro-batch reads all new files."""
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(to_streaming_path(spark, path))
    )


def to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to an exact-match glob, since Spark only streams folders and globs."""
    return f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
