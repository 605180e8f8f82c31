"""Generated data sources: literal rows and synthetic ticks."""

import time
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TICK_MS = 1000


def create_dataframe(
    spark: SparkSession, values: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ticks(
    spark: SparkSession, count: int = 100, start_ms: int | None = None
) -> DataFrame:
    """Generate ``count`` ticks with ids from 0, one second apart from ``start_ms`` or now."""
    return _as_ticks(spark.range(count), start_ms)


def tick_stream(
    spark: SparkSession, rows_per_batch: int = 1, start_ms: int | None = None
) -> DataFrame:
    """Generate an unbounded tick stream. Set ``start_ms`` for stable timestamps across restarts."""
    reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", rows_per_batch
    )
    return _as_ticks(reader.load().select(col("value").alias("id")), start_ms)


def _as_ticks(ids_df: DataFrame, start_ms: int | None) -> DataFrame:
    start_ms = time.time_ns() // 1_000_000 if start_ms is None else start_ms
    ts_ms = col("id") * TICK_MS + start_ms
    return ids_df.select(
        "id", ts_ms.alias("ts_ms"), current_timestamp().alias("arrived_at")
    )
