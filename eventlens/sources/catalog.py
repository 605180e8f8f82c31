"""Helpers for catalog tables and temporary views with event-time metadata."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.folders import scratch_folder
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.watermarks import Watermark

EVENT_TIME_FLAG = "is_event_time"

_view_registration_lock = threading.Lock()


@contextmanager
def scratch_table(spark: SparkSession, name: str, schema: str) -> Iterator[str]:
    """Create an empty catalog table in scratch space, and drop it on exit."""
    location = scratch_folder(spark).path
    spark.catalog.createTable(name, location, "parquet", StructType.fromDDL(schema))
    try:
        yield name
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


@contextmanager
def temporary_view(
    rows: DataFrame, name: str, event_time: str | None = None
) -> Iterator[str]:
    """Register a temporary view with :func:`register_view`, and drop it on exit."""
    register_view(rows, name, event_time)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def register_view(
    rows: DataFrame,
    name: str,
    event_time: str | None = None,
    watermark: Watermark | None = None,
) -> None:
    """Register a batch or streaming DataFrame as a temporary view.

    For streams, ``watermark`` is applied to the ``event_time`` column so that SQL can group by
    ``window(event_time, ...)`` and emit each window once it closes.
    """
    if event_time is not None:
        metadata = {**rows.schema[event_time].metadata, EVENT_TIME_FLAG: True}
        rows = rows.withMetadata(event_time, metadata)
        rows = rows if watermark is None else watermark.on(rows, event_time)
    rows.createOrReplaceTempView(name)


def query_as_view(
    rows: DataFrame,
    name: str,
    sql: str,
    event_time: str | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Register a view and run ``sql``, which references it as ``IDENTIFIER(:view)``.

    The query is bound to ``rows`` even if another thread registers a view with the same name.
    """
    with _view_registration_lock:
        register_view(rows, name, event_time, watermark)
        return rows.sparkSession.sql(sql, {"view": name})


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Return the position, name, type and flags of each column in a table or view."""
    columns = [
        (
            position,
            f.name,
            f.dataType.simpleString(),
            f.nullable,
            EVENT_TIME_FLAG in f.metadata,
        )
        for position, f in enumerate(spark.table(name).schema, start=1)
    ]
    schema = (
        "column_no int, column_name string, data_type string, is_nullable boolean,"
        " is_event_time boolean"
    )
    return create_dataframe(spark, columns, schema)
