"""A sink that exports a table as lines of text."""

from pyspark.sql import DataFrame

from eventlens.folders import Folder
from eventlens.functions.records import format_record
from eventlens.streaming.run import Run


def export_records(df: DataFrame, root: Folder) -> DataFrame:
    """Write one comma-separated line per row to a new run under ``root``, and return the lines."""
    path = Run.fresh(root.spark, root.path).output().path
    df.select(format_record(df.schema)).write.text(path)
    return root.spark.read.text(path).toDF("line")
