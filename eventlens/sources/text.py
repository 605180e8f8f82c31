"""Readers for line-delimited text files on a local or distributed file system."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import to_streaming_path

LINE = "line_text"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder into the ``line_text`` column."""
    return spark.read.text(path).toDF(LINE)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from a single file, or from files as they arrive in a folder."""
    return spark.readStream.text(to_streaming_path(spark, path)).toDF(LINE)
