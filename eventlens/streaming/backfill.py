"""Run a streaming job as a backfill over static tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import stream_table
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run


def run_backfill(
    job_factory: Callable[..., Job],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    **options
) -> DataFrame:
    """Run a job over full tables from ``data_dir`` in a scratch folder and return its output.

    Each table is read as one micro-batch, so file order does not matter and no rows are late.
    """
    streams = [stream_table(spark, data_dir, name) for name in tables]
    return job_factory(*streams, run=Run.one_pass(spark), **options).finish()
