"""A sink that routes the rows of a stream to named side outputs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventlens.operators.rows import MAIN_ROUTE, ROUTE, with_route
from eventlens.sinks.buckets import BucketLayout, split_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run


def side_output_job(
    stream_df: DataFrame, run: Run, side_outputs: Mapping[str, Column]
) -> Job:
    """Route rows matching a condition to its named side output, and all other rows to ``main``.

    Each output has its own folder. ``job.result(name)`` reads one; ``job.result()`` reads them all.
    """
    routed_df = with_route(stream_df, side_outputs)
    job = split_job(routed_df, run, ROUTE, [BucketLayout(stream_df.columns)], "parquet")
    return with_route_outputs(job, MAIN_ROUTE, *side_outputs)


def with_route_outputs(job: Job, *routes: str) -> Job:
    """Add a named output for each route by filtering the main output on its ``route`` column."""

    def read_route(route: str) -> DataFrame:
        return job.result().filter(col(ROUTE) == route).drop(ROUTE)

    return job.with_outputs(**{route: partial(read_route, route) for route in routes})
