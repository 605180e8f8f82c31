"""Analytics jobs, with one package per event type.

A job takes its inputs as DataFrames named after their tables, and its options as keyword arguments.
Streaming jobs also take a ``run`` argument and return a :class:`~eventlens.streaming.job.Job`.

Each package's ``queries`` module runs its jobs on a directory of tables with the default options.
The adjacent ``NAME.sql`` file holds the equivalent DuckDB SQL for query ``NAME``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
