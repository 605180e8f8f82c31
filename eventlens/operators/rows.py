"""Stateless row-level transformations."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct, when
from pyspark.sql.types import StructType

ROUTE = "route"
MAIN_ROUTE = "main"


def rename_by_position(df: DataFrame, *names: str) -> DataFrame:
    """Rename columns by position, dropping trailing columns that have no new name."""
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.select(*df.columns[: len(names)]).toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``, like a SQL INSERT."""
    renamed_df = df.toDF(*schema.names)
    return renamed_df.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def multiplex(*dfs: DataFrame) -> DataFrame:
    """Union tables or streams, with one struct column per input that is null in other inputs' rows."""
    return union_all(
        df.select(struct("*").alias(f"in_{i}")) for i, df in enumerate(dfs)
    )


def demultiplex(df: DataFrame) -> list[DataFrame]:
    """Split the output of :func:`multiplex` back into its inputs."""
    return [df.filter(col(name).isNotNull()).select(f"{name}.*") for name in df.columns]


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since it may be a single Parquet row group.

    A table that already has more partitions than there are cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def with_route(df: DataFrame, side_outputs: Mapping[str, Column]) -> DataFrame:
    """Add ``route``: the first side output whose condition is true, otherwise ``main``."""
    routes = (when(condition, name) for name, condition in side_outputs.items())
    return df.withColumn(ROUTE, coalesce(*routes, lit(MAIN_ROUTE)))


def fail_on(df: DataFrame, is_invalid: Column, message: Column) -> DataFrame:
    """Pass rows through unchanged, failing the job with ``message`` on the first invalid row.

    The check is a filter, so it runs even if no downstream step reads the columns it validates.
    """
    return df.filter(
        when(is_invalid, raise_error(message).cast("boolean")).otherwise(True)
    )
