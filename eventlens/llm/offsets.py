"""Global prefix sums over an ordered table, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    spark_partition_id,
)

from eventlens.folders import materialize
from eventlens.operators.segments import DEFAULT_MIN_ROWS, MIN_ROWS_CONFIG_KEY


def with_offsets(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``amounts``, ordered by ``order_by``.

    Rows are range-partitioned and materialized. Only per-partition totals are collected, and each
    partition is offset by the totals of the preceding ones. Tied rows accumulate one at a time.
    """
    # With no explicit count, Spark starts from the shuffle partitions and coalesces small ones.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_stats = (
        partitioned.groupBy("range")
        .agg(count("*"), *map(F.sum, amounts.values()))
        .collect()
    )
    totals = {partition_id: sums for partition_id, _, *sums in partition_stats}
    start_offsets = [[0] * len(amounts)]
    for partition_id in range(max(totals, default=0)):
        partition_totals = totals.get(partition_id, [0] * len(amounts))
        start_offsets.append(
            [
                offset + total
                for offset, total in zip(start_offsets[-1], partition_totals)
            ]
        )

    # Without adaptive execution, partitions can still be too small to justify a task each.
    min_rows = int(df.sparkSession.conf.get(MIN_ROWS_CONFIG_KEY, str(DEFAULT_MIN_ROWS)))
    max_partition_rows = max((n_rows for _, n_rows, *_ in partition_stats), default=1)
    merge_factor = max(min_rows // max_partition_rows, 1)
    start_offsets = start_offsets[::merge_factor]
    partitioned = partitioned.withColumn(
        "range", (col("range") / merge_factor).cast("int")
    )

    partition_start = from_json(lit(str(start_offsets)), "array<array<bigint>>")[
        col("range")
    ]
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        name: partition_start[index]
        + coalesce(F.sum(amount).over(preceding_rows), lit(0))
        for index, (name, amount) in enumerate(amounts.items())
    }
    return (
        partitioned.repartitionById(len(start_offsets), "range")
        .withColumns(offsets)
        .drop("range")
    )
