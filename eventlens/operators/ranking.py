"""Top-N, global row numbers and exact medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number

from eventlens.folders import materialize
from eventlens.functions import ColumnOrName
from eventlens.operators.measures import Count, Sum
from eventlens.operators.running import before, running
from eventlens.streaming.state import FULL_INPUT_STATE, State


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so skewed keys add no extra cost.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or globally if there are no keys."""
    return running(df, keys, order_cols, {output_col: Count()}, state).drop(
        before(output_col)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of each key's values, at any cardinality.

    Spark's built-in median holds a group's distinct values in one task's memory. This instead
    counts each value and uses the cumulative counts to select the one or two middle values.
    """
    counts_df = materialize(
        df.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    )
    # Prepend a row with the negated group size so the doubled running count crosses zero at the
    # median. This avoids joining the group sizes back.
    offsets_df = counts_df.groupBy(*keys).agg((-F.sum("count")).alias("_step"))
    steps_df = counts_df.select(*keys, value, (col("count") * 2).alias("_step"))
    steps_df = steps_df.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_df = running(steps_df, keys, [value], {"_balance": Sum("_step")})
    is_middle = (col(before("_balance")) <= 0) & (col("_balance") >= 0)
    return (
        cumulative_df.filter(is_middle | col(value).isNull())
        .groupBy(*keys)
        .agg((-F.min("_step")).alias("count"), avg(value).alias("median"))
    )
