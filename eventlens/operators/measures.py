"""Mergeable aggregates, whose partial results can be aggregated again.

Adding new rows to a partial sum gives the total sum, and every measure here has the same property.
This lets a running aggregate continue across the segments of a skewed key and across
micro-batches. Null values are ignored. Subclass :class:`Measure` to add a measure.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    first,
    flatten,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    when,
)

from eventlens.functions import ColumnOrName, to_column, all_not_null


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def constant_partition_key(col_name: str) -> Column:
    """Return a partition key that is always 0, for a window over an input known to be small.

    Spark warns about an unpartitioned window in every micro-batch, and it ignores a literal key.
    """
    return F.hash(col_name).bitwiseAND(0)


class Measure:
    """A per-row value and a Spark aggregate function that can also merge its partial results."""

    aggregate: Callable[[Column], Column]

    def __init__(self, value: ColumnOrName):
        self.value = to_column(value)

    def merge(self, col_name: str, sort_key: Column) -> Column:
        """Aggregate ``col_name`` over a group whose rows are ordered by ``sort_key``."""
        return self.aggregate(col(col_name))

    def shortlist(
        self, df: DataFrame, col_name: str, group_cols: Sequence[str]
    ) -> DataFrame | None:
        """Pre-filter each group for :meth:`merge`, or return None if it can handle all rows."""
        return None

    def prepare(self, df: DataFrame, col_name: str, window: WindowSpec) -> DataFrame:
        """Add any intermediate columns that :meth:`scan` needs."""
        return df

    def scan(self, col_name: str, frame: WindowSpec) -> Column:
        """Aggregate ``col_name`` over an expanding window frame."""
        return self.aggregate(col(col_name)).over(frame)


class Sum(Measure):
    aggregate = staticmethod(F.sum)


class Count(Sum):
    """The number of rows, or of non-null values if ``value`` is given."""

    def __init__(self, value: ColumnOrName | None = None):
        is_counted = lit(True) if value is None else to_column(value).isNotNull()
        super().__init__(is_counted.cast("long"))


class Min(Measure):
    aggregate = staticmethod(F.min)


class Max(Measure):
    aggregate = staticmethod(F.max)


class First(Measure):
    def merge(self, col_name: str, sort_key: Column) -> Column:
        return min_by(col_name, when(col(col_name).isNotNull(), sort_key))

    def scan(self, col_name: str, frame: WindowSpec) -> Column:
        return first(col_name, ignorenulls=True).over(frame)


class Last(Measure):
    def merge(self, col_name: str, sort_key: Column) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), sort_key))

    def scan(self, col_name: str, frame: WindowSpec) -> Column:
        return last(col_name, ignorenulls=True).over(frame)


class TopN(Measure):
    """The ``count`` largest values as a descending array, including duplicates.

    Rank k is computed as a running maximum of per-row candidates. A row's candidate is its own k-th
    value, or the smaller of its j-th value and the (k - j)-th largest value in the preceding rows.
    """

    def __init__(self, value: ColumnOrName, count: int):
        if count < 1:
            raise ValueError(f"expected at least one rank, got {count}")
        super().__init__(when(all_not_null(value), array(value)))
        self._ranks = range(1, count + 1)

    def merge(self, col_name: str, sort_key: Column) -> Column:
        values = flatten(collect_list(col_name))
        return F.slice(sort_array(values, asc=False), 1, len(self._ranks))

    def shortlist(
        self, df: DataFrame, col_name: str, group_cols: Sequence[str]
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(get(col_name, 0).desc())
        )
        return df.withColumn("_place", rank).filter(col("_place") <= len(self._ranks))

    def prepare(self, df: DataFrame, col_name: str, window: WindowSpec) -> DataFrame:
        for rank in self._ranks:
            candidate = get(col_name, rank - 1)
            for rank_in_row in range(1, rank):
                current = get(col_name, rank_in_row - 1)
                prior = F.max(f"_{col_name}_bid{rank - rank_in_row}").over(
                    frame_before_current_row(window)
                )
                candidate = greatest(
                    candidate,
                    when(current < prior, current).when(current >= prior, prior),
                )
            df = df.withColumn(f"_{col_name}_bid{rank}", candidate)
        return df

    def scan(self, col_name: str, frame: WindowSpec) -> Column:
        top_values = [
            F.max(f"_{col_name}_bid{rank}").over(frame) for rank in self._ranks
        ]
        return array_compact(array(*top_values))
