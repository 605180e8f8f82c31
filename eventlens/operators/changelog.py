"""Add/retract changelogs for running aggregates.

Spark's update mode merges all changes in a micro-batch and never reports previous values. A
changelog records every change as ordinary rows: ``is_add`` is false for a retraction and true for
an addition, and the ``order`` columns identify the input row that caused the change.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    inline,
    lit,
    nullifzero,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from eventlens.folders import materialize
from eventlens.functions import ColumnOrName, to_column, all_not_null
from eventlens.functions.numbers import (
    decimal_part,
    decimal_residual,
    weighted_cents,
    truncated_average,
)
from eventlens.operators.measures import Count, TopN, Last, Sum
from eventlens.operators.running import Measures, before, running
from eventlens.streaming.state import FULL_INPUT_STATE, State

IS_ADD = "is_add"

# A result field with this name is used for change detection but is dropped from the changelog.
VERSION = "_version"


@dataclass(frozen=True)
class TableAggregate:
    """An aggregate that maps many input rows to any number of result rows.

    ``measures`` are the accumulators, and ``emit`` converts their values, keyed by name, into an
    array of structs: the aggregate's current result rows. ``prepare(rows, keys, order, state)`` may
    add columns that the measures need.
    """

    measures: Measures
    emit: Callable[[Mapping[str, Column]], Column]
    prepare: (
        Callable[[DataFrame, Sequence[str], Sequence[str], State], DataFrame] | None
    ) = None


def count_of(value: ColumnOrName, output_col: str) -> TableAggregate:
    """Build an aggregate that counts the rows where ``value`` is not null."""
    return TableAggregate(
        {"_count": Count(value)}, lambda m: _single_row_array(output_col, m["_count"])
    )


def sum_of(value: ColumnOrName, output_col: str) -> TableAggregate:
    """Build a sum of finite doubles, stored as a decimal so each retraction matches its addition.

    Every non-zero value counts as a change, even one too small to affect the sum.
    """
    measures = {
        "_exact": Sum(decimal_part(value)),
        "_inexact": Last("_rest"),
        VERSION: Count(nullifzero(value)),
    }

    def prepare(
        rows: DataFrame, keys: Sequence[str], order: Sequence[str], state: State
    ):
        """Sum the residuals that do not fit a decimal as doubles. Rounding depends on how a key is
        partitioned, so the sum is materialized once for each row that changes it, then reused.
        """
        residual = decimal_residual(value)
        residual_rows = rows.filter(residual != 0)
        if residual_rows.count() == 0:
            return rows.withColumn("_rest", lit(None).cast("double"))
        summed = running(
            residual_rows, keys, order, {"_rest": Sum(residual)}, state / "rest"
        )
        materialized = materialize(summed.select(*rows.columns, "_rest"))
        return materialized.unionByName(
            rows.filter(zeroifnull(residual) == 0), allowMissingColumns=True
        )

    def emit(sums: Mapping[str, Column]) -> Column:
        total = sums["_exact"] + zeroifnull(sums["_inexact"])
        return array(struct(total.alias(output_col), sums[VERSION].alias(VERSION)))

    return TableAggregate(measures, emit, prepare)


def weighted_average_of(
    value: ColumnOrName, weight: ColumnOrName, output_col: str
) -> TableAggregate:
    """Build a weighted average of finite values, truncated to an integer."""
    return TableAggregate(
        {"_cents": Sum(weighted_cents(value, weight)), "_weight": Sum(weight)},
        lambda m: _single_row_array(
            output_col, truncated_average(m["_cents"], m["_weight"])
        ),
    )


def top_n_of(
    value: ColumnOrName, n: int, output_col: str, rank_col: str
) -> TableAggregate:
    """Build an aggregate that emits a row per top-``n`` value. Ties get separate ranks."""

    def add_rank(element: Column, index: Column) -> Column:
        return struct((index + 1).alias(rank_col), element.alias(output_col))

    return TableAggregate(
        {"_top": TopN(value, n)}, lambda m: transform(m["_top"], add_rank)
    )


def changelog(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: TableAggregate,
    *,
    only_changes: bool = True,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """For each input row, retract the key's previous result rows and add the new ones.

    Unchanged result rows are omitted unless ``only_changes`` is false.
    """
    if aggregate.prepare is not None:
        rows = aggregate.prepare(rows, keys, order, state)
    measures = {**aggregate.measures, "_rows": Count()}
    new_result = aggregate.emit({name: col(name) for name in aggregate.measures})
    old_result = aggregate.emit(
        {name: col(before(name)) for name in aggregate.measures}
    )
    results = running(rows, keys, order, measures, state).select(
        *order,
        *keys,
        when(col("_rows") > 1, old_result).otherwise(array()).alias("_old"),
        new_result.alias("_new"),
    )

    def build_change(is_add: bool, result_col: str, compare_col: str) -> Column:
        changed = (
            array_except(result_col, compare_col) if only_changes else col(result_col)
        )
        return struct(lit(is_add).alias(IS_ADD), changed.alias("_changed"))

    changes = array(
        build_change(False, "_old", "_new"), build_change(True, "_new", "_old")
    )
    return (
        results.select(*order, *keys, inline(changes))
        .select(*order, IS_ADD, *keys, inline("_changed"))
        .drop(VERSION)
    )


def upsert_changelog(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[ColumnOrName],
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Return the changelog from upserting each key's highest-``precedence`` row; nulls rank lowest.

    When a micro-batch contains a higher-ranked row, it is added and the previous row is retracted.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    rank = struct(
        *(to_column(part).alias(f"part{n}") for n, part in enumerate(precedence))
    )
    version = struct(rank.alias("rank"), struct(*value_cols).alias("row"))
    null_version = when(lit(False), version)
    versions = rows.select(*keys, version.alias("_new"), null_version.alias("_old"))
    if (saved := state.read(keys, keys_of=rows)) is not None:
        versions = versions.unionByName(saved.withColumn("_old", col("_new")))
    latest = versions.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("_new", "_old"))
    )
    changed = latest.filter(~col("_new").eqNullSafe(col("_old")))
    if not state.is_last:
        changed = state.pin(changed)
        state.upsert(changed.drop("_old"), keys)
    retract_and_add = stack(lit(2), lit(False), "_old.row", lit(True), "_new.row")
    changes = changed.select(*keys, retract_and_add.alias(IS_ADD, "_row"))
    return changes.filter(all_not_null("_row")).select(IS_ADD, *keys, "_row.*")


def _single_row_array(name: str, value: Column) -> Column:
    return array(struct(value.alias(name)))
