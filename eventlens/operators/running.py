"""Per-key running aggregates that stay parallel under data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, first, lit, struct

from eventlens.operators.measures import (
    Measure,
    frame_before_current_row,
    constant_partition_key,
    frame_through_current_row,
)
from eventlens.operators.rows import union_all
from eventlens.operators.segments import SEGMENT, plan_segments
from eventlens.streaming.state import FULL_INPUT_STATE, State

Measures = Mapping[str, Measure]

# Null on summary rows, so they sort before the input rows and seed their running aggregates.
IS_INPUT_ROW = "_is_input"


def before(name: str) -> str:
    """Return the name of the column that holds measure ``name`` excluding the current row."""
    return f"{name}_before"


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Add running measures per key: ``NAME`` includes the current row, ``NAME_before`` excludes it.

    ``order_cols`` must be unique within a key; with no keys, the measures are global. Skewed keys
    are split into segments, each seeded with one summary row for all preceding rows, so the input
    is shuffled once. It is scanned several times, so materialize it first if it is expensive.
    """
    segments = plan_segments(df, keys, order_cols)
    values_df = _with_measure_values(df, measures, state.read(keys, keys_of=df))
    if not state.is_last:
        state.upsert(_aggregate_measures(values_df, keys, order_cols, measures), keys)

    group_cols = list(keys)
    if segments is not None:
        group_cols.append(SEGMENT)
        values_df = segments.assign(values_df, only=col(IS_INPUT_ROW))
        summaries_df = _aggregate_measures(
            values_df.filter(segments.is_split), group_cols, order_cols, measures
        )
        seed_df = _scan(summaries_df, _window(keys, [SEGMENT]), measures).select(
            *group_cols, *(col(before(name)).alias(name) for name in measures)
        )
        values_df = values_df.unionByName(seed_df, allowMissingColumns=True)

    cumulative_df = _scan(
        values_df, _window(group_cols, [IS_INPUT_ROW, *order_cols]), measures
    )
    passthrough_cols = [name for name in df.columns if name not in measures]
    return cumulative_df.filter(IS_INPUT_ROW).select(
        *passthrough_cols, *measures, *map(before, measures)
    )


def totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    previous_df: DataFrame | None = None,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` to one row per key, merging in any totals from ``previous_df``."""
    return _aggregate_measures(
        _with_measure_values(df, measures, previous_df), keys, order_cols, measures
    )


def _with_measure_values(
    df: DataFrame, measures: Measures, previous_df: DataFrame | None
) -> DataFrame:
    value_exprs = {name: measure.value for name, measure in measures.items()}
    df = df.withColumns({**value_exprs, IS_INPUT_ROW: lit(True)})
    return (
        df
        if previous_df is None
        else df.unionByName(previous_df, allowMissingColumns=True)
    )


def _aggregate_measures(
    values_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Aggregate to one row per group, with partial aggregation in each task before the shuffle."""
    sort_key = struct(IS_INPUT_ROW, *order_cols)
    agg_exprs = {
        name: measure.merge(name, sort_key).alias(name)
        for name, measure in measures.items()
    }
    prefiltered_dfs = {
        name: df
        for name, measure in measures.items()
        if (
            df := measure.shortlist(
                values_df.select(*group_cols, name), name, group_cols
            )
        )
        is not None
    }
    direct_names = [name for name in measures if name not in prefiltered_dfs]
    agg_dfs = (
        [
            values_df.groupBy(*group_cols).agg(
                *(agg_exprs[name] for name in direct_names)
            )
        ]
        if direct_names
        else []
    )
    if not prefiltered_dfs:
        return agg_dfs[0]
    agg_exprs |= {
        name: first(name, ignorenulls=True).alias(name) for name in direct_names
    }
    combined_df = union_all([*agg_dfs, *prefiltered_dfs.values()])
    return combined_df.groupBy(*group_cols).agg(*agg_exprs.values())


def _scan(values_df: DataFrame, window: WindowSpec, measures: Measures) -> DataFrame:
    columns = {}
    for name, measure in measures.items():
        values_df = measure.prepare(values_df, name, window)
        columns[name] = measure.scan(name, frame_through_current_row(window))
        columns[before(name)] = measure.scan(name, frame_before_current_row(window))
    return values_df.withColumns(columns)


def _window(group_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    # group_cols is empty only for segment summaries or for an input too small to split.
    return Window.partitionBy(
        *group_cols or [constant_partition_key(order_cols[-1])]
    ).orderBy(*order_cols)
