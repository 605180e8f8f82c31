"""Ordered per-key folds with a function that need not be associative."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from eventlens.operators.key_runs import group_batches_by_key
from eventlens.operators.running import IS_INPUT_ROW
from eventlens.streaming.state import FULL_INPUT_STATE, State


def running_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    combine: Callable[[tuple, tuple], tuple],
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Replace ``value_cols`` with the running ``combine(acc, values)``, seeded by the first row.

    The fold cannot be parallelized, so each key streams through one task. If the logic can be
    expressed as measures, :func:`~eventlens.operators.running.running` also splits hot keys.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key_batches in group_batches_by_key(batches, keys):
            acc = None
            for batch in key_batches:
                row_values = zip(*(batch[name].to_pylist() for name in value_cols))
                folded = list(accumulate(row_values, combine, initial=acc))[
                    -batch.num_rows :
                ]
                acc = folded[-1]
                folded_columns = dict(zip(value_cols, zip(*folded)))
                input_columns = dict(zip(batch.schema.names, batch.columns))
                yield pa.RecordBatch.from_pydict(
                    input_columns | folded_columns, batch.schema
                )

    # A key's saved values sort before its new rows, so the fold resumes from them.
    input_df = df.withColumn(IS_INPUT_ROW, lit(True))
    if (saved := state.read(keys, keys_of=df)) is not None:
        input_df = input_df.unionByName(saved, allowMissingColumns=True)
    sorted_df = input_df.repartition(*keys).sortWithinPartitions(
        *keys, IS_INPUT_ROW, *order
    )
    results = (
        sorted_df.mapInArrow(fold_partition, input_df.schema.toNullable())
        .filter(IS_INPUT_ROW)
        .drop(IS_INPUT_ROW)
    )
    if not state.is_last:
        results = state.pin(results)
        latest_values = (
            max_by(name, struct(*order)).alias(name) for name in value_cols
        )
        state.upsert(results.groupBy(*keys).agg(*latest_values), keys)
    return results
