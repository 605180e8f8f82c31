"""User-defined Python aggregates that, unlike grouped pandas UDFs, never load a whole group."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, inline, lit
from pyspark.sql.types import ArrayType, StructType

from eventlens.operators.changelog import IS_ADD
from eventlens.operators.key_runs import to_arrow_batches, group_batches_by_key
from eventlens.streaming.state import FULL_INPUT_STATE, State

RESULTS = "results"


class Aggregator:
    """Base class for user-defined aggregates. Accumulators must be picklable; results match ``schema``.

    Each task accumulates its own rows, and the accumulators are then merged. A row may therefore be
    retracted from a different accumulator than the one it was added to.
    """

    schema: str

    def create(self) -> Any:
        """Create an empty accumulator."""
        raise NotImplementedError

    def add(self, accumulator: Any, batch: pa.RecordBatch) -> Any:
        raise NotImplementedError

    def retract(self, accumulator: Any, batch: pa.RecordBatch) -> Any:
        """Undo :meth:`add`. Only needed for changelogs."""
        raise NotImplementedError

    def merge(self, accumulator: Any, other: Any) -> Any:
        """Merge two accumulators. Merge order is not guaranteed."""
        raise NotImplementedError

    def results(self, key: tuple, accumulator: Any) -> Iterable[dict | tuple]:
        """Return the group's result rows: one for an ordinary aggregate, any number for a ranking."""
        raise NotImplementedError


def aggregate_with(
    df: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Apply ``aggregator`` to each group of a batch DataFrame and return the keys and results."""
    return explode_results(
        aggregate_changes(df.withColumn(IS_ADD, lit(True)), keys, aggregator)
    )


def aggregate_changes(
    changes_df: DataFrame,
    keys: Sequence[str],
    aggregator: Aggregator,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Aggregate a changelog, adding rows where ``is_add`` is true and retracting the rest.

    Returns the keys and a ``results`` array for each changed group. The array is empty if the group
    has no rows left. Tasks aggregate locally first, so only their accumulators are shuffled.
    """
    partial_schema = changes_df.select(*keys).schema.toNullable()
    partial_schema.add("_rows", "long").add("_accumulator", "binary")
    result_type = ArrayType(StructType.fromDDL(aggregator.schema))
    merged_schema = StructType(list(partial_schema)).add(RESULTS, result_type)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, runs in groupby(
            group_batches_by_key(batches, [*keys, IS_ADD]), lambda run: run[0][:-1]
        ):
            accumulator, row_count = aggregator.create(), 0
            for (*_, is_add), key_batches in runs:
                update, sign = (
                    (aggregator.add, 1) if is_add else (aggregator.retract, -1)
                )
                for batch in key_batches:
                    accumulator = update(accumulator, batch)
                    row_count = row_count + sign * batch.num_rows
            yield *key, row_count, pickle.dumps(accumulator)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, key_batches in group_batches_by_key(batches, keys):
            partials = (
                (partial_count, pickle.loads(serialized))
                for batch in key_batches
                for partial_count, serialized in zip(
                    *batch.drop_columns(keys).to_pydict().values()
                )
            )
            row_count, accumulator = next(partials)
            for partial_count, other in partials:
                row_count = row_count + partial_count
                accumulator = aggregator.merge(accumulator, other)
            results = list(aggregator.results(key, accumulator)) if row_count else []
            yield *key, row_count, pickle.dumps(accumulator), results

    partials_df = changes_df.sortWithinPartitions(*keys, desc(IS_ADD)).mapInArrow(
        lambda batches: to_arrow_batches(compute_partials(batches), partial_schema),
        partial_schema,
    )
    if (saved_df := state.read(keys, keys_of=changes_df)) is not None:
        partials_df = partials_df.unionByName(saved_df)
    group_cols = keys or [lit(False)]
    merged_df = (
        partials_df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(
            lambda batches: to_arrow_batches(merge_partials(batches), merged_schema),
            merged_schema,
        )
    )
    if not state.is_last:
        merged_df = state.pin(merged_df)
        state.upsert(merged_df.drop(RESULTS), keys, keep=col("_rows") != 0)
    return merged_df.select(*keys, RESULTS)


def explode_results(aggregated_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`aggregate_changes` into one row per result."""
    return aggregated_df.select(*aggregated_df.drop(RESULTS).columns, inline(RESULTS))
