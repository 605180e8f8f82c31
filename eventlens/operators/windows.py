"""Epoch-aligned tumbling and sliding time windows, with inclusive start and exclusive end."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct
from pyspark.sql.types import StructType

from eventlens.functions import ColumnOrName
from eventlens.functions.time import Duration, interval
from eventlens.operators.key_runs import to_arrow_batches, group_batches_by_key
from eventlens.operators.user_aggregate import Aggregator, aggregate_with
from eventlens.streaming.watermarks import EVENT_CLOCK, Watermark

WINDOW_START = "window_start"
WINDOW_END = "window_end"

WindowFunction = Callable[
    [tuple, datetime, datetime, Iterable[pa.RecordBatch]], Iterable[tuple]
]


def assign_windows(
    rows: DataFrame,
    time: ColumnOrName,
    size: Duration,
    slide: Duration | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Emit each row once per window it falls in, with the window bounds. Null times are dropped.

    If ``watermark`` is given, also add the event-time column used to close the window.
    """
    window = F.window(time, interval(size), interval(size if slide is None else slide))
    windowed_df = (
        rows.withColumn("_window", window)
        .withColumns(
            {WINDOW_START: col("_window.start"), WINDOW_END: col("_window.end")}
        )
        .drop("_window")
    )
    return (
        windowed_df
        if watermark is None
        else watermark.apply(windowed_df, WINDOW_END, lead=size)
    )


def window_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: Duration,
    *aggregates: Column,
    slide: Duration | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Return the keys, window bounds and ``aggregates`` for each key and non-empty window."""
    watermark_cols = [] if watermark is None else [EVENT_CLOCK]
    windowed_df = assign_windows(rows, time, size, slide, watermark)
    return (
        windowed_df.groupBy(*keys, WINDOW_START, WINDOW_END, *watermark_cols)
        .agg(*aggregates)
        .drop(EVENT_CLOCK)
    )


def apply_to_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: Duration,
    function: WindowFunction,
    schema: str,
    passes: int = 1,
) -> DataFrame:
    """Call ``function(key, start, end, batches)`` per key and window and return the rows it yields.

    ``batches`` holds the window's rows as Arrow batches and can be iterated up to ``passes`` times.
    They are streamed from Spark's sort, so a window need not fit in memory. However, a single task
    processes each window; :func:`reduce_windows` and :func:`window_aggregate` distribute that work.
    """
    group_cols = [*keys, WINDOW_START, WINDOW_END]
    input_cols = rows.columns
    result_schema = StructType.fromDDL(schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        runs = group_batches_by_key(batches, [*group_cols, "_pass"])
        for (*key, start, end), scans in groupby(runs, lambda run: run[0][:-1]):
            bounds = start.astimezone(UTC), end.astimezone(UTC)
            yield from function(
                tuple(key), *bounds, _MultiPassBatches(scans, input_cols)
            )

    return (
        assign_windows(rows, time, size)
        .repartition(*group_cols)
        .withColumn("_pass", explode(sequence(lit(1), lit(passes))))
        .sortWithinPartitions(*group_cols, "_pass")
        .mapInArrow(
            lambda batches: to_arrow_batches(process_partition(batches), result_schema),
            result_schema,
        )
    )


def select_in_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: Duration,
    value: str,
    function: WindowFunction,
    schema: str,
) -> DataFrame:
    """Keep rows whose ``value`` is selected by ``function`` per key and window, adding the bounds.

    ``function(key, start, end, batches)`` receives each distinct ``value`` once, with its ``count``.
    It yields each selected value followed by the fields of ``schema``, which are added to the
    matching rows. The count and join are distributed, so only a window's distinct values pass
    through a single task. ``rows`` is scanned twice.
    """
    windowed_df = assign_windows(rows, time, size)
    join_keys = [*keys, WINDOW_START, WINDOW_END, value]
    counts_df = windowed_df.groupBy(*join_keys).count()

    def select_values(
        key: tuple, start: datetime, end: datetime, batches
    ) -> Iterator[tuple]:
        return (
            (*key, start, end, *result) for result in function(key, start, end, batches)
        )

    result_schema = (
        f"{counts_df.select(*join_keys).schema.toNullable().toDDL()}, {schema}"
    )
    selected_df = apply_to_windows(
        counts_df, keys, WINDOW_START, size, select_values, result_schema
    )
    selected_df = selected_df.withColumn("_on", struct(*join_keys)).drop(*join_keys)
    return (
        windowed_df.withColumn("_on", struct(*join_keys))
        .join(selected_df, "_on")
        .drop("_on")
    )


def reduce_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: Duration,
    aggregator: Aggregator,
) -> DataFrame:
    """Return the keys, bounds and results per window, with partial aggregation before the shuffle.

    The key passed to :meth:`Aggregator.results` ends with the window's start and end.
    """
    windowed_df = assign_windows(rows, time, size)
    return aggregate_with(windowed_df, [*keys, WINDOW_START, WINDOW_END], aggregator)


class _MultiPassBatches:
    """An iterable over a window's batches. Each pass consumes the next copy of the rows from Spark."""

    def __init__(self, scans: Iterator[tuple], fields: list[str]):
        self._scans, self._fields = scans, fields

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for _, batches in self._scans:
            return (batch.select(self._fields) for batch in batches)
        raise ValueError(
            "the function went through a window more often than passes allows"
        )
