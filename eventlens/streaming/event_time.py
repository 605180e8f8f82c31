"""Event-time jobs that write late rows to a side output.

Spark drops rows that are behind its watermark. To preserve them, a separate upstream query, the
late filter, routes them to the ``late`` side output and stages on-time rows for the main query.
Spark's watermark is derived from the staged rows, so none of them can arrive behind it.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from eventlens.folders import write_once
from eventlens.functions import ColumnOrName, all_not_null
from eventlens.functions.time import Duration, last_instant
from eventlens.operators.progress import (
    advance_watermark,
    buffer_until_window_close,
    is_overdue,
)
from eventlens.operators.rows import multiplex, union_all, demultiplex
from eventlens.sinks.batch_log import BatchLog
from eventlens.sources.catalog import query_as_view
from eventlens.sources.tables import stream_parquet
from eventlens.streaming.job import (
    NO_EMPTY_BATCHES,
    Job,
    append_job,
    custom_job,
    with_empty_fallback,
    stateful_job,
)
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import Watermark

LATE = "late"


class LateRowsOutput:
    """The ``late`` side output of a run, with the same schema as ``stream``."""

    def __init__(self, run: Run, stream: DataFrame):
        self._log = BatchLog(run.output(LATE))
        self._is_possible = not run.is_one_pass
        self.read = with_empty_fallback(self._log.read, stream)

    def divert(self, batch_df: DataFrame, is_late: Column, state: State) -> DataFrame:
        """Write a micro-batch's late rows to the side output and return its on-time rows."""
        if not self._is_possible:
            return batch_df
        self._log.append(batch_df.filter(is_late), state.batch_id)
        return batch_df.filter(~is_late)


def late_filtered_job(
    stream: DataFrame,
    run: Run,
    time: ColumnOrName | list[Column],
    max_delay: Duration,
    build_job: Callable[[DataFrame, Watermark], Job],
    *,
    due: Column | None = None,
    refuse: Column | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> Job:
    """Build a job over the on-time rows by calling ``build_job(on_time_df, watermark)``.

    A row is late if it matches ``refuse``, or if an earlier micro-batch had a ``time`` more than
    ``max_delay`` past the row's ``due`` time, which defaults to its event time. ``condense``
    optionally pre-aggregates each micro-batch. A one-pass run has no earlier batch, so it skips
    the late filter unless ``condense`` is set.

    For multiplexed inputs, ``time`` lists one column per input. Each has its own watermark, so one
    input can run ahead of the others.
    """
    late_output = LateRowsOutput(run, stream)
    watermark = run.watermark(max_delay)
    if run.is_one_pass and condense is None:
        return build_job(stream, watermark).with_outputs(**{LATE: late_output.read})
    filter_run, condense = run.gate(), condense or (lambda df: df)

    def filter_batch(batch_df: DataFrame, state: State) -> None:
        is_late = lit(False) if refuse is None else refuse
        for index, time_col in enumerate(time if isinstance(time, list) else [time]):
            watermark_state = state / f"clock-{index}"
            is_late |= is_overdue(
                time_col if due is None else due, max_delay, watermark_state
            )
            if not state.is_last:
                advance_watermark(batch_df, time_col, watermark_state)
        on_time_df = late_output.divert(batch_df, is_late, state)
        # Publish each batch atomically, because the main query may be reading concurrently.
        batch_name = f"batch-{state.batch_id}"
        if not (filter_run.output() / batch_name).exists():
            write_once(condense(on_time_df), filter_run.folder / batch_name)
            (filter_run.folder / batch_name).move_to(filter_run.output() / batch_name)

    path = filter_run.output().create().path
    schema = condense(stream).schema
    job = build_job(
        stream_parquet(run.spark, path, schema, recursiveFileLookup="true"), watermark
    )
    filter_job = custom_job(stream, filter_run, filter_batch, {})
    return replace(job, feeder=filter_job).with_outputs(**{LATE: late_output.read})


def join_job(
    inputs: Sequence[tuple[DataFrame, str]],
    run: Run,
    join: Callable[..., DataFrame],
    max_delay: Duration,
) -> Job:
    """Build a job that appends the result of ``join(*streams, watermark)``.

    ``inputs`` pairs each stream with its event-time column. Spark's stream-stream join keeps every
    row in state for future batches. A one-pass run has only one batch, so it uses a batch join,
    which is much cheaper and lets Spark split skewed groups.
    """
    multiplexed_df = multiplex(*(stream for stream, _ in inputs))
    time_cols = [
        col(side)[name] for side, (_, name) in zip(multiplexed_df.columns, inputs)
    ]

    def join_batch(batch_df: DataFrame, state: State) -> DataFrame:
        # Filters are not pushed down to a micro-batch scan, so materialize the batch to keep each
        # input from also scanning the others.
        return join(
            *demultiplex(state.pin(batch_df) if len(inputs) > 1 else batch_df), None
        )

    def build_job(on_time_df: DataFrame, _: Watermark) -> Job:
        if run.is_one_pass:
            return stateful_job(on_time_df, run, join_batch)
        job = append_job(join(*demultiplex(on_time_df), Watermark(max_delay)), run)
        return replace(job, settings=NO_EMPTY_BATCHES)

    job = late_filtered_job(multiplexed_df, run, time_cols, max_delay, build_job)
    return job.with_outputs(**{LATE: lambda: union_all(demultiplex(job.result(LATE)))})


def sql_job(
    stream: DataFrame, run: Run, view: str, sql: str, time: str, max_delay: Duration
) -> Job:
    """Build a job that appends the result of streaming ``sql`` over a view watermarked on ``time``.

    The SQL references the view by name or as ``IDENTIFIER(:view)`` and defines its own windows.
    Rows with a null event time are dropped. Spark's watermark starts at the Unix epoch, so earlier
    rows count as late, except in a one-pass run, which executes the SQL as a batch query.
    """

    def build_job(on_time_df: DataFrame, watermark: Watermark) -> Job:
        result_stream = query_as_view(on_time_df, view, sql, time, watermark)
        if not run.is_one_pass:
            return append_job(result_stream, run)
        return stateful_job(
            on_time_df,
            run,
            lambda batch_df, _: query_as_view(batch_df, view, sql, time),
        )

    timestamped_df = stream.filter(all_not_null(time))
    return late_filtered_job(
        timestamped_df, run, time, max_delay, build_job, refuse=unix_micros(time) < 0
    )


def closed_window_job(
    stream: DataFrame,
    run: Run,
    time: ColumnOrName,
    size: Duration,
    max_delay: Duration,
    transform: Callable[[DataFrame], DataFrame],
) -> Job:
    """Build a job that appends the result of a batch ``transform`` over closed tumbling windows."""

    def transform_batch(batch_df: DataFrame, state: State) -> DataFrame:
        return transform(
            buffer_until_window_close(batch_df, time, size, max_delay, state)
        )

    return buffering_job(
        stream, run, last_instant(time, size), max_delay, transform_batch
    )


def buffering_job(
    stream: DataFrame,
    run: Run,
    due: ColumnOrName,
    max_delay: Duration,
    transform_batch: Callable[[DataFrame, State], DataFrame],
) -> Job:
    """Build a job for a transform that uses ``buffer_until_due``, passing it only on-time rows."""
    output = BatchLog(run.output())
    late_output = LateRowsOutput(run, stream)

    def process_batch(batch_df: DataFrame, state: State) -> None:
        on_time_df = late_output.divert(
            batch_df, is_overdue(due, max_delay, state / "clock"), state
        )
        output.append(transform_batch(on_time_df, state), state.batch_id)

    return custom_job(
        stream, run, process_batch, {OUTPUT: output.read, LATE: late_output.read}
    )
