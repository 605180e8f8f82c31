"""Streaming jobs that can run continuously, incrementally on a schedule, or to completion."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.functions.time import Duration, interval
from eventlens.session import shuffle_partitions
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.keyed_table import KeyedTable
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.run import END_OF_INPUT, OUTPUT, Run
from eventlens.streaming.state import BatchState, State

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]

# Applied to each query unless already set on the session.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge a hot key's rows into sessions before they are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# For queries whose output never waits for the watermark: an empty batch would only evict state,
# which the next non-empty batch does anyway.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On local disk, Spark's default checkpoint file manager spawns several shell commands per commit.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

PROGRESS_CHECK_SECONDS = 30
INPUT_AFTER_END_MESSAGE = "no input can be processed after the run's last micro-batch"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Job:
    """A streaming query bound to a run. Restarting it resumes from the run's checkpoint.

    ``feeder`` is an upstream job that writes this job's input. The two start and stop together.
    """

    run: Run
    writer: DataStreamWriter
    outputs: Mapping[str, Reader]
    settings: Mapping[str, str] = field(default_factory=dict)
    every: Duration = "10 seconds"
    feeder: Job | None = None

    def start(self, trigger_interval: Duration | None = None) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        trigger_interval = self.every if trigger_interval is None else trigger_interval
        query = self._start(processingTime=interval(trigger_interval))
        if not self._is_fed():
            return query
        try:
            return _ChainedQuery(query, self.feeder.start(trigger_interval))
        except BaseException:
            query.stop()
            raise

    def follow(self, trigger_interval: Duration | None = None) -> None:
        """Like :meth:`start`, but block until the query is stopped or fails."""
        _await_query(self.start(trigger_interval))

    def catch_up(self) -> Job:
        """Process available input and stop. Open windows and timers are kept for the next start."""
        if self._is_fed():
            self.feeder.catch_up()
        if self.run.has_ended and self.run.has_begun:
            # A restarted query only closes its windows if a new row triggers a batch.
            self.run.end_input()
        nonempty_batch_count = _await_query(self._start(availableNow=True))
        if self.run.has_ended:
            if nonempty_batch_count > 1:
                raise RuntimeError(INPUT_AFTER_END_MESSAGE)
            self.run.close()
        return self

    def finish(self) -> DataFrame:
        """Process the remaining input, close all windows and timers, and return the output."""
        if not self.run.has_ended:
            self.catch_up()
            self.run.end_input()
        if not self.run.is_closed:
            self.catch_up()
        return self.result()

    def result(self, name: str = OUTPUT) -> DataFrame:
        """Return the rows committed to the main output, or to the named side output."""
        return self.outputs[name]()

    def iterate(self) -> Iterator[Row]:
        """Finish the job and iterate over its output, loading one partition at a time."""
        return self.finish().toLocalIterator()

    def presented(self, transform: Callable[[DataFrame], DataFrame]) -> Job:
        """Return a copy of this job that applies ``transform`` when its main output is read."""
        return self.with_outputs(**{OUTPUT: lambda: transform(self.result())})

    def with_outputs(self, **outputs: Reader) -> Job:
        """Return a copy of this job with the given output readers added or replaced."""
        return replace(self, outputs={**self.outputs, **outputs})

    def triggered(self, trigger_interval: Duration) -> Job:
        """Return a copy of this job with a new default trigger interval for :meth:`start`."""
        return replace(self, every=trigger_interval)

    def _is_fed(self) -> bool:
        return self.feeder is not None and not (
            self.run.is_closed or self.feeder.run.is_closed
        )

    def _start(self, **trigger) -> StreamingQuery:
        if self.run.is_closed:
            raise RuntimeError(INPUT_AFTER_END_MESSAGE)
        spark = self.run.spark
        shuffle_conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions(spark))}
        defaults = {**STREAM_DEFAULTS, **shuffle_conf, **self.settings}
        checkpoint = self.run.checkpoint.qualified_path()
        if checkpoint.startswith("file:"):
            defaults |= LOCAL_DISK_DEFAULTS
        with _session_defaults(spark, defaults):
            return (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


class _ChainedQuery(StreamingQuery):
    """A handle for a running query and the upstream query that writes its input."""

    def __init__(self, query: StreamingQuery, feeder: StreamingQuery):
        super().__init__(query._jsq)
        self._feeder = feeder

    def processAllAvailable(self) -> None:
        self._feeder.processAllAvailable()
        super().processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for either query to terminate, raising its exception if it failed."""
        deadline = time.monotonic() + (math.inf if timeout is None else timeout)
        while time.monotonic() < deadline:
            if self._feeder.awaitTermination(0.5) or super().awaitTermination(0.5):
                return True
        return False

    def stop(self) -> None:
        self._feeder.stop()
        super().stop()


def append_job(stream: DataFrame, run: Run) -> Job:
    """Build a job that appends a stream to the run's Parquet output."""
    path = run.output().create().path
    writer = stream.writeStream.format("parquet").option("path", path)
    outputs = {OUTPUT: lambda: run.spark.read.schema(stream.schema).parquet(path)}
    return Job(run, writer, outputs)


def upsert_job(agg_df: DataFrame, run: Run, keys: Sequence[str]) -> Job:
    """Build a job that syncs a table with a streaming aggregation by upserting changed groups."""
    table = KeyedTable(run.output(), keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return Job(
        run, writer, {OUTPUT: with_empty_fallback(table.read, agg_df)}, NO_EMPTY_BATCHES
    )


def stateful_job(
    stream: DataFrame,
    run: Run,
    transform_batch: Callable[[DataFrame, State], DataFrame],
) -> Job:
    """Build a job that appends ``transform_batch(batch_df, state)`` for each micro-batch."""
    output = BatchLog(run.output())

    def process_batch(batch_df: DataFrame, state: State) -> None:
        output.append(transform_batch(batch_df, state), state.batch_id)

    return custom_job(stream, run, process_batch, {OUTPUT: output.read})


def custom_job(
    stream: DataFrame,
    run: Run,
    process_batch: Callable[[DataFrame, State], None],
    outputs: Mapping[str, Reader],
) -> Job:
    """Build a job that calls ``process_batch(batch_df, state)`` to write each batch's outputs.

    End of input is signaled by a possibly empty batch whose state has ``is_last`` set. After a
    failure, the batch is replayed with the same rows and state.
    """
    state_tables: dict[str, KeyedTable] = {}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_last = run.has_ended
        if is_last and not run.claim_last_batch(batch_id):
            if batch_df.isEmpty():
                return
            raise RuntimeError(INPUT_AFTER_END_MESSAGE)
        state = BatchState(
            folder=run.folder / "state",
            batch_id=batch_id,
            is_last=is_last,
            tables=state_tables,
        )
        try:
            # Don't cache the last batch: it saves no state, so it is read fewer times, and it can
            # be an entire table.
            process_batch(batch_df if state.is_last else state.pin(batch_df), state)
        finally:
            state.unpin_all()

    return Job(
        run,
        with_trigger_stream(stream, run.end_marker()).writeStream.foreachBatch(
            handle_batch
        ),
        outputs,
    )


def with_empty_fallback(read: Reader, template_df: DataFrame) -> Reader:
    """Wrap ``read`` to return no rows, with ``template_df``'s schema, until output is written."""

    def read_or_empty() -> DataFrame:
        try:
            return read()
        except FileNotFoundError:
            return create_dataframe(
                template_df.sparkSession, [], template_df.schema.toDDL()
            )

    return read_or_empty


def with_trigger_stream(stream: DataFrame, trigger_stream: DataFrame) -> DataFrame:
    """Return the rows of ``stream``, also running a batch whenever ``trigger_stream`` has a row."""
    return stream.unionByName(
        trigger_stream.filter(lit(False)).select(), allowMissingColumns=True
    )


def _await_query(query: StreamingQuery) -> int:
    """Wait for a query to terminate and return the number of batches that had input rows.

    Logs a warning if Spark drops late rows, as it does for a watermark with no upstream late filter.
    """
    last_batch_id = -1
    nonempty_batch_count = 0
    has_stopped = False
    try:
        while not has_stopped:
            has_stopped = query.awaitTermination(PROGRESS_CHECK_SECONDS)
            for progress in query.recentProgress:
                data_sources = (
                    s for s in progress.sources if END_OF_INPUT not in s.description
                )
                if progress.batchId <= last_batch_id or not any(
                    s.numInputRows for s in data_sources
                ):
                    continue
                last_batch_id, nonempty_batch_count = (
                    progress.batchId,
                    nonempty_batch_count + 1,
                )
                if dropped := sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                ):
                    log.warning(
                        "left out at least %d rows that came later than max_delay",
                        dropped,
                    )
    finally:
        query.stop()
    return nonempty_batch_count


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting query clones the session."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
