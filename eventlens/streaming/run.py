"""Folder layout and lifecycle of a job run."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import Folder, scratch_folder
from eventlens.functions.time import Duration
from eventlens.streaming.watermarks import Watermark

OUTPUT = "output"
CHECKPOINT = "checkpoint"
LATE_FILTER = "gate"
END_OF_INPUT = "end-of-input"
RUN_NAME_PATTERN = re.compile(r"run-(\d+)")


class Run:
    """The checkpoint, state and outputs of a job, persisted across restarts.

    Runs are numbered folders under a root, and readers use the latest. A new run therefore
    supersedes earlier output without deleting it. Cleaning up old runs is left to the root's owner.
    """

    def __init__(self, folder: Folder):
        self.folder = folder.create()
        self.spark = folder.spark
        self.checkpoint = folder / CHECKPOINT
        self._end_of_input = folder / END_OF_INPUT

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> Run:
        """Create a run superseding all others under ``root``, or a scratch run if it is None."""
        if root is None:
            return cls(scratch_folder(spark))
        folder = Folder(spark, root)
        return cls._numbered(folder, max(cls._numbers(folder), default=0) + 1)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Run:
        """Return the latest run under ``root``, to resume it or read its output.

        Skips runs that failed before starting, e.g. on a mistyped option, unless none has started.
        """
        folder = Folder(spark, root)
        run_numbers = sorted(cls._numbers(folder), reverse=True)
        if not run_numbers:
            raise FileNotFoundError(f"there is no run under {root}")
        runs = (cls._numbered(folder, run_number) for run_number in run_numbers)
        return next(
            (run for run in runs if run.has_begun),
            cls._numbered(folder, run_numbers[0]),
        )

    @classmethod
    def one_pass(cls, spark: SparkSession, root: str | None = None) -> Run:
        """Create a run that reads bounded input as a single micro-batch.

        There are no subsequent batches, so jobs skip saving state for them.
        """
        return cls.fresh(spark, root)._as_one_pass()

    def gate(self) -> Run:
        """Return the nested run for the late filter query that preprocesses this run's input."""
        filter_run = Run(self.folder / LATE_FILTER)
        return (
            filter_run._as_one_pass()
            if self.is_one_pass and not filter_run.has_ended
            else filter_run
        )

    @property
    def is_one_pass(self) -> bool:
        return (self.folder / "one-pass").exists()

    @property
    def name(self) -> str:
        """A stable ID that distinguishes this run's writes from others in a shared folder."""
        return uuid.uuid5(uuid.NAMESPACE_URL, self.folder.qualified_path()).hex

    def output(self, name: str = OUTPUT) -> Folder:
        return self.folder / name

    @property
    def has_begun(self) -> bool:
        """Whether a streaming query has started in this run or a batch job has committed output."""
        has_files = any(
            not name.startswith(("_", ".")) for name in self.output().names()
        )
        return (
            has_files
            or self.checkpoint.exists()
            or (self.folder / LATE_FILTER / CHECKPOINT).exists()
        )

    @property
    def has_ended(self) -> bool:
        return any(name.startswith("marker") for name in self._end_of_input.names())

    def end_input(self) -> None:
        """Mark the next micro-batch as the last one. Call only while the job is stopped."""
        self._end_of_input.write_line(f"marker-{uuid.uuid4().hex}", "end")

    def claim_last_batch(self, batch_id: int) -> bool:
        """Record the first batch after end of input; return True for that batch and its retries."""
        last_batch_folder = self.folder / "last-batch"
        if not last_batch_folder.names():
            (last_batch_folder / str(batch_id)).create()
        return last_batch_folder.names() == [str(batch_id)]

    @property
    def is_closed(self) -> bool:
        return (self.folder / "closed").exists()

    def close(self) -> None:
        """Record that the last micro-batch is committed."""
        (self.folder / "closed").create()

    def end_marker(self) -> DataFrame:
        """Return a stream that emits one row for each call to :meth:`end_input`."""
        return self.spark.readStream.text(self._end_of_input.create().path)

    def watermark(self, max_delay: Duration) -> Watermark:
        """Return a watermark that lags by ``max_delay`` and closes all windows at end of input."""
        return Watermark(max_delay, self.end_marker())

    def _as_one_pass(self) -> Run:
        (self.folder / "one-pass").create()
        self.end_input()
        return self

    @classmethod
    def _numbered(cls, root: Folder, run_number: int) -> Run:
        return cls(root / f"run-{run_number:05d}")

    @staticmethod
    def _numbers(root: Folder) -> list[int]:
        return [
            int(match[1])
            for name in root.names()
            if (match := RUN_NAME_PATTERN.fullmatch(name))
        ]
