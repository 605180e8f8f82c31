"""A console sink for monitoring a running job."""

import sys
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from eventlens.functions.records import format_tuple
from eventlens.sinks.batch_log import BatchLog
from eventlens.streaming.job import Job, with_empty_fallback
from eventlens.streaming.run import OUTPUT, Run

Console = Literal["stdout", "stderr"]


def print_lines(lines_df: DataFrame, console: Console = "stdout") -> None:
    """Print a single-column DataFrame on the driver, fetching one partition at a time."""
    output_stream = {"stdout": sys.stdout, "stderr": sys.stderr}[console]
    for (line,) in lines_df.toLocalIterator():
        print(line, file=output_stream)


@dataclass(frozen=True)
class PrintTable:
    """A write-only table that logs each inserted row as ``IDENTIFIER> +I(4,17)``.

    Without an identifier, the line is just ``(4,17)``. Streamed lines are saved to the run's
    output. Lines are printed if ``console`` is set.
    """

    identifier: str | None = None
    console: Console | None = "stdout"

    def lines(self, df: DataFrame) -> DataFrame:
        prefix = "" if self.identifier is None else f"{self.identifier}> +I"
        return df.select(concat(lit(prefix), format_tuple(*df.columns)).alias("line"))

    def insert(self, df: DataFrame) -> None:
        if self.console:
            print_lines(self.lines(df), self.console)

    def insert_stream(self, stream_df: DataFrame, run: Run) -> Job:
        output_log = BatchLog(run.output())

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_log.append(self.lines(batch_df), batch_id)
            self.insert(batch_df)

        outputs = {OUTPUT: with_empty_fallback(output_log.read, self.lines(stream_df))}
        return Job(run, stream_df.writeStream.foreachBatch(write_batch), outputs)
