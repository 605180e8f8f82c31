"""Line-level text jobs: length totals, integer parsing and row counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from eventlens.folders import Folder
from eventlens.functions.text import parse_int, utf16_length
from eventlens.operators.counters import Counters
from eventlens.operators.measures import Sum
from eventlens.operators.rows import fail_on
from eventlens.operators.running import running
from eventlens.sources.generated import create_dataframe
from eventlens.sources.text import LINE
from eventlens.streaming.job import Job, stateful_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State


def total_line_lengths(text_lines: DataFrame, run: Run) -> Job:
    """Compute each line's length in UTF-16 code units and the running total of all lengths.

    Line terminators are not counted, and the total accumulates across files.
    """

    def transform_batch(lengths: DataFrame, state: State) -> DataFrame:
        running_totals = running(
            lengths, [], ["seq"], {"total_length": Sum("line_length")}, state
        )
        return running_totals.select("seq", "line_length", "total_length")

    lengths = text_lines.select("seq", utf16_length(LINE).alias("line_length"))
    return stateful_job(lengths, run, transform_batch)


def parse_numbers(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each line as a 32-bit integer and add 1. Invalid lines yield null, or fail if strict."""
    numbers = lines.select(LINE, parse_int(LINE).alias("parsed"))
    if strict:
        message = format_string("the line '%s' is not a 32-bit integer", LINE)
        numbers = fail_on(numbers, col("parsed").isNull(), message)
    return numbers.withColumn("incremented", col("parsed").cast("long") + 1)


def copy_and_count(
    text_lines: DataFrame, output: Folder, *, counter: str = "counter"
) -> DataFrame:
    """Copy rows to a new run under the output folder and report the number of rows written."""
    spark = text_lines.sparkSession
    counters = Counters()
    counters.count(text_lines, counter).write.parquet(
        Run.fresh(spark, output.path).output().path
    )
    report = [(counter, counters[counter])]
    return create_dataframe(spark, report, "counter_name string, counter_value bigint")
