"""Word counts. Words are lowercased sequences of ASCII letters, digits and underscores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, count, explode, lit, substring_index

from eventlens.functions.records import format_tuple
from eventlens.functions.text import tokenize
from eventlens.operators.counting import number_occurrences
from eventlens.operators.rows import repartition_small_table
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.console import print_lines
from eventlens.sources.text import LINE, stream_lines
from eventlens.streaming.job import Job, custom_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State


def count_words(lines: DataFrame, run: Run) -> Job:
    """Write a (word,count) text line with the running count for each word occurrence.

    The main output parses those lines back into columns; the ``lines`` output is the raw text.
    """
    output_log = BatchLog(run.output(), "text")

    def process_batch(batch_df: DataFrame, state: State) -> None:
        words = batch_df.select(explode(tokenize(LINE)).alias("word"))
        counts = number_occurrences(words, ["word"], "running_count", state)
        output_log.append(
            counts.select(format_tuple(*counts.columns).alias("value")), state.batch_id
        )

    def read_counts() -> DataFrame:
        fields = btrim("value", lit("()"))
        return output_log.read().select(
            substring_index(fields, ",", 1).alias("word"),
            substring_index(fields, ",", -1).cast("long").alias("running_count"),
        )

    return custom_job(
        lines.select(LINE),
        run,
        process_batch,
        {OUTPUT: read_counts, "lines": output_log.read},
    )


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str | None = None
) -> DataFrame:
    """Run :func:`count_words` on text files in a new run; print results if no output path is set."""
    job = count_words(stream_lines(spark, input_path), Run.one_pass(spark, output_path))
    counts = job.finish()
    if not output_path:
        print_lines(job.result("lines"))
    return counts


def total_words(documents: DataFrame) -> DataFrame:
    """Count how often each word occurs in a collection of documents."""
    words = repartition_small_table(documents.select("text")).select(
        explode(tokenize("text")).alias("word")
    )
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def measure_word_spread(text_lines: DataFrame) -> DataFrame:
    """Measure whether each word is spread across many files or concentrated in a few.

    Occurrences are first counted per file, then aggregated per word into the total count, the
    number of files and the maximum per-file count.
    """
    return (
        text_lines.select("file_name", explode(tokenize(LINE)).alias("word"))
        .groupBy("word", "file_name")
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("files"),
            F.max("count").alias("most_in_one_file"),
        )
    )
