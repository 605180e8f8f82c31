"""Queries that run the text jobs to completion over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlens.folders import scratch_folder
from eventlens.plans.text import lines, words
from eventlens.sources.tables import read_table
from eventlens.streaming.backfill import run_backfill

NUMBERS_FOLDER = "numbers/"


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence in the text files with the word's running count."""
    return run_backfill(words.count_words, spark, data_dir, "text_lines")


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count of each word across all documents."""
    return words.total_words(read_table(spark, data_dir, "documents"))


def word_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count, number of files containing it, and maximum per-file count."""
    return words.measure_word_spread(read_table(spark, data_dir, "text_lines"))


def running_length_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's length and the running total."""
    return run_backfill(lines.total_line_lengths, spark, data_dir, "text_lines")


def number_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line in the numbers folder with its parsed value and that value plus 1."""
    text_lines = read_table(spark, data_dir, "text_lines")
    return lines.parse_numbers(
        text_lines.filter(col("file_name").startswith(NUMBERS_FOLDER))
    )


def job_row_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines processed by a copy job."""
    return lines.copy_and_count(
        read_table(spark, data_dir, "text_lines"), scratch_folder(spark)
    )
