"""Queries that run the pattern matching jobs to completion over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.shapes import patterns
from eventlens.sources.tables import read_table
from eventlens.streaming.backfill import run_backfill


def pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all items against the latest version of each rule."""
    rules = read_table(spark, data_dir, "pattern_rules")
    job = patterns.match_fixed_rules
    return run_backfill(job, spark, data_dir, "shape_events", rule_table=rules)


def pattern_match_rule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each item against the rules in effect when it arrived."""
    job = patterns.match_changing_rules
    return run_backfill(job, spark, data_dir, "shape_events", "pattern_rules")
