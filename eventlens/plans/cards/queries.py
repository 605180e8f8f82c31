"""Queries that run the card jobs to completion on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.cards import fraud
from eventlens.sources.tables import read_table
from eventlens.streaming.backfill import run_backfill


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges above 500.00 that directly follow one below 1.00 within an hour."""
    return run_backfill(fraud.detect_fraud, spark, data_dir, "card_transactions")


def fraud_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts labelled as detected in arrival order, event-time order or both."""
    return fraud.audit_fraud_alerts(read_table(spark, data_dir, "card_transactions"))
