"""Queries that run the topic jobs to completion against a data directory's message dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.folders import Folder, scratch_folder
from eventlens.plans.topics import audit, messages
from eventlens.sources.tables import read_table, table_path
from eventlens.sources.topics import POSITION_COLUMNS, StoredBroker
from eventlens.streaming.backfill import run_backfill
from eventlens.streaming.consumer import QUARANTINE
from eventlens.streaming.run import Run


def topic_text_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from the ``rates`` and ``heartbeats`` topics as text."""
    source = _open_stored_broker(spark, data_dir)
    run = Run.one_pass(spark)
    topics = ["rates", "heartbeats"]
    return messages.consume_text(source, run, topics=topics, start="earliest").finish()


def topic_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded fields and a validity flag for each tick message."""
    return messages.ingest_ticks(
        _open_stored_broker(spark, data_dir), Run.one_pass(spark)
    ).finish()


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick messages quarantined during ingestion, with hex-encoded payloads."""
    job = messages.ingest_ticks(
        _open_stored_broker(spark, data_dir), Run.one_pass(spark)
    )
    job.finish()
    return job.result(QUARANTINE).select(
        *POSITION_COLUMNS, F.hex("msg_value").alias("value_hex")
    )


def split_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid ticks by id parity and return the message published for each."""
    source = _open_stored_broker(spark, data_dir)
    destination = StoredBroker(scratch_folder(spark))
    return messages.route_by_parity(source, destination, Run.one_pass(spark)).finish()


def topic_to_bucket_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's deduplicated ticks to bucket folders and read them back."""
    return messages.land_in_buckets(
        _open_stored_broker(spark, data_dir), Run.one_pass(spark)
    ).finish()


def topic_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines from the ``order_rows`` topic, with their cost."""
    return messages.follow_order_topic(
        _open_stored_broker(spark, data_dir), Run.one_pass(spark)
    ).finish()


def topic_json_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ticks as JSON messages and read them back from the topic."""
    broker = StoredBroker(scratch_folder(spark))
    job_factory = messages.publish_ticks
    return run_backfill(job_factory, spark, data_dir, "rate_events", destination=broker)


def order_topic_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip orders through a CSV topic and return each with its cost or rejection reason."""
    orders_df = read_table(spark, data_dir, "shop_orders")
    broker = StoredBroker(scratch_folder(spark))
    quarantine_df = messages.insert_orders(orders_df, broker)
    inserted_df = (
        messages.order_topic_table(broker).read().drop("partition_no", "msg_offset")
    )
    return inserted_df.unionByName(quarantine_df, allowMissingColumns=True)


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of tick ids that were delivered once, duplicated or never delivered."""
    return audit.audit_delivery(_open_stored_broker(spark, data_dir))


def _open_stored_broker(spark: SparkSession, data_dir: str) -> StoredBroker:
    return StoredBroker(Folder(spark, table_path(data_dir, "topic_messages")))
