"""Jobs that consume from or publish to topics. Ticks are JSON, e.g. {"id":4,"timestamp":17}."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.folders import materialize
from eventlens.functions import all_not_null
from eventlens.functions.codecs import decode_json, encode_json
from eventlens.functions.numbers import is_finite, remainder
from eventlens.functions.text import decode_utf8
from eventlens.operators.distinct import deduplicate_with_key_log
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.buckets import read_buckets, write_buckets
from eventlens.sources.topic_table import TopicTable
from eventlens.sources.topics import (
    POSITION_COLUMNS,
    Broker,
    StartingOffsets,
    deduplicate_messages,
)
from eventlens.streaming.consumer import RECORD, consumer_job
from eventlens.streaming.job import Job, stateful_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State

TICK_MESSAGE_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("timestamp", LongType())]
)


def consume_text(
    source: Broker,
    run: Run,
    *,
    topics: Sequence[str],
    start: StartingOffsets = "latest",
) -> Job:
    """Subscribe to topics and store each message's value as text.

    Invalid UTF-8 bytes are replaced with U+FFFD, so a malformed message cannot fail the job.
    """

    def process_batch(batch_df: DataFrame, state: State) -> DataFrame:
        value_text = decode_utf8("msg_value").alias("value_text")
        return deduplicate_messages(batch_df, source, state).select(
            *POSITION_COLUMNS, value_text
        )

    messages_df = source.subscribe(topics, run, start).select(
        *POSITION_COLUMNS, "msg_value"
    )
    return stateful_job(messages_df, run, process_batch)


def ingest_ticks(
    source: Broker,
    run: Run,
    *,
    topic: str = "rates",
    start: StartingOffsets = "earliest",
    readers: int | None = None,
    strict: bool = False,
) -> Job:
    """Decode each tick message into a typed row, using any number of parallel readers.

    A valid message is a JSON object with an integer id, and a timestamp that is an integer, null or
    absent. Invalid messages produce a row with null tick fields and are written to the
    ``quarantine`` side output. In strict mode, they fail the job instead.
    """
    output_log = BatchLog(run.output())

    def write_batch(decoded_df: DataFrame, state: State) -> None:
        is_valid = all_not_null(RECORD).alias("is_valid")
        ticks_df = decoded_df.select(
            "partition_no", "msg_offset", is_valid, *_tick_columns()
        )
        output_log.append(ticks_df, state.batch_id)

    options = {"start": start, "readers": readers, "strict": strict}
    return consumer_job(
        source, topic, run, decode_tick(), write_batch, output_log.read, **options
    )


def route_by_parity(
    source: Broker,
    destination: Broker,
    run: Run,
    *,
    topic: str = "rates",
    odd_topic: str = "test1",
    even_topic: str = "test2",
    start: StartingOffsets = "earliest",
    strict: bool = False,
) -> Job:
    """Route ticks by id parity: the full record to ``even_topic``, or only the id to ``odd_topic``.

    The job output records the message published for each source partition and offset.
    """
    output_log = BatchLog(run.output())
    tick_id = col(f"{RECORD}.id")
    timestamp = col(f"{RECORD}.timestamp")
    is_even = tick_id % 2 == 0

    def publish_batch(decoded_df: DataFrame, state: State) -> None:
        payload = when(is_even, encode_json(tick_id, timestamp)).otherwise(
            encode_json(tick_id)
        )
        routed_df = decoded_df.filter(all_not_null(RECORD)).select(
            "partition_no",
            "msg_offset",
            when(is_even, even_topic).otherwise(odd_topic).alias("topic"),
            _key(tick_id),
            payload.alias("msg_value"),
        )
        destination.publish(routed_df, f"{run.name}-{state.batch_id}")
        output_log.append(routed_df, state.batch_id)

    options = {"start": start, "strict": strict}
    job = consumer_job(
        source, topic, run, decode_tick(), publish_batch, output_log.read, **options
    )
    return job.presented(
        lambda df: df.select("partition_no", "msg_offset", *_message_text_columns())
    )


def land_in_buckets(
    source: Broker,
    run: Run,
    *,
    topic: str = "rates",
    buckets: int = 10,
    start: StartingOffsets = "earliest",
    strict: bool = False,
) -> Job:
    """Deduplicate ticks across micro-batches and write them to Parquet, partitioned by bucket."""

    def write_batch(decoded_df: DataFrame, state: State) -> None:
        ticks_df = decoded_df.filter(all_not_null(RECORD)).select(*_tick_columns())
        deduplicated_df = deduplicate_with_key_log(
            ticks_df, ["ts_ms", "id"], state / "ticks"
        )
        bucketed_df = deduplicated_df.withColumn("bucket", remainder("id", buckets))
        write_buckets(bucketed_df, run, "bucket", str(state.batch_id))

    def read_output() -> DataFrame:
        return read_buckets(run, "bucket int, id bigint, ts_ms bigint")

    options = {"start": start, "strict": strict}
    return consumer_job(
        source, topic, run, decode_tick(), write_batch, read_output, **options
    )


def publish_ticks(
    rate_events: DataFrame, destination: Broker, run: Run, *, topic: str = "rates_out"
) -> Job:
    """Publish each tick as a JSON message keyed by id. The job result is read from the topic."""
    payload = encode_json("id", col("ts_ms").alias("timestamp"))
    messages_df = rate_events.select(
        lit(topic).alias("topic"), _key(col("id")), payload.alias("msg_value")
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination.publish(batch_df, f"{run.name}-{batch_id}")

    outputs = {
        OUTPUT: lambda: destination.read([topic]).select(*_message_text_columns())
    }
    return Job(run, messages_df.writeStream.foreachBatch(publish_batch), outputs)


def order_topic_table(broker: Broker, topic: str = "order_rows") -> TopicTable:
    """Return a table backed by a topic of CSV order lines, with a computed cost column."""
    schema = "user_id bigint, price double, quantity int"
    return TopicTable(broker, topic, schema, computed={"cost": "price * quantity"})


def follow_order_topic(source: Broker, run: Run, *, topic: str = "order_rows") -> Job:
    """Ingest order lines from a CSV topic as typed rows with their cost."""
    return order_topic_table(source, topic).follow(run)


def insert_orders(
    shop_orders: DataFrame,
    destination: Broker,
    *,
    topic: str = "order_rows",
    strict: bool = False,
) -> DataFrame:
    """Insert valid orders into the CSV topic and return the rejected ones with a reason.

    Prices must be finite and quantities must fit in a 32-bit integer. In strict mode, an invalid
    order fails the job before anything is inserted.
    """
    price = col("price")
    quantity = col("quantity")
    rejection_reason = when(~is_finite(price), "price_not_finite").when(
        ~quantity.eqNullSafe(quantity.try_cast("int")), "quantity_too_large"
    )
    orders_df = shop_orders.select(
        "user_id", price, quantity, rejection_reason.alias("reason")
    )
    quarantine_df = materialize(orders_df.filter(all_not_null("reason")))
    if strict and (invalid_order := quarantine_df.first()):
        raise ValueError(f"the topic {topic} cannot hold {invalid_order}")
    valid_df = orders_df.filter(col("reason").isNull()).drop("reason")
    order_topic_table(destination, topic).insert(valid_df)
    return quarantine_df


def decode_tick() -> Column:
    """Decode ``msg_value`` into a tick struct, or null if the message is invalid."""
    return decode_json("msg_value", TICK_MESSAGE_SCHEMA, required={"id"})


def _tick_columns() -> tuple[Column, Column]:
    return col(f"{RECORD}.id"), col(f"{RECORD}.timestamp").alias("ts_ms")


def _key(tick_id: Column) -> Column:
    return tick_id.cast("string").cast("binary").alias("msg_key")


def _message_text_columns() -> tuple[Column, Column, Column]:
    return (
        col("topic").alias("out_topic"),
        decode_utf8("msg_key").alias("out_key"),
        decode_utf8("msg_value").alias("out_value"),
    )
