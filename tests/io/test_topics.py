"""All messages here are made up for the tests, and some are corrupt on purpose."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventlens.folders import Folder
from eventlens.operators.distinct import deduplicate_with_key_log
from eventlens.plans.topics import messages
from eventlens.sources.topics import MESSAGE_SCHEMA, KafkaBroker, StoredBroker
from eventlens.streaming.consumer import consumer_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import BatchState
from tests.compare import to_multiset, count_scanned_rows


@pytest.fixture
def dump(feed):
    return feed(MESSAGE_SCHEMA)


@pytest.fixture
def source(spark, dump):
    return StoredBroker(Folder(spark, str(dump.folder)))


@pytest.fixture
def destination(spark, tmp_path):
    return StoredBroker(Folder(spark, str(tmp_path / "broker")))


def message(offset: int, value: bytes | None, partition: int = 0):
    return "rates", partition, offset, None, value, 0


def test_routes_ticks_by_parity_and_quarantines_malformed_messages(
    dump, source, destination, run
):
    dump.add(
        message(0, b'{"id":-1,"timestamp":5}'),
        message(1, b'{"id":2}'),
        message(2, b"\xff"),
    )
    job = messages.route_by_parity(source, destination, run).catch_up()
    published_df = destination.read(["test1", "test2", "rates"])
    assert to_multiset(published_df.select("topic", "msg_key", "msg_value")) == Counter(
        [("test1", b"-1", b'{"id":-1}'), ("test2", b"2", b'{"id":2,"timestamp":null}')]
    )
    assert to_multiset(job.result("quarantine")) == Counter([("rates", 0, 2, b"\xff")])


def test_strict_mode_fails_before_anything_is_published(dump, source, destination, run):
    dump.add(message(0, b'{"id":1}'), message(7, b'{"id":"1"}'))
    with pytest.raises(
        StreamingQueryException, match="in rates, partition 0, offset 7"
    ):
        messages.route_by_parity(source, destination, run, strict=True).catch_up()
    assert destination.read(["test1"]).count() == 0


def test_subscription_starts_at_latest_offsets_only_on_first_start(dump, source, run):
    dump.add(message(5, b"before"))
    messages.consume_text(source, run, topics=["rates"]).catch_up()
    dump.add(
        message(5, b"before"),
        message(6, b"after"),
        message(0, b"elsewhere", partition=1),
    )
    resumed_job = messages.consume_text(source, run, topics=["rates"]).catch_up()
    assert to_multiset(resumed_job.result().select("value_text")) == Counter(
        [("after",), ("elsewhere",)]
    )


def test_single_topic_partition_is_split_across_readers(dump, source, run):
    dump.add(*(message(offset, b"") for offset in range(100)))
    partition_ids = set()

    def collect_partition_ids(decoded_df, state):
        partition_ids.update(row.record for row in decoded_df.collect())

    options = {"start": "earliest", "readers": 16}
    consumer_job(
        source,
        "rates",
        run,
        spark_partition_id(),
        collect_partition_ids,
        None,
        **options,
    ).catch_up()
    assert len(partition_ids) == 16


def test_deduplication_scans_only_logged_offsets_overlapping_the_batch(spark, run):
    def make_batch(batch_id):
        offsets_df = spark.range(1000 * batch_id - 5, 1000 * (batch_id + 1), 1, 1).toDF(
            "offset"
        )
        return offsets_df.withColumn("part", lit(0))

    for batch_id in range(30):
        state = BatchState(
            folder=run.folder / "seen", batch_id=batch_id, is_last=False, tables={}
        )
        if batch_id in (2, 29):
            read_only_state = replace(state, is_last=True)
            deduped_df = deduplicate_with_key_log(
                make_batch(batch_id), ["part", "offset"], read_only_state, ["part"]
            )
            assert len(deduped_df.collect()) == 1000
            assert count_scanned_rows(deduped_df) == 1005
        state.log(make_batch(batch_id))


def test_topic_table_writes_csv_without_computed_column(destination, table):
    orders = messages.order_topic_table(destination)
    for _ in range(2):
        orders.insert(
            table("a int, b double, c int", (1001, 100.0, 2), (None, 50.0, None))
        )
    payloads_df = destination.read(["order_rows"]).select("msg_value")
    assert to_multiset(payloads_df) == Counter(2 * [(b"1001,100.0,2",), (b",50.0,",)])
    assert to_multiset(orders.read().drop("partition_no", "msg_offset")) == Counter(
        2 * [(1001, 100.0, 2, 200.0), (None, 50.0, None, None)]
    )


def test_insert_orders_returns_rejected_rows_or_raises_in_strict_mode(
    destination, table
):
    rows = [(1, 2.5, 2), (2, float("inf"), 1), (3, 1.0, 2**31)]
    orders_df = table("user_id long, price double, quantity long", *rows)
    with pytest.raises(ValueError, match="cannot hold"):
        messages.insert_orders(orders_df, destination, strict=True)
    assert to_multiset(messages.insert_orders(orders_df, destination)) == Counter(
        [(*rows[1], "price_not_finite"), (*rows[2], "quantity_too_large")]
    )
    inserted_df = (
        messages.order_topic_table(destination).read().select("user_id", "cost")
    )
    assert to_multiset(inserted_df) == Counter([(1, 5.0)])


def test_kafka_reader_options_set_min_partitions(spark):
    assert KafkaBroker(spark, "broker.invalid:9092").reader_options(
        ["a", "b"], "latest", 64
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


def test_job_reads_and_writes_kafka_connector_schema(spark, tmp_path):
    output_dir = str(tmp_path)

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"next": 1}

        def readBetweenOffsets(self, start, end):
            record = (
                None,
                b'{"id":5,"timestamp":1}',
                "rates",
                2,
                40,
                datetime.now(),
                0,
            )
            return iter([record][start["next"] :])

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            for record in records:
                Path(output_dir, f"{record.topic}-{record.key.decode()}").write_bytes(
                    record.value
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka-stand-in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long,"
                " timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            if "topic" in self.options:
                raise ValueError("the option would override the topic of each row")
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    kafka = KafkaBroker(
        spark, "broker.invalid:9092", connector=FakeKafkaDataSource.name()
    )
    routed_df = messages.route_by_parity(kafka, kafka, Run.one_pass(spark)).finish()
    assert to_multiset(routed_df) == Counter([(2, 40, "test1", "5", '{"id":5}')])
    assert Path(output_dir, "test1-5").read_bytes() == b'{"id":5}'
