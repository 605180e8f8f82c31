"""Read and write message topics on a Kafka cluster or in a Parquet dump of one.

Both brokers use the same columns, so a job works with either. Consumed messages have the
``topic_messages`` schema; messages to publish need ``topic``, ``msg_key`` and ``msg_value``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from eventlens.folders import Folder, write_once
from eventlens.operators.distinct import deduplicate_with_key_log
from eventlens.sources.tables import SCHEMAS, stream_parquet
from eventlens.streaming.run import Run
from eventlens.streaming.state import State

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "msg_offset"]
MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_NUMBER_BITS = 33

StartingOffsets = Literal["latest", "earliest"]


class Broker(Protocol):
    repeats_messages: ClassVar[bool]

    def subscribe(
        self,
        topics: Sequence[str],
        run: Run,
        start: StartingOffsets = "latest",
        readers: int | None = None,
    ) -> DataFrame:
        """Return a stream of the topics' messages. ``start`` is ignored when a run is resumed.

        ``readers`` is the requested number of parallel tasks and may exceed the partition count.
        Brokers that can deliver duplicates leave repartitioning to :func:`deduplicate_messages`.
        """

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Publish each message to its ``topic``. ``write_id`` identifies a write across retries."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return all messages currently in the topics as a batch DataFrame."""


@dataclass(frozen=True)
class StoredBroker:
    """A broker backed by a Parquet file or folder. Overlapping dumps may contain duplicates."""

    folder: Folder
    repeats_messages: ClassVar[bool] = True

    def subscribe(
        self,
        topics: Sequence[str],
        run: Run,
        start: StartingOffsets = "latest",
        readers: int | None = None,
    ) -> DataFrame:
        spark = self.folder.spark
        messages = stream_parquet(
            spark, self._path(), MESSAGE_SCHEMA, recursiveFileLookup="true"
        )
        messages = messages.filter(col("topic").isin(*topics))
        if start == "latest":
            messages = self._after_first_start(messages, topics, run)
        elif start != "earliest":
            raise ValueError(f"start must be 'latest' or 'earliest', got {start!r}")
        return messages

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Append the messages idempotently by ``write_id``. Not safe for concurrent publishers."""
        existing_writes = self.folder.names()
        matching_indices = (
            int(name.split("-")[1])
            for name in existing_writes
            if name.endswith(f"-{write_id}")
        )
        write_index = next(matching_indices, len(existing_writes))
        row_number = monotonically_increasing_id() % 2**ROW_NUMBER_BITS
        messages_with_offsets = messages.select(
            "topic",
            spark_partition_id().alias("partition_no"),
            (row_number + (write_index << ROW_NUMBER_BITS)).alias("msg_offset"),
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
            current_timestamp().alias("sent_at"),
        )
        write_once(
            messages_with_offsets, self.folder / f"write-{write_index:09d}-{write_id}"
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._path()).filter(col("topic").isin(*topics))

    def _path(self) -> str:
        return (self.folder if self.folder.exists() else self.folder.create()).path

    def _after_first_start(
        self, messages: DataFrame, topics: Sequence[str], run: Run
    ) -> DataFrame:
        offsets_folder = run.folder / "starting-offsets"
        if not offsets_folder.is_finished():
            max_offsets = (
                self.read(topics)
                .groupBy(*PARTITION_COLUMNS)
                .agg(F.max("msg_offset").alias("_end"))
            )
            write_once(max_offsets, offsets_folder)
        is_new = col("_end").isNull() | (col("msg_offset") > col("_end"))
        saved_offsets = run.spark.read.parquet(offsets_folder.path)
        return (
            messages.join(saved_offsets, PARTITION_COLUMNS, "left")
            .filter(is_new)
            .drop("_end")
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster, using the ``spark-sql-kafka-0-10`` connector.

    Spark's Kafka sink is not transactional, so a retried batch republishes its messages. Keys and
    values are identical across retries, which lets consumers deduplicate them.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    repeats_messages: ClassVar[bool] = False

    def subscribe(
        self,
        topics: Sequence[str],
        run: Run,
        start: StartingOffsets = "latest",
        readers: int | None = None,
    ) -> DataFrame:
        return self._load(
            self.spark.readStream, self.reader_options(topics, start, readers)
        )

    def publish(self, messages: DataFrame, write_id: str) -> None:
        # No "topic" option is set, because it would override the topic of every row.
        records = messages.select("topic", "msg_key", "msg_value").toDF(
            "topic", "key", "value"
        )
        records.write.format(self.connector).mode("append").options(
            **self._connection()
        ).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._load(self.spark.read, self.reader_options(topics, "earliest"))

    def reader_options(
        self, topics: Sequence[str], start: StartingOffsets, readers: int | None = None
    ) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": ",".join(topics),
            "startingOffsets": start,
        }
        return options | ({"minPartitions": str(readers)} if readers else {})

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, options: Mapping[str, str]) -> DataFrame:
        records = reader.format(self.connector).options(**options).load()
        return records.select(
            "topic", "partition", "offset", "key", "value", "timestamp"
        ).toDF(*POSITION_COLUMNS, "msg_key", "msg_value", "sent_at")


def deduplicate_messages(
    messages: DataFrame, broker: Broker, state: State, readers: int | None = None
) -> DataFrame:
    """Deduplicate messages by topic, partition and offset across micro-batches.

    The single shuffle this requires also repartitions the messages across ``readers`` tasks.
    """
    if not broker.repeats_messages:
        return messages
    return deduplicate_with_key_log(
        messages, POSITION_COLUMNS, state / "positions", PARTITION_COLUMNS, readers
    )
