"""A typed table backed by a topic of CSV messages."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from eventlens.functions.codecs import decode_csv, encode_csv
from eventlens.operators.rows import conform_to_schema
from eventlens.sinks.batch_log import BatchLog
from eventlens.sources.topics import Broker, deduplicate_messages
from eventlens.streaming.consumer import RECORD, consumer_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run
from eventlens.streaming.state import FULL_INPUT_STATE, State


@dataclass(frozen=True)
class TopicTable:
    """A table of valid messages with partition, offset, ``schema`` and ``computed`` columns."""

    broker: Broker
    topic: str
    schema: str
    computed: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the valid, deduplicated messages currently in the topic as rows."""
        messages_df = deduplicate_messages(
            self.broker.read([self.topic]), self.broker, FULL_INPUT_STATE
        )
        return self._rows(messages_df.withColumn(RECORD, self._record()))

    def follow(self, run: Run) -> Job:
        """Return a job that ingests from the earliest offset and quarantines invalid messages."""
        output_log = BatchLog(run.output())

        def write_batch(decoded_df: DataFrame, state: State) -> None:
            output_log.append(self._rows(decoded_df), state.batch_id)

        return consumer_job(
            self.broker,
            self.topic,
            run,
            self._record(),
            write_batch,
            output_log.read,
            start="earliest",
        )

    def insert(self, df: DataFrame) -> None:
        """Publish each row as a message with a null key. Columns match the schema by position."""
        conformed_df = conform_to_schema(df, StructType.fromDDL(self.schema))
        messages_df = conformed_df.select(
            lit(self.topic).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            encode_csv(*conformed_df.columns).alias("msg_value"),
        )
        self.broker.publish(messages_df, uuid.uuid4().hex)

    def _record(self) -> Column:
        return decode_csv("msg_value", StructType.fromDDL(self.schema))

    def _rows(self, decoded_df: DataFrame) -> DataFrame:
        return (
            decoded_df.filter(col(RECORD).isNotNull())
            .select("partition_no", "msg_offset", f"{RECORD}.*")
            .withColumns({name: expr(sql) for name, sql in self.computed.items()})
        )
