"""Topic consumer that deduplicates and decodes messages and quarantines invalid ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, when

from eventlens.operators.rows import fail_on
from eventlens.sinks.batch_log import BatchLog
from eventlens.sources.topics import (
    POSITION_COLUMNS,
    Broker,
    StartingOffsets,
    deduplicate_messages,
)
from eventlens.streaming.job import Job, Reader, custom_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State

RECORD = "record"
QUARANTINE = "quarantine"


def consumer_job(
    source: Broker,
    topic: str,
    run: Run,
    decode_expr: Column,
    write_batch: Callable[[DataFrame, State], None],
    read_output: Reader,
    *,
    start: StartingOffsets,
    readers: int | None = None,
    strict: bool = False,
) -> Job:
    """Build a job that passes each message's position and decoded record to ``write_batch``.

    A message is invalid if ``decode_expr`` is null. Its position (topic, partition and offset) and
    raw value are written to the ``quarantine`` side output. With ``strict``, the job instead fails
    before any of that batch is written.
    """
    quarantine = BatchLog(run.output(QUARANTINE))
    is_invalid = col(RECORD).isNull()

    def process_batch(messages: DataFrame, state: State) -> None:
        decoded_df = deduplicate_messages(messages, source, state, readers).withColumn(
            RECORD, decode_expr
        )
        decoded_df = state.pin(
            decoded_df.withColumn("msg_value", when(is_invalid, col("msg_value")))
        )
        invalid_df = decoded_df.filter(is_invalid)
        if strict:
            error_message = format_string(
                "invalid message in %s, partition %d, offset %d", *POSITION_COLUMNS
            )
            invalid_df = fail_on(invalid_df, is_invalid, error_message)
        quarantine.append(invalid_df.drop(RECORD), state.batch_id)
        write_batch(decoded_df.drop("msg_value"), state)

    messages = source.subscribe([topic], run, start, readers).select(
        *POSITION_COLUMNS, "msg_value"
    )
    return custom_job(
        messages, run, process_batch, {OUTPUT: read_output, QUARANTINE: quarantine.read}
    )
