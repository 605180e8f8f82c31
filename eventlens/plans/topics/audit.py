"""Audit exactly-once delivery of a counter stream to its topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from eventlens.folders import materialize
from eventlens.functions import all_not_null
from eventlens.operators.measures import Max
from eventlens.operators.ranking import with_row_number
from eventlens.operators.running import before, running
from eventlens.plans.topics.messages import decode_tick
from eventlens.sources.topics import POSITION_COLUMNS, Broker, deduplicate_messages
from eventlens.streaming.state import FULL_INPUT_STATE

log = logging.getLogger(__name__)


def audit_delivery(source: Broker, *, topic: str = "rates") -> DataFrame:
    """Report the ranges of tick ids that were delivered once, duplicated or missing.

    The ranges cover all ids from the minimum to the maximum, and each includes its message count.
    Missing ids are never enumerated. Invalid messages are skipped and their count is logged.
    """
    messages = source.read([topic]).select(
        *POSITION_COLUMNS, decode_tick()["id"].alias("id")
    )
    counts = materialize(
        deduplicate_messages(messages, source, FULL_INPUT_STATE).groupBy("id").count()
    )
    invalid_row = counts.filter(col("id").isNull()).first()
    log.info(
        "left out %d invalid messages of %s",
        invalid_row["count"] if invalid_row else 0,
        topic,
    )

    delivered_ranges = materialize(
        _find_delivered_ranges(counts.filter(all_not_null("id")))
    )
    with_running_max = running(
        delivered_ranges, [], ["first_id"], {"reached": Max("last_id")}
    )
    prev_last_id = col(before("reached"))
    first_id = col("first_id")
    gap = (prev_last_id + 1, first_id - 1, lit("missing"), lit(0).cast("long"))
    gap = struct(
        *(value.alias(name) for value, name in zip(gap, delivered_ranges.columns))
    )
    ranges = array(
        when(prev_last_id + 1 < first_id, gap), struct(*delivered_ranges.columns)
    )
    return with_running_max.select(inline(array_compact(ranges)))


def _find_delivered_ranges(counts: DataFrame) -> DataFrame:
    """Group consecutive ids with the same status into ranges (gaps and islands).

    Within a status, id minus row number is constant across consecutive ids.
    """
    ids = counts.withColumn(
        "status", when(col("count") > 1, "repeated").otherwise("once")
    )
    ranked_ids = with_row_number(ids, ["status"], ["id"], "place")
    return (
        ranked_ids.groupBy("status", col("id").cast("decimal(20, 0)") - col("place"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("count").alias("messages"),
        )
        .select("first_id", "last_id", "status", "messages")
    )
