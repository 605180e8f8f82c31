"""Split skewed keys into ordered segments to balance window partitions across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from eventlens.session import shuffle_partitions

SEGMENT = "_segment"

MIN_ROWS_CONFIG_KEY = "spark.eventlens.minSegmentRows"
DEFAULT_MIN_ROWS = 16_384
SEGMENTS_PER_PARTITION = 16
MAX_SEGMENTS = 20_000
SAMPLES_PER_SEGMENT = 10

# Segment boundaries are serialized as JSON, and the default timestamp format drops microseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Segments:
    """Segment boundaries: ``cuts`` is a sorted array of the ``position`` values that start segments."""

    is_split: Column
    position: Column
    cuts: Column
    cut_count: int

    def assign(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add the segment ID, which is non-decreasing in each key's sort order.

        It is positive for rows of split keys that satisfy ``only``, and 0 for all other rows.
        """
        is_eligible = self.is_split if only is None else self.is_split & only
        df = df.withColumns(
            {
                "_position": when(is_eligible, self.position),
                SEGMENT: when(is_eligible, 1).otherwise(0),
            }
        )
        # Binary search with one projection per step, to stay within whole-stage codegen.
        segment_id = col(SEGMENT)
        for power in reversed(range(self.cut_count.bit_length())):
            reached_boundary = get(self.cuts, segment_id + (2**power - 2)) <= col(
                "_position"
            )
            df = df.withColumn(
                SEGMENT,
                when(reached_boundary, segment_id + 2**power).otherwise(segment_id),
            )
        return df.drop("_position")


def plan_segments(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Segments | None:
    """Choose segment boundaries for skewed keys, or return None if no key needs splitting.

    Boundaries come from a random sample whose size is bounded regardless of input size. They only
    affect load balancing: results are the same for any boundaries.
    """
    key_hash = xxhash64(lit(0), *keys)
    position = struct(key_hash.alias("_key"), *order_cols)
    samples = _sample_positions(df.select(*keys, *order_cols), position)
    boundaries = [
        (key, position_json)
        for key, key_samples in groupby(samples, key=lambda row: row[0])
        for _, position_json in list(key_samples)[
            SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT
        ]
    ]
    if not boundaries:
        return None
    position_type = df.select(position).schema[0].dataType.toNullable()
    boundaries_json = ",".join(position_json for _, position_json in boundaries)
    return Segments(
        is_split=key_hash.isin(sorted({key for key, _ in boundaries})),
        position=position.cast(position_type),
        cuts=from_json(
            lit(f"[{boundaries_json}]"),
            ArrayType(position_type),
            JSON_TIMESTAMP_OPTIONS,
        ),
        cut_count=len(boundaries),
    )


def _sample_positions(df: DataFrame, position: Column) -> list[Row]:
    """Collect a sorted sample of key hashes and JSON positions, with a few rows per target segment.

    A single scan samples at a rate high enough for the smallest segments. That sample stays on the
    executors and is downsampled there if it would produce more segments than the tasks can use.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_CONFIG_KEY, str(DEFAULT_MIN_ROWS)))
    target_segments = min(
        shuffle_partitions(spark) * SEGMENTS_PER_PARTITION, MAX_SEGMENTS
    )
    initial_sample_df = df.sample(
        min(1.0, SAMPLES_PER_SEGMENT / min_rows), seed=0
    ).persist()
    try:
        initial_size = initial_sample_df.count()
        if initial_size <= 2 * SAMPLES_PER_SEGMENT:
            return []
        target_size = min(initial_size, target_segments * SAMPLES_PER_SEGMENT)
        sample_df = initial_sample_df.sample(target_size / initial_size, seed=1).select(
            position.alias("position")
        )
        sorted_df = sample_df.orderBy("position").limit(2 * target_size)
        return sorted_df.select(
            "position._key", to_json("position", JSON_TIMESTAMP_OPTIONS)
        ).collect()
    finally:
        initial_sample_df.unpersist()
