"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split, and groups are ordered by their
minimum id. A binary search finds the minimum capacity at which all groups fit when the shards are
filled greedily. A group that exceeds the capacity gets its own shard, so one oversized group does
not inflate the other shards.

Group boundaries stay in a table. The search starts from a sparse index of them and fetches more
only around its cut points, until the result depends on actual boundaries alone.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from eventlens.folders import materialize
from eventlens.llm.columns import text_or_empty, temp_column_name
from eventlens.llm.lookup import Lookup, build_lookup_entries
from eventlens.llm.offsets import with_offsets

# Maximum number of boundaries fetched at a time from an interval that contains a cut point.
FAN_OUT = 256


class Boundary(NamedTuple):
    """Cumulative group, byte and row counts preceding a group."""

    groups: int
    bytes: int
    rows: int


def plan_shards(
    documents: DataFrame, n_shards: int, *, row_overhead: int = 16
) -> DataFrame:
    """Return one shard assignment per input row: ``doc_id``, ``text_hash``, ``text_crc32``,
    ``size``, ``shard`` and ``slot``, the zero-based position within the shard.

    A row's size is the UTF-8 byte length of its text plus ``row_overhead``. Null text is treated as
    empty, null ids sort first, and duplicate rows each get a slot. No shard is empty unless there
    are fewer groups than shards. Among the cut points that satisfy the minimum capacity, those
    closest to an even split are chosen. Other columns are ignored.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("there must be a shard, and a row must take at least one byte")
    text = text_or_empty("text")
    rows = materialize(
        documents.select(
            "doc_id",
            _text_hash().alias("text_hash"),
            crc32(text.cast("binary")).alias("text_crc32"),
            (octet_length(text).cast("long") + row_overhead).alias("size"),
            monotonically_increasing_id().alias("tie_break"),
        )
    )
    groups = _ordered_groups(rows)
    starts = [boundary.rows for boundary in _shard_starts(groups, n_shards)]
    assignments = _with_shard_and_slot(_with_positions(rows, groups), starts)
    return assignments.select(
        "doc_id", "text_hash", "text_crc32", "size", "shard", "slot"
    )


def write_shards(documents: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents to ``shard=N`` partitions under a new ``path``, each file sorted by slot.

    Multiple tasks may write to one shard. Rows with the same id and text are written once per
    occurrence, but all take their remaining columns from an arbitrary one of those rows.
    """
    key = temp_column_name()
    keyed = documents.withColumn(key, struct("doc_id", _text_hash().alias("text_hash")))
    assignments = plan.select(struct("doc_id", "text_hash").alias(key), "shard", "slot")
    sharded = (
        keyed.drop("shard", "slot")
        .dropDuplicates([key])
        .join(assignments, key)
        .drop(key)
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def minimax_cuts(
    end: Boundary, n_shards: int, fetch: Callable[[list[int]], list[Boundary]]
) -> list[Boundary]:
    """Return each shard's start boundary. ``fetch`` looks up boundaries by group index."""
    boundaries = {Boundary(0, 0, 0), end}
    n_shards = min(n_shards, end.groups)
    while True:
        index = _SparseBoundaryIndex(boundaries)
        cuts = (
            index.even_cuts(index.least_capacity(n_shards), n_shards)
            if n_shards > 1
            else [0]
        )
        if not index.wanted:
            break
        boundaries.update(fetch(sorted(index.wanted)))
    # Reserve at least one group for each remaining shard.
    offset_to_group = {boundary.bytes: boundary.groups for boundary in boundaries}
    starts = [
        min(offset_to_group[cut], end.groups - n_shards + i)
        for i, cut in enumerate(cuts)
    ]
    if missing := set(starts) - set(offset_to_group.values()):
        boundaries.update(fetch(sorted(missing)))
    group_to_boundary = {boundary.groups: boundary for boundary in boundaries}
    return [group_to_boundary[group] for group in starts]


class _SparseBoundaryIndex:
    """A sparse index of group boundaries by byte offset.

    In an interval with unfetched boundaries, the index treats every offset as a boundary and
    reports the group indices to fetch in ``wanted``. Results are exact if ``wanted`` stays empty.
    """

    def __init__(self, boundaries: set[Boundary]):
        self._numbers, self._offsets, _ = zip(*sorted(boundaries))
        self._total = self._offsets[-1]
        self._guessed: set[int] = set()

    @property
    def wanted(self) -> set[int]:
        group_indices = set()
        for interval in self._guessed:
            first = self._numbers[interval]
            last = self._numbers[interval + 1]
            stride = 1
            while stride * FAN_OUT < last - first:
                stride *= FAN_OUT
            group_indices.update(range(first + stride, last, stride))
        return group_indices

    def least_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(n_shards):
                offset = self._furthest_end(offset, capacity)
            return offset == self._total

        capacity = bisect_left(range(self._total), True, key=is_feasible)
        # These two checks prove optimality, so only the intervals they approximate need refining.
        self._guessed.clear()
        is_feasible(capacity)
        is_feasible(max(capacity - 1, 0))
        return capacity

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        min_starts = [self._total]
        for _ in range(n_shards - 1):
            end = min_starts[-1]
            min_starts.append(
                min(self._around(end - capacity)[1], self._around(end - 1)[0])
            )
        cuts = [0]
        for shards_left in range(n_shards, 1, -1):
            start = cuts[-1]
            target = start + (self._total - start) // shards_left
            nearest = min(self._around(target), key=lambda offset: abs(offset - target))
            lower_bound = max(min_starts[shards_left - 1], self._around(start + 1)[1])
            cuts.append(
                min(max(nearest, lower_bound), self._furthest_end(start, capacity))
            )
        return cuts

    def _furthest_end(self, start: int, capacity: int) -> int:
        """Return the end offset of a shard filled to capacity, with at least one group."""
        return max(self._around(start + capacity)[0], self._around(start + 1)[1])

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of ``offset``."""
        offset = min(max(offset, 0), self._total)
        interval = bisect_right(self._offsets, offset) - 1
        if self._offsets[interval] < offset:
            if self._numbers[interval + 1] - self._numbers[interval] == 1:
                return self._offsets[interval], self._offsets[interval + 1]
            self._guessed.add(interval)
        return offset, offset


def _ordered_groups(rows: DataFrame) -> DataFrame:
    """Return each group with its boundary and count of earlier single-row groups (``singles``)."""
    groups = build_lookup_entries(
        rows,
        "text_hash",
        F.min("doc_id").alias("doc_id"),
        F.min("text_crc32").alias("text_crc32"),
        F.sum("size").alias("size"),
    )
    increments = {
        "groups": lit(1),
        "bytes": col("size"),
        "rows": col("load"),
        "singles": (col("load") == 1).cast("long"),
    }
    return materialize(with_offsets(groups, ["doc_id", "key"], increments))


def _with_positions(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's ``position`` in the global order.

    Single-row groups already hold all the required columns, so only duplicate rows are ranked,
    among themselves.
    """
    cols = ["doc_id", "text_hash", "text_crc32", "size"]
    singletons = groups.filter(col("load") == 1).withColumnRenamed("key", "text_hash")
    dup_lookup = Lookup(
        groups.filter(col("load") > 1).select("key", "load", "groups", "singles")
    )
    duplicates = dup_lookup.matching(rows, col("text_hash"), "before")
    duplicates = duplicates.select(
        *cols, "tie_break", "before.groups", "before.singles"
    )
    duplicates = with_offsets(
        duplicates, ["groups", "doc_id", "tie_break"], {"rank": lit(1)}
    )
    return singletons.select(*cols, col("rows").alias("position")).unionByName(
        duplicates.select(*cols, (col("singles") + col("rank")).alias("position"))
    )


def _shard_starts(groups: DataFrame, n_shards: int) -> list[Boundary]:
    boundaries = groups.select(*Boundary._fields)
    totals = groups.agg(count("*"), F.sum("size"), F.sum("load")).first()

    def fetch_boundaries(indices: list[int]) -> list[Boundary]:
        keys_df = broadcast(
            groups.sparkSession.createDataFrame(pa.table({"groups": indices}))
        )
        return [
            Boundary(*row)
            for row in boundaries.join(keys_df, "groups", "semi").collect()
        ]

    return minimax_cuts(
        Boundary(*(total or 0 for total in totals)), n_shards, fetch_boundaries
    )


def _with_shard_and_slot(rows: DataFrame, starts: list[int]) -> DataFrame:
    """Add ``shard`` and ``slot`` using a bitwise binary search for ``position`` in ``starts``."""
    starts_array = from_json(lit(str(starts)), "array<bigint>")
    shard = col("shard")
    rows = rows.withColumn("shard", lit(0))
    for bit in reversed(range(len(starts).bit_length())):
        can_advance = get(starts_array, shard + 2**bit) <= col("position")
        rows = rows.withColumn(
            "shard", when(can_advance, shard + 2**bit).otherwise(shard)
        )
    return rows.withColumn("slot", col("position") - starts_array[shard])


def _text_hash() -> Column:
    return substring(unhex(sha2(text_or_empty("text"), 256)), 1, 16)
