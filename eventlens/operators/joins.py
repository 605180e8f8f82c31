"""Inner joins on keys and time.

Every join here is an equi-join on the keys and a time bucket, so a hot key is spread across its
buckets and a row is only compared with rows close in time. Apart from the join keys, the two sides
must not share column names. Null keys and null times never match.

In batch queries, adaptive query execution (AQE) also handles skew within a bucket. On streams it
cannot, so use ``salts``: right rows are hashed across that many salt values, and left rows are
replicated to each.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)

from eventlens.functions import ColumnOrName, to_column, all_not_null
from eventlens.functions.time import (
    Duration,
    floor_time,
    to_millis,
    subtract_duration,
    add_duration,
    to_positive_millis,
)
from eventlens.operators.measures import Count, Last
from eventlens.operators.progress import buffer_until_due
from eventlens.operators.running import running
from eventlens.operators.sessions import SESSION_START, with_sessions
from eventlens.operators.windows import WINDOW_END, WINDOW_START, assign_windows
from eventlens.session import shuffle_partitions
from eventlens.streaming.state import FULL_INPUT_STATE, State
from eventlens.streaming.watermarks import EVENT_CLOCK, Watermark

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

SIDES = ("left", "right")

# Split sessions with CHUNK_ROWS or more rows on a side, but only the LONG_SESSION_LIMIT largest.
CHUNK_ROWS = 4096
LONG_SESSION_LIMIT = 10_000


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    size: Duration,
    slide: Duration | None = None,
    watermark: Watermark | None = None,
    salts: int = 1,
) -> DataFrame:
    """Return a row with ``window_start`` for each pair and shared tumbling or sliding window."""
    if slide is None:
        clock_cols = [] if watermark is None else [EVENT_CLOCK]
        left = assign_windows(left, left_time, size, watermark=watermark).drop(
            WINDOW_END
        )
        right = assign_windows(right, right_time, size, watermark=watermark).drop(
            WINDOW_END
        )
        return _salted_join(
            left, right, [*keys, WINDOW_START, *clock_cols], salts
        ).drop(EVENT_CLOCK)

    # Join each pair once and assign windows afterwards, so shuffle volume and state size do not
    # grow with the window overlap.
    span = timedelta(milliseconds=to_positive_millis(size))
    slide_ms = to_positive_millis(slide)
    pairs = interval_join(
        left, right, keys, left_time, right_time, -span, span, watermark, salts
    )
    first_ms = (
        unix_millis(
            floor_time(subtract_duration(greatest(left_time, right_time), size), slide)
        )
        + slide_ms
    )
    last_ms = unix_millis(floor_time(least(left_time, right_time), slide))
    starts = explode(
        when(first_ms <= last_ms, sequence(first_ms, last_ms, lit(slide_ms)))
    )
    windowed = pairs.withColumn(WINDOW_START, starts)
    return windowed.withColumn(WINDOW_START, timestamp_millis(WINDOW_START))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    lower: Duration,
    upper: Duration,
    watermark: Watermark | None = None,
    salts: int = 1,
) -> DataFrame:
    """Join rows where ``right_time - left_time`` is between ``lower`` and ``upper``, inclusive."""
    if to_millis(lower) > to_millis(upper):
        raise ValueError(f"the interval from {lower!r} to {upper!r} is empty")
    # Buckets are wider than the interval, so a left row's matches fall in at most two of them.
    width = timedelta(milliseconds=to_millis(upper) - to_millis(lower) + 1)
    earliest = add_duration(left_time, lower)
    latest = add_duration(left_time, upper)
    buckets = array_distinct(
        array(floor_time(earliest, width), floor_time(latest, width))
    )
    left = left.withColumn("_slice", explode(buckets))
    right = right.withColumn("_slice", floor_time(right_time, width))
    join_keys = [*keys, "_slice"]
    if watermark is not None:
        lead = width + timedelta(
            milliseconds=abs(to_millis(lower)) + abs(to_millis(upper))
        )
        left, right = (
            watermark.apply(side, add_duration("_slice", width), lead)
            for side in (left, right)
        )
        join_keys.append(EVENT_CLOCK)
    in_interval = to_column(right_time).between(earliest, latest)
    return (
        _salted_join(left, right, join_keys, salts)
        .filter(in_interval)
        .drop("_slice", EVENT_CLOCK)
    )


def union_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
) -> DataFrame:
    """Union session join inputs into the keys, ``time``, and a ``left`` or ``right`` struct."""

    def pack_side(rows: DataFrame, time: ColumnOrName, side: str) -> DataFrame:
        payload = struct(*(name for name in rows.columns if name not in keys))
        return rows.select(*keys, to_column(time).alias("time"), payload.alias(side))

    unioned = pack_side(left, left_time, "left").unionByName(
        pack_side(right, right_time, "right"), allowMissingColumns=True
    )
    return unioned.filter(all_not_null(*keys, "time"))


def session_join(
    unioned: DataFrame,
    keys: Sequence[str],
    gap: Duration,
    max_delay: Duration = "0 seconds",
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Join the two sides of :func:`union_join_sides` within each session, adding ``session_start``.

    On a stream, a session's rows are buffered until event time is ``gap`` plus ``max_delay`` past
    its last row. Rows more than ``max_delay`` late must be filtered out beforehand.
    """
    # Sessionize a row only once no late row can still precede it.
    due_at = add_duration(add_duration("time", max_delay), "1 millisecond")
    due_rows, watermark = buffer_until_due(unioned, "time", due_at, state)
    rows = (state / "open").with_saved(due_rows)
    sessions = state.pin(with_sessions(rows, keys, "time", gap))
    session_keys = [*keys, SESSION_START]
    if watermark is not None:
        open_sessions = (
            sessions.filter(add_duration(due_at, gap) > watermark)
            .select(*session_keys)
            .distinct()
        )
        (state / "open").replace(
            sessions.join(open_sessions, session_keys, "semi").drop(SESSION_START)
        )
        sessions = sessions.join(open_sessions, session_keys, "anti")
    left, right = (
        sessions.filter(col(side).isNotNull()).select(*session_keys, f"{side}.*")
        for side in ("left", "right")
    )
    return _join_sessions(
        left, right, session_keys, _long_sessions(sessions, session_keys)
    )


def lookback_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_id: str,
    probe_time: str,
    event_time: str,
    lookback: Duration,
) -> DataFrame:
    """Match each probe to its key's events in the preceding ``lookback``, both ends inclusive.

    The result has the probe's ``row_id``, the number of ``matches`` and the ``last_match`` as a
    struct. ``row_id`` is unique on each side and breaks ties between events. No pairs are
    materialized: ``matches`` is the difference in a running count between the window's two ends.
    """
    event = struct(*(name for name in events.columns if name not in keys)).alias(
        "_event"
    )
    start_kind, event_kind, end_kind = range(3)

    def to_timeline(
        rows: DataFrame, time: Column, kind: int, *extra_cols: Column
    ) -> DataFrame:
        return rows.select(
            *keys, time.alias("_time"), lit(kind).alias("_kind"), row_id, *extra_cols
        )

    timeline = (
        to_timeline(probes, subtract_duration(probe_time, lookback), start_kind)
        .unionByName(to_timeline(probes, col(probe_time), end_kind))
        .unionByName(
            to_timeline(
                events.filter(all_not_null(*keys, event_time)),
                col(event_time),
                event_kind,
                event,
            ),
            allowMissingColumns=True,
        )
    )
    measures = {"_seen": Count("_event"), "_event": Last("_event")}
    running_counts = running(timeline, keys, ["_time", "_kind", row_id], measures)
    is_end = col("_kind") == end_kind
    in_window = col("_event")[event_time] >= subtract_duration("_time", lookback)
    return (
        running_counts.filter(col("_kind") != event_kind)
        .groupBy(row_id)
        .agg(
            F.sum(when(is_end, col("_seen")).otherwise(-col("_seen"))).alias("matches"),
            first(when(is_end & in_window, col("_event")), True).alias("last_match"),
        )
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their size as JSON is at most ``max_bytes``."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(rows) if size_bytes <= max_bytes else rows


def _long_sessions(sessions: DataFrame, session_keys: list[str]) -> DataFrame:
    """Return the sessions too large for one task, with the number of chunks for each side."""
    chunk_counts = (
        ceil((count(side) + 1) / CHUNK_ROWS).alias(f"_{side}_chunks") for side in SIDES
    )
    chunk_pairs = col("_left_chunks") * col("_right_chunks")
    sizes = sessions.groupBy(*session_keys).agg(*chunk_counts)
    return (
        sizes.filter(chunk_pairs > 1)
        .orderBy(chunk_pairs.desc(), *session_keys)
        .limit(LONG_SESSION_LIMIT)
    )


def _join_sessions(
    left: DataFrame, right: DataFrame, join_keys: list[str], long_sessions: DataFrame
) -> DataFrame:
    """Join by session, salting ``long_sessions`` so each pair of chunks is joined independently."""
    salted_keys = [*join_keys, "_left", "_right"]

    def salt_side(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_chunks, other_num_chunks = (
            coalesce(f"_{side}_chunks", lit(1)) for side in (this_side, other_side)
        )
        return (
            rows.join(broadcast(long_sessions), join_keys, "left")
            .withColumn(f"_{this_side}", pmod(xxhash64(*rows.columns), num_chunks))
            .withColumn(
                f"_{other_side}", explode(sequence(lit(0), other_num_chunks - 1))
            )
            .select(*rows.columns, "_left", "_right")
            # Set the partition count explicitly, or AQE would coalesce these small partitions.
            .repartition(shuffle_partitions(rows.sparkSession), *salted_keys)
        )

    return (
        salt_side(left, *SIDES)
        .join(salt_side(right, *reversed(SIDES)), salted_keys)
        .drop("_left", "_right")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], salts: int
) -> DataFrame:
    if salts <= 1:
        return left.join(right, join_keys)
    # Include the partition ID in the hash so that even exact duplicates are spread across salts.
    salt = pmod(F.hash(*right.columns, spark_partition_id()), lit(salts))
    replicated = left.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return replicated.join(right.withColumn("_salt", salt), [*join_keys, "_salt"]).drop(
        "_salt"
    )
