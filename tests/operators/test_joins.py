import random
from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id, timestamp_millis

from eventlens.operators import joins
from eventlens.operators.joins import (
    broadcast_if_small,
    interval_join,
    session_join,
    union_join_sides,
    window_join,
)
from eventlens.operators.sessions import session_aggregate, with_sessions
from eventlens.streaming.event_time import join_job
from eventlens.streaming.job import append_job
from tests.compare import to_multiset

JOIN_COLUMNS = (["key"], "left_time", "right_time")


@pytest.fixture
def sides(table):
    def make_join_input(side, timestamps):
        df = table(f"key int, {side}_ms bigint", *((1, ts) for ts in timestamps))
        return df.withColumn(f"{side}_time", timestamp_millis(f"{side}_ms"))

    return lambda left, right: (
        make_join_input("left", left),
        make_join_input("right", right),
    )


def collect_time_pairs(joined_df) -> list:
    return sorted(to_multiset(joined_df.select("left_ms", "right_ms")).elements())


def test_tumbling_join_pairs_rows_in_same_window(sides):
    joined_df = window_join(*sides(range(8), [0, 1, 3, 4]), *JOIN_COLUMNS, "2 ms")
    assert collect_time_pairs(joined_df) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_sliding_join_emits_pair_once_per_shared_window(sides):
    joined_df = window_join(*sides(range(5), [0, 3, 4]), *JOIN_COLUMNS, "2 ms", "1 ms")
    expected_once = [(1, 0), (2, 3), (3, 4), (4, 3)]
    expected_twice = [(0, 0), (3, 3), (4, 4)]
    assert collect_time_pairs(joined_df) == sorted(expected_once + 2 * expected_twice)


@pytest.mark.parametrize(("size", "slide"), [(5, 2), (6, 6), (2, 5)])
def test_sliding_join_matches_reference_implementation(sides, size, slide):
    timestamps = range(-9, 9)
    joined_df = window_join(
        *sides(timestamps, timestamps), *JOIN_COLUMNS, f"{size} ms", f"{slide} ms"
    )
    assert to_multiset(
        joined_df.select("window_start", "left_ms", "right_ms")
    ) == Counter(
        (start, a, b)
        for start in range(-30, 30, slide)
        for a in timestamps
        for b in timestamps
        if start <= min(a, b) and max(a, b) < start + size
    )


def test_session_join_sessionizes_union_of_both_sides(sides):
    union_df = union_join_sides(*sides([1, 2, 5, 6, 8, 9], [0, 4, 5]), *JOIN_COLUMNS)
    joined_df = session_join(union_df, ["key"], "1 ms")
    assert collect_time_pairs(joined_df) == [
        (1, 0),
        (2, 0),
        (5, 4),
        (5, 5),
        (6, 4),
        (6, 5),
    ]


def test_interval_join_includes_both_bounds(sides):
    joined_df = interval_join(
        *sides([0, 2, 3, 4, 5, 7], [0, 1, 6, 7]), *JOIN_COLUMNS, "-2 ms", "1 ms"
    )
    assert collect_time_pairs(joined_df) == [
        (0, 0),
        (0, 1),
        (2, 0),
        (2, 1),
        (3, 1),
        (5, 6),
        (7, 6),
        (7, 7),
    ]


@pytest.mark.parametrize(("lower", "upper"), [(0, 0), (3, 9), (-7, -2)])
def test_interval_join_matches_reference_implementation(sides, lower, upper):
    timestamps = range(-15, 15)
    joined_df = interval_join(
        *sides(timestamps, timestamps), *JOIN_COLUMNS, f"{lower} ms", f"{upper} ms"
    )
    assert collect_time_pairs(joined_df) == [
        (a, b) for a in timestamps for b in timestamps if lower <= b - a <= upper
    ]


@pytest.mark.parametrize("salts", [1, 4])
def test_stream_stream_join_matches_across_batches_near_epoch(feed, run, salts):
    def with_event_time(source, side):
        return source.stream.withColumn(f"{side}_time", timestamp_millis(f"{side}_ms"))

    def join_streams(left_df, right_df, watermark):
        return interval_join(
            left_df, right_df, *JOIN_COLUMNS, "-2 ms", "1 ms", watermark, salts
        )

    left_source = feed("key int, left_ms bigint")
    right_source = feed("key int, right_ms bigint")
    inputs = [
        (with_event_time(left_source, "left"), "left_time"),
        (with_event_time(right_source, "right"), "right_time"),
    ]
    job = join_job(inputs, run, join_streams, max_delay="0 ms")
    left_source.add((1, -9), (1, 0), (None, 0))
    right_source.add((1, -8), (1, 0), (None, 0))
    job.catch_up()
    left_source.add((1, 2), (1, 3))
    right_source.add((1, 1))
    assert collect_time_pairs(job.finish()) == [
        (-9, -8),
        (0, 0),
        (0, 1),
        (2, 0),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("steps", [[0, 1, 2], [0, 1, 2, 3], [0] * 30 + [2] * 30 + [3]])
def test_sessions_merge_across_hot_key_segments(table, steps):
    rng, rows, expected = random.Random(2), [], []
    event_ms = session_start_ms = -50
    for seq in range(300):
        gap_ms = rng.choice(steps) if seq else 0
        event_ms += gap_ms
        session_start_ms = event_ms if gap_ms > 2 else session_start_ms
        expected += [(key, seq, session_start_ms) for key in ("hot", None)]
        rows += [(key, seq, event_ms * 1000) for key in ("hot", None)]
    df = table("key string, seq int, time timestamp", *rows)
    sessions_df = with_sessions(df, ["key"], "time", "2 ms")
    assert to_multiset(sessions_df.drop("time")) == Counter(expected)


def test_session_join_distributes_large_session_across_partitions(sides, monkeypatch):
    monkeypatch.setattr(joins, "CHUNK_ROWS", 10)
    joined_df = session_join(
        union_join_sides(*sides(range(40), range(30)), *JOIN_COLUMNS), ["key"], "1 ms"
    )
    assert collect_time_pairs(joined_df) == [
        (left, right) for left in range(40) for right in range(30)
    ]
    assert len(to_multiset(joined_df.select(spark_partition_id()))) > 1


def test_late_row_merges_two_streaming_sessions(feed, run, table):
    schema = "key int, time timestamp"
    minute_micros = 60 * 10**6
    source = feed(schema)
    gap = "30 minutes"
    count_expr = count("*")
    watermark = run.watermark("2 hours")
    sessions_df = session_aggregate(
        source.stream, ["key"], "time", gap, count_expr, watermark=watermark
    )
    job = append_job(sessions_df, run)
    rows = [
        (1, 0),
        (1, 60 * minute_micros),
        (1, 90 * minute_micros + 1000),
        (1, 30 * minute_micros),
    ]
    source.add(*rows[:3])
    job.catch_up()
    source.add(rows[3])
    expected = Counter([(1, 0, 3), (1, 5_400_001, 1)])
    assert to_multiset(job.finish()) == expected
    assert (
        to_multiset(
            session_aggregate(table(schema, *rows), ["key"], "time", gap, count_expr)
        )
        == expected
    )


def test_broadcasts_only_tables_within_size_threshold(spark, capsys):
    for threshold, should_broadcast in ((10_000, True), (100, False)):
        broadcast_if_small(spark.range(100), threshold).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == should_broadcast
