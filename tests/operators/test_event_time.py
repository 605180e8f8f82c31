from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis

from eventlens.operators.cumulative import cumulative_distinct
from eventlens.operators.inactivity import inactivity_counts
from eventlens.operators.lateness import with_lateness
from eventlens.operators.progress import buffer_until_window_close
from eventlens.operators.windows import apply_to_windows, window_aggregate
from eventlens.streaming.job import NO_EMPTY_BATCHES, append_job, stateful_job
from tests.compare import to_multiset
from tests.operators.test_running import KEYED_SCHEMA, KEYED_ROWS

ARRIVALS_SCHEMA = "seq int, key string, ts bigint"


def make_alternating_key_rows(timestamps):
    return [(seq, "ab"[seq % 2], ts) for seq, ts in enumerate(timestamps)]


def time():
    return timestamp_millis("ts")


def test_tumbling_windows_have_bounds_and_aggregates(table):
    df = table(KEYED_SCHEMA, *KEYED_ROWS)
    result_df = window_aggregate(
        df, ["key"], time(), "3 ms", F.sum("value"), F.min("value")
    )
    assert to_multiset(result_df) == Counter([(1, 0, 3, 20, -2), (2, 3, 6, 38, 5)])


def test_streaming_window_closes_at_watermark_and_logs_dropped_rows(feed, run, caplog):
    source = feed("ts bigint")
    watermark = run.watermark("20 ms")
    counts_df = window_aggregate(
        source.stream, [], time(), "10 ms", F.count("*"), watermark=watermark
    )
    job = append_job(counts_df, run)
    source.add((105,), (129,))
    assert not to_multiset(job.catch_up().result())
    source.add((109,), (145,))
    assert to_multiset(job.catch_up().result()) == Counter([(100, 110, 2)])
    source.add((101,))
    assert to_multiset(job.finish()) == Counter(
        [(100, 110, 2), (120, 130, 1), (140, 150, 1)]
    )
    assert "later than max_delay" in caplog.text


def test_windows_close_on_restart_after_reading_end_marker(feed, run):
    source = feed("ts bigint")
    watermark = run.watermark("1 hour")
    counts_df = window_aggregate(
        source.stream, [], time(), "10 ms", F.count("*"), watermark=watermark
    )
    job = append_job(counts_df, run)
    source.add((105,))
    run.end_input()
    interrupted_query = replace(job, settings=NO_EMPTY_BATCHES).start("100 ms")
    interrupted_query.processAllAvailable()
    interrupted_query.stop()
    assert to_multiset(job.finish()) == Counter([(100, 110, 1)])


def test_timers_fire_once_despite_restart_after_last_batch(feed, run):
    def process_batch(batch_df, state):
        return inactivity_counts(
            batch_df, ["key"], ["seq"], time(), "1 s", state
        ).select("key")

    source = feed(ARRIVALS_SCHEMA)
    source.add((0, "a", 0))
    job = stateful_job(source.stream, run, process_batch).catch_up()
    run.end_input()
    interrupted_query = job.start("100 ms")
    interrupted_query.processAllAvailable()
    interrupted_query.stop()
    assert to_multiset(job.finish()) == Counter([("a",)])


def test_window_function_receives_key_bounds_and_rows(table):
    def compute_spread(key, start, end, batches):
        values = [value for batch in batches for value in batch["value"].to_pylist()]
        yield *key, start, end, max(values) - min(values)

    schema = "key long, start timestamp, end timestamp, spread long"
    window_args = (["key"], time(), "3 ms", compute_spread, schema)
    df = table(KEYED_SCHEMA, *KEYED_ROWS)
    assert to_multiset(apply_to_windows(df, *window_args)) == Counter(
        [(1, 0, 3, 21), (2, 3, 6, 18)]
    )


def test_large_window_is_batched_and_supports_multiple_passes(spark):
    def compute_batch_stats(key, start, end, batches):
        for _ in range(2):
            batch_sizes = [batch.num_rows for batch in batches]
            yield sum(batch_sizes), max(batch_sizes)

    df = spark.range(25_000).toDF("ts")
    result_df = apply_to_windows(
        df, [], time(), "1 hour", compute_batch_stats, "rows int, largest int", passes=2
    )
    assert to_multiset(result_df) == Counter([(25_000, 10_000)] * 2)


def test_window_function_receives_complete_streaming_window_once(feed, run):
    def collect_timestamps(key, start, end, batches):
        yield (str(sorted(ts for batch in batches for ts in batch["ts"].to_pylist())),)

    def process_batch(batch_df, state):
        closed_windows_df = buffer_until_window_close(
            batch_df, time(), "10 ms", "5 ms", state
        )
        return apply_to_windows(
            closed_windows_df, [], time(), "10 ms", collect_timestamps, "times string"
        )

    source = feed("ts bigint")
    job = stateful_job(source.stream, run, process_batch)
    source.add((1,), (14,), (None,))
    assert not to_multiset(job.catch_up().result())
    source.add((9,), (15,))
    assert to_multiset(job.catch_up().result()) == Counter([("[1, 9]",)])
    assert to_multiset(job.finish()) == Counter([("[1, 9]",), ("[14, 15]",)])


@pytest.mark.parametrize(
    ("times", "max_delay", "late"),
    [
        ([4, 2, 7, 11, 9, 15, 12, 13], "0 ms", [2, 9, 12, 13]),
        ([4, 2, 7, 11, 9, 15, 12, 13], "2 ms", [9, 12, 13]),
        ([4, 2, 7, 7, 8, 8], "0 ms", [2, 7]),
    ],
)
@pytest.mark.parametrize(
    "far_later", [[], [10**9]], ids=["few windows", "many windows"]
)
def test_rows_arriving_after_window_close_are_flagged_late(
    table, times, max_delay, late, far_later
):
    df = table(ARRIVALS_SCHEMA, *make_alternating_key_rows(times + far_later))
    flagged_df = with_lateness(df, "seq", time(), "2 ms", max_delay)
    assert sorted(row.ts for row in flagged_df.filter("is_late").collect()) == late


@pytest.mark.parametrize(
    ("times", "counts"),
    [
        ([0, 500, 2500, 3000, 5000, 5500, 7500, 8000], {"a": [4], "b": [1, 2, 3, 4]}),
        (
            [0, 1250, 2500, 3750, 5000, 6250, 7500, 8250],
            {"a": [1, 2, 3, 4], "b": [1, 2, 3, 4]},
        ),
    ],
)
def test_key_times_out_only_when_other_rows_advance_event_time(table, times, counts):
    timeouts_df = inactivity_counts(
        table(ARRIVALS_SCHEMA, *make_alternating_key_rows(times)),
        ["key"],
        ["seq"],
        time(),
        "1 s",
    )
    expected = Counter((key, count) for key in counts for count in counts[key])
    assert to_multiset(timeouts_df.select("key", "row_count")) == expected


def test_timers_fire_mid_stream_without_duplicates(feed, run):
    source = feed(ARRIVALS_SCHEMA)

    def process_batch(batch_df, state):
        timeouts_df = inactivity_counts(
            batch_df, ["key"], ["seq"], time(), "1 s", state
        )
        return timeouts_df.select("key", "row_count")

    job = stateful_job(source.stream, run, process_batch)
    source.add(*make_alternating_key_rows([0, 1250, 2500]))
    assert to_multiset(job.catch_up().result()) == Counter([("a", 1), ("b", 1)])
    assert to_multiset(job.finish()) == Counter([("a", 1), ("b", 1), ("a", 2)])


def test_cumulative_ticks_align_to_first_row_and_extend_past_period_end(spark):
    users_df = spark.range(576).withColumn(
        "time", timestamp_millis(col("id") * 1000 + 24_824)
    )
    result = cumulative_distinct(
        users_df, "id", "time", period="5 min", step="1 min", grace="2 min"
    )
    ticks_in_seconds = [
        (start // 1000, tick // 1000, *rest)
        for start, tick, *rest in to_multiset(result.ticks)
    ]
    first_period = zip(range(84, 419, 60), [61, 121, 181, 241, 276, 276], strict=True)
    second_period = zip(range(360, 719, 60), [61, 121, 181, 241, 300, 300], strict=True)
    assert sorted(ticks_in_seconds) == [
        *((0, tick, count, False) for tick, count in first_period),
        (0, 419, 276, True),
        *((300, tick, count, False) for tick, count in second_period),
        (300, 719, 300, True),
    ]
