import asyncio
from collections import Counter
from contextlib import asynccontextmanager

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, when
from pyspark.sql.types import LongType

from eventlens.operators.folds import running_fold
from eventlens.operators.key_runs import group_batches_by_key
from eventlens.operators.keyed_process import KeyedProcessFunction, process_keyed
from eventlens.operators.lookup import AsyncLookupService, lookup_join
from eventlens.operators.user_aggregate import Aggregator, aggregate_with
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import append_job, stateful_job
from tests.compare import to_multiset


def test_key_groups_span_batches_including_null_and_nan_keys():
    keys = [None, None, None, 1.0, 2.0, 2.0, 2.0, float("nan"), float("nan")]
    groups = group_batches_by_key(
        pa.table({"key": keys}).to_batches(max_chunksize=2), ["key"]
    )
    group_sizes = [(str(key), sum(map(len, batches))) for (key,), batches in groups]
    assert group_sizes == [("None", 3), ("1.0", 1), ("2.0", 3), ("nan", 2)]


def test_non_associative_fold_preserves_state_across_batches(feed, run):
    source = feed("key string, seq int, x int, y int")

    def process_batch(batch_df, state):
        return running_fold(
            batch_df,
            ["key"],
            ["seq"],
            ["x", "y"],
            lambda acc, point: (sum(acc), sum(point)),
            state,
        )

    job = stateful_job(source.stream, run, process_batch)
    source.add((None, 1, 4, 3), ("k", 2, 3, 4), (None, 0, 2, 1))
    job.catch_up()
    source.add((None, 3, 9, 1), ("k", 4, 5, 6))
    assert to_multiset(job.catch_up().result()) == Counter(
        [
            (None, 0, 2, 1),
            (None, 1, 3, 7),
            (None, 3, 10, 10),
            ("k", 2, 3, 4),
            ("k", 4, 7, 11),
        ]
    )


def test_timers_fire_for_idle_keys_and_can_clear_state(feed, run):
    class CountUntilTimer(KeyedProcessFunction):
        schema = "key string, rows int"
        state_schema = "rows int"

        def set_up(self):
            self.wait = 10

        def on_row(self, row, context):
            if (state := context.state) is None:
                context.set_timer(row.ms + self.wait)
            context.state = (1 + (state[0] if state else 0),)
            return ()

        def on_timer(self, at_ms, context):
            yield *context.key, *context.state
            context.state = None

    def build_job(stream_df, watermark):
        watermarked_df = watermark.apply(stream_df, timestamp_millis("ms"))
        return append_job(
            process_keyed(watermarked_df, ["key"], CountUntilTimer()), run
        )

    source = feed("key string, ms bigint")
    job = late_filtered_job(
        source.stream, run, timestamp_millis("ms"), "0 ms", build_job
    )
    source.add(("a", 1), ("a", 2))
    assert not to_multiset(job.catch_up().result())
    source.add(("b", 50))
    assert to_multiset(job.catch_up().result()) == Counter([("a", 2)])
    source.add(("a", 55))
    assert to_multiset(job.finish()) == Counter([("a", 2), ("b", 1), ("a", 1)])


def test_python_aggregator_merges_partial_aggregates_from_each_partition(spark):
    class TopTwoAggregator(Aggregator):
        schema = "rank int, id long, tasks int"

        def create(self):
            return [], 1

        def add(self, accumulator, batch):
            return self.merge(accumulator, (batch["id"].to_pylist(), 0))

        def merge(self, accumulator, other):
            return sorted(accumulator[0] + other[0])[-2:], accumulator[1] + other[1]

        def results(self, key, accumulator):
            top_values, task_count = accumulator
            return [
                (rank, value, task_count)
                for rank, value in enumerate(reversed(top_values), start=1)
            ]

    df = spark.range(1000, numPartitions=4).withColumn(
        "key", when(col("id") > 0, "hot")
    )
    assert to_multiset(aggregate_with(df, ["key"], TopTwoAggregator())) == Counter(
        [("hot", 1, 999, 4), ("hot", 2, 998, 4), (None, 1, 0, 1)]
    )


def test_end_of_input_fires_native_event_time_timeouts(feed, run):
    def count_until_timeout(key, pdf_iter, state):
        if state.hasTimedOut:
            yield pd.DataFrame({"key": key, "rows": state.get})
            state.remove()
        else:
            state.update((sum(map(len, pdf_iter)),))
            state.setTimeoutTimestamp(5000)

    source = feed("key string, time timestamp")
    source.add(("a", 10**6), ("a", 2 * 10**6))
    counts_df = (
        run.watermark("1 minute")
        .apply(source.stream, "time")
        .groupBy("key")
        .applyInPandasWithState(
            count_until_timeout,
            "key string, rows long",
            "rows long",
            "append",
            "EventTimeTimeout",
        )
    )
    assert to_multiset(append_job(counts_df, run).finish()) == Counter([("a", 2)])


def test_lookup_returns_null_for_misses_errors_and_null_keys(feed, run):
    @asynccontextmanager
    async def connect():
        async def fetch(key):
            if key == "e":
                raise TimeoutError("the store's own error")
            return {"a": "apple", "b": "banana", "c": "cat"}.get(key)

        yield fetch

    source = feed("key string")
    source.add(*((key,) for key in ["a", "b", "c", "c", "d", "e", None]))
    enriched_df = append_job(
        lookup_join(source.stream, "key", "name", AsyncLookupService(connect)), run
    ).finish()
    misses = [(key, None) for key in ("d", "e", None)]
    assert to_multiset(enriched_df) == Counter(
        [("a", "apple"), ("b", "banana"), *[("c", "cat")] * 2, *misses]
    )


def test_lookup_requests_run_concurrently_up_to_capacity(spark):
    @asynccontextmanager
    async def connect():
        in_flight = set()

        async def fetch(key):
            in_flight.add(key)
            await asyncio.sleep(0.01)
            in_flight_count = len(in_flight)
            in_flight.remove(key)
            return in_flight_count

        yield fetch

    result_df = lookup_join(
        spark.range(500, numPartitions=1),
        "id",
        "busy",
        AsyncLookupService(connect, LongType()),
    )
    assert result_df.agg(F.max("busy")).first()[0] == 100


def test_lookup_timeout_fails_job(spark):
    @asynccontextmanager
    async def connect():
        yield lambda key: asyncio.sleep(30)

    with pytest.raises(PythonException, match="the lookup of 0 took over 50 ms"):
        lookup_join(
            spark.range(1), "id", "name", AsyncLookupService(connect, timeout="50 ms")
        ).collect()
