import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, length, lit, timestamp_micros, when

from eventlens.operators.count_windows import count_window_aggregate
from eventlens.operators.counting import OCCURRENCES_PER_ROW, number_occurrences
from eventlens.operators.measures import Count, First, Max, TopN, Last, Min, Sum
from eventlens.operators.ranking import exact_median, with_row_number
from eventlens.operators.running import running
from eventlens.operators.segments import SEGMENT, plan_segments
from tests.compare import to_multiset

KEYED_SCHEMA = "key bigint, value bigint, ts bigint"
KEYED_ROWS = [(1, 3, 0), (1, -2, 1), (1, 19, 2), (2, 10, 3), (2, 5, 4), (2, 23, 5)]


def test_running_sum_and_max_update_on_every_row(table):
    measures = {"value": Sum("value"), "latest": Max("ts")}
    result_df = running(table(KEYED_SCHEMA, *KEYED_ROWS), ["key"], ["ts"], measures)
    assert to_multiset(result_df.select("key", "value", "latest")) == Counter(
        [(1, 3, 0), (1, 1, 1), (1, 20, 2), (2, 10, 3), (2, 15, 4), (2, 38, 5)]
    )


def test_running_aggregate_without_keys_is_global(table):
    words_df = table("seq int, word string", *enumerate("to be or not to be".split()))
    result_df = running(words_df, [], ["seq"], {"letters": Sum(length("word"))})
    assert [row.letters for row in result_df.orderBy("seq").collect()] == [
        2,
        4,
        6,
        9,
        11,
        13,
    ]


def test_measures_match_reference_implementation_across_hot_key_segments(table):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{seq % 9}"]),
            seq,
            rng.choice([None, rng.randint(-9, seq)]),
        )
        for seq in range(400)
    ]
    measures = {
        "rows": (Count(), len),
        "total": (Sum("value"), sum),
        "lowest": (Min("value"), min),
        "highest": (Max("value"), max),
        "first": (First("value"), lambda values: values[0]),
        "last": (Last("value"), lambda values: values[-1]),
        "top": (TopN("value", 3), lambda values: sorted(values, reverse=True)[:3]),
    }
    df = table("key string, seq int, value int", *rng.sample(rows, len(rows)))
    assert plan_segments(df, ["key"], ["seq"]) is not None
    result_df = running(
        df, ["key"], ["seq"], {name: pair[0] for name, pair in measures.items()}
    )

    values_by_key = defaultdict(list)
    previous_rows = {}
    for row, (key, _, value) in zip(
        result_df.orderBy("seq").collect(), rows, strict=True
    ):
        values_by_key[key].append(value)
        for name, (_, reference_fn) in measures.items():
            values = (
                values_by_key[key]
                if name == "rows"
                else [v for v in values_by_key[key] if v is not None]
            )
            empty_value = [] if name == "top" else None
            assert row[name] == (reference_fn(values) if values else empty_value)
            assert row[f"{name}_before"] == (
                previous_rows[key][name] if key in previous_rows else empty_value
            )
        previous_rows[key] = row


@pytest.mark.parametrize("is_hot", ["id % 3 = 0", "id BETWEEN 10000 AND 20000"])
def test_hot_key_is_segmented_whether_interleaved_or_contiguous(spark, is_hot):
    df = spark.range(30_000).withColumn(
        "key", when(expr(is_hot), -1).otherwise(col("id"))
    )
    segment_plan = plan_segments(df, ["key"], ["id"])
    max_segment_size = (
        segment_plan.assign(df)
        .groupBy("key", SEGMENT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_segment_size < 30_000 / 8


def test_rows_with_identical_timestamps_are_segmented(spark):
    df = spark.range(3000).withColumn("time", timestamp_micros(lit(1_000_007)))
    segment_ids_df = plan_segments(df, [], ["time", "id"]).assign(df).select(SEGMENT)
    assert max(to_multiset(segment_ids_df).values()) < 3000 / 8


def test_uniformly_distributed_keys_are_not_segmented(spark):
    df = spark.range(10_000).withColumn("key", col("id"))
    assert plan_segments(df, ["key"], ["id"]) is None


def test_row_numbers_are_consecutive_with_ties_on_first_order_column(spark):
    time_col = when(col("id") % 5 == 0, timestamp_micros(col("id") % 7))
    numbered_df = with_row_number(
        spark.range(500).withColumn("time", time_col), [], ["time", "id"], "no"
    )
    assert [row.no for row in numbered_df.orderBy("time", "id").collect()] == list(
        range(1, 501)
    )


def test_count_windows_average_three_rows(table):
    result_df = count_window_aggregate(
        table(KEYED_SCHEMA, *KEYED_ROWS), ["key"], ["ts"], 3, avg("value")
    )
    assert to_multiset(result_df) == Counter([(1, 1, 20 / 3), (2, 1, 38 / 3)])


def test_incomplete_count_window_is_dropped(table):
    df = table(
        KEYED_SCHEMA, *((1, value, ts) for ts, value in enumerate([3, 5, 7, 4, 2]))
    )
    result_df = count_window_aggregate(df, ["key"], ["ts"], 2, avg("value"))
    assert to_multiset(result_df) == Counter([(1, 1, 4.0), (1, 2, 5.5)])


def test_hot_key_occurrences_are_numbered_without_gaps(spark):
    row_count = 2 * OCCURRENCES_PER_ROW + 1
    words_df = spark.range(row_count).select(lit("the").alias("word"))
    assert to_multiset(number_occurrences(words_df, ["word"], "no")) == Counter(
        ("the", number) for number in range(1, row_count + 1)
    )


def test_median_takes_the_mean_of_two_middle_values(table):
    groups = {
        "one": [5],
        "even": [1, 2, 4, 9],
        "tied": [1, 7, 7, 7],
        None: [*range(101), None],
    }
    df = table(
        "key string, value int", *((k, v) for k, vs in groups.items() for v in vs)
    )
    assert to_multiset(exact_median(df, ["key"], "value")) == Counter(
        [("one", 1, 5.0), ("even", 4, 3.0), ("tied", 4, 7.0), (None, 101, 50.0)]
    )
