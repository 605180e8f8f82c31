"""Test queries with no SQL equivalent using brute force, error bounds and held-out data."""

import math
from collections import Counter
from datetime import UTC
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    sin,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from eventlens.folders import Folder
from eventlens.plans.audience import active_users, journeys
from eventlens.plans.index import all_queries
from eventlens.plans.rides import durations
from eventlens.sources.replay import replay
from eventlens.sources.tables import read_table, table_path
from tests.compare import to_multiset, run_sql
from tests.functions.test_text import format_shortest_float

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def query(spark, data_dir):
    return lambda name: all_queries()[name](spark, data_dir)


@pytest.fixture
def stored(spark, data_dir):
    return lambda name, *columns: to_multiset(
        read_table(spark, data_dir, name).select(*columns)
    )


@pytest.fixture
def sightings(stored):
    return [
        view
        for view in stored("page_views", "user_name", "view_time")
        if None not in view
    ]


def test_distinct_buyers_keeps_one_existing_name_per_user(query, stored):
    buyers = to_multiset(query("distinct_buyers"))
    orders = stored("shop_orders", "user_id", "user_name")
    assert set(buyers) <= set(orders)
    assert Counter(user for user, _ in buyers.elements()) == Counter(
        {user for user, _ in orders}
    )


def test_wall_clock_report_counts_daily_active_users(query, sightings):
    expected = Counter(
        day for day, _ in {(ms - ms % DAY_MS, user) for user, ms in sightings}
    )
    watermark = max(ms for _, ms in sightings) - 12 * HOUR_MS
    open_days = {
        day: users for day, users in expected.items() if day + DAY_MS > watermark
    }
    rows = sorted(to_multiset(query("active_users_wall_clock")).elements())
    reports = [
        [row[1:] for row in report]
        for _, report in groupby(rows, key=lambda row: row[0])
    ]
    assert reports == [sorted(expected.items()), sorted(open_days.items())]


def test_approximate_user_counts_are_within_tolerance(query, sightings):
    estimates = dict(to_multiset(query("approx_daily_active_users")).elements())
    assert set(estimates) == {ms - ms % HOUR_MS for _, ms in sightings}
    for hour, estimate in estimates.items():
        exact = len(
            {u for u, ms in sightings if hour - hour % DAY_MS <= ms < hour + HOUR_MS}
        )
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketches_stay_small_and_accurate_across_high_cardinality_batches(spark, run):
    views = spark.range(300_000).select(
        "id",
        (col("id") % 200_000).cast("string").alias("user_name"),
        timestamp_millis(lit(HOUR_MS)).alias("view_time"),
    )
    estimates = active_users.estimate_daily_users(
        replay(views, ["id"], run), run
    ).finish()
    assert estimates.first().users == pytest.approx(200_000, rel=0.03)
    sketches = spark.read.option("recursiveFileLookup", "true").parquet(
        run.output().path
    )
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 40_000


def assert_quantiles_within_tolerance(quantiles, views):
    max_micros, lags_by_day = -math.inf, {}
    for _, micros in sorted(
        to_multiset(views.select("seq", unix_micros("view_time")).dropna())
    ):
        max_micros = max(max_micros, micros)
        lags_by_day.setdefault(micros // (DAY_MS * 1000), []).append(
            (max_micros - micros) // 1000
        )
    rows = to_multiset(quantiles.withColumn("view_day", unix_date("view_day")))
    assert len(rows) == 4 * len(lags_by_day)
    for day, permille, count, lag in rows:
        sorted_lags = np.sort(lags_by_day[day])
        min_rank = sorted_lags.searchsorted(lag) + 1
        max_rank = sorted_lags.searchsorted(lag, "right")
        target_rank = count * permille / 1000
        tolerance = count / 2000 + 1
        assert count == len(sorted_lags) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_disorder_quantiles_are_within_rank_tolerance(spark, data_dir, query):
    views = read_table(spark, data_dir, "page_views")
    assert_quantiles_within_tolerance(query("approx_disorder_quantiles"), views)


def test_disorder_quantiles_stay_accurate_after_sketch_compression(spark):
    view_time = timestamp_millis(pmod(xxhash64("id"), lit(DAY_MS)))
    views = spark.range(200_000).select(
        col("id").alias("seq"), view_time.alias("view_time")
    )
    assert_quantiles_within_tolerance(journeys.measure_disorder(views), views)


def test_replay_delivers_each_order_once_in_ordered_batches(query, stored):
    replayed = sorted(to_multiset(query("replay_backfill")).elements())
    assert [row[:2] for row in replayed] == sorted(
        stored("shop_orders", "seq", "order_time")
    )
    order_times = []
    for _, order_time, watermark, _ in replayed:
        order_times += [] if order_time is None else [order_time]
        assert watermark == max(order_times, default=None)
    batch_ids = [row[3] for row in replayed]
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) >= 2


def test_every_subscribed_message_is_delivered_once_as_text(query, stored):
    messages = stored(
        "topic_messages", "topic", "partition_no", "msg_offset", "msg_value"
    )
    assert to_multiset(query("topic_text_consumer")) == Counter(
        (*position, None if value is None else value.decode(errors="replace"))
        for *position, value in messages
        if position[0] in ("rates", "heartbeats")
    )


@pytest.mark.parametrize("kind", ["fare", "ride"])
def test_exported_records_are_formatted_field_by_field(query, data_dir, kind):
    def format_field(value) -> str:
        if isinstance(value, bool):
            return "START" if value else "END"
        if isinstance(value, float):
            return format_shortest_float(value)
        if hasattr(value, "microsecond"):
            timespec = "microseconds" if value.microsecond % 1000 else "milliseconds"
            utc = value.astimezone(UTC).replace(tzinfo=None)
            return utc.isoformat("T", timespec).removesuffix(".000") + "Z"
        return (
            "null"
            if value is None
            else str(value).replace("\r", " ").replace("\n", " ")
        )

    rows = pq.read_table(table_path(data_dir, f"taxi_{kind}s"))
    records = rows.select(
        [name for name in rows.schema.names if name not in ("seq", "arrived_at")]
    )
    expected = Counter(
        (",".join(map(format_field, row.values())),) for row in records.to_pylist()
    )
    assert to_multiset(query(f"{kind}_text_export")) == expected


def test_single_day_backfill_rerun_preserves_other_days(spark, data_dirs, tmp_path):
    views = read_table(spark, data_dirs["sample"], "page_views")
    output = Folder(spark, str(tmp_path))
    baseline = to_multiset(active_users.backfill_daily_users(views, output))
    one_user = views.withColumn("user_name", lit("only"))
    rerun = to_multiset(
        active_users.backfill_daily_users(one_user, output, days=["2024-02-29"])
    )
    assert rerun.total() == baseline.total()
    assert {(str(day), users) for day, *_, users in rerun - baseline} == {
        ("2024-02-29", 1)
    }


COMPLETED_RIDES_SQL = """
    SELECT ride_id, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
           sqrt((end_lat::DOUBLE - start_lat) ^ 2
                + (0.757 * (end_lon::DOUBLE - start_lon)) ^ 2) AS d
    FROM (FROM taxi_rides WHERE NOT is_start QUALIFY seq = min(seq) OVER (PARTITION BY ride_id))
    WHERE seconds > 0 AND seconds < 7200
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat BETWEEN 40.5 AND 41
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat BETWEEN 40.5 AND 41
"""


def test_duration_model_matches_linear_baseline_on_held_out_rides(query, data_dir):
    rides = run_sql(COMPLETED_RIDES_SQL, data_dir).to_pandas()
    held_out = rides[rides.ride_id % 5 == 0]
    training = rides[rides.ride_id % 5 != 0]
    baseline = np.polyval(np.polyfit(training.d, training.seconds, 1), held_out.d)
    ids, actual, predicted = map(
        np.array, zip(*to_multiset(query("ride_duration_model")), strict=True)
    )
    assert (
        dict(zip(ids, actual, strict=True))
        == held_out.set_index("ride_id").seconds.to_dict()
    )
    assert np.linalg.norm(predicted - actual) <= 1.05 * np.linalg.norm(
        baseline - held_out.seconds
    )


def test_saved_model_learns_time_of_day_from_training_rides_only(spark, tmp_path):
    start_seconds = col("id") * 40
    lat_delta = (col("id") % 7 + 1) / 64
    duration = 300 + lat_delta * (
        10_000 + 4_000 * sin(start_seconds * math.tau / 86_400)
    )
    held_out_delay = when(col("id") % 5 == 0, 60).otherwise(0)
    rides = spark.range(2160).select(
        col("id").alias("seq"),
        col("id").alias("ride_id"),
        lit(False).alias("is_start"),
        timestamp_seconds(start_seconds).alias("start_time"),
        timestamp_seconds(start_seconds + duration + held_out_delay).alias("end_time"),
        *(lit(-74.0).alias(name) for name in ("start_lon", "end_lon")),
        lit(40.5).alias("start_lat"),
        (40.5 + lat_delta).alias("end_lat"),
        duration.alias("usual"),
    )
    root = Folder(spark, str(tmp_path))
    durations.train_duration_model(rides, root)

    assert durations.DurationModel.load(root).held_out_rmse == pytest.approx(
        60, abs=0.01
    )
    scored = durations.predict_durations(rides.withColumn("is_start", lit(True)), root)
    errors = scored.join(rides, "seq").select(
        F.abs(col("predicted_seconds") - col("usual"))
    )
    assert max(to_multiset(errors))[0] < 0.01
