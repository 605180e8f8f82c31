"""Test that rows arriving after a far-future event are counted or routed to the late output."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import expr

from eventlens.plans.audience import active_users, journeys, view_counts
from eventlens.plans.orders import peaks
from eventlens.plans.rides import fares, geography, lifecycle
from eventlens.plans.sensors import channels, outliers, windows
from eventlens.plans.shapes.patterns import match_changing_rules
from eventlens.plans.ticks import counts
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.run import Run
from tests.compare import to_multiset
from tests.feed import Feed

HOUR_MS = 3_600_000
NOW_MS = 400_000 * HOUR_MS
RIDE_COORDINATES = (-73.98, 40.75) * 2


def make_rows_at(table: str, seq: int, ts_ms: int) -> list[tuple]:
    """Build rows for a table at ``ts_ms``: one per channel for sensor readings, otherwise one."""
    micros = ts_ms * 1000
    return {
        "page_views": [(seq, f"user{seq}", "/", micros)],
        "shop_orders": [(seq, "north", 1, "user", 1.0, 1, micros)],
        "rate_events": [(seq, ts_ms, micros)],
        "taxi_rides": [(seq, seq, True, micros, 0, *RIDE_COORDINATES, 1, 1, 1, micros)],
        "taxi_fares": [(seq, 1, 1, micros, "CASH", 0.0, 0.0, 1.0, micros)],
        "sensor_readings": [
            (2 * seq, seq, "A", 1, ts_ms),
            (2 * seq + 1, seq, "B", 1, ts_ms),
        ],
    }[table]


count_by_arrival_time = partial(counts.count_by_processing_time, clock="arrived_at")
join_by_arrival_time = partial(fares.join_rides_to_fares, clock="arrived_at")
pair_in_sliding_windows = partial(channels.pair_in_windows, slide="1 ms")

# Each case is (job builder, input tables, SQL assertion on the output, expected late row count).
CASES = {
    "hourly views": (
        view_counts.count_hourly_views,
        "page_views",
        "sum(url_count) = 2",
        1,
    ),
    "sessions": (journeys.summarise_sessions, "page_views", "sum(views) = 2", 1),
    "user curve": (
        active_users.track_active_users,
        "page_views",
        "count_if(is_final) = 2",
        1,
    ),
    "user reports": (
        active_users.report_active_users,
        "page_views",
        "max(users) = 1",
        1,
    ),
    "user estimates": (
        active_users.estimate_daily_users,
        "page_views",
        "sum(users) = 3",
        0,
    ),
    "order peaks": (peaks.query_orders, "shop_orders", "sum(order_count) = 2", 1),
    "event time": (
        counts.count_by_event_time,
        "rate_events",
        "sum(event_count) = 2",
        1,
    ),
    "arrivals": (count_by_arrival_time, "rate_events", "sum(event_count) = 3", 0),
    "both clocks": (
        counts.total_by_both_clocks,
        "rate_events",
        "sum(event_count) = 6",
        0,
    ),
    "popular cells": (geography.track_popular_cells, "taxi_rides", "sum(rides) = 6", 1),
    "unfinished rides": (
        lifecycle.alert_unfinished_rides,
        "taxi_rides",
        "count(*) = 2",
        1,
    ),
    "fares": (join_by_arrival_time, "taxi_rides taxi_fares", "count(*) = 2", 2),
    "window sums": (windows.sum_windows, "sensor_readings", "sum(total) = 4", 2),
    "window minima": (windows.find_window_minima, "sensor_readings", "count(*) = 2", 2),
    "outliers": (outliers.find_outliers, "sensor_readings", "count(*) = 0", 2),
    "tumbling join": (channels.pair_in_windows, "sensor_readings", "count(*) = 2", 2),
    "sliding join": (pair_in_sliding_windows, "sensor_readings", "count(*) = 4", 2),
    "interval join": (channels.pair_in_intervals, "sensor_readings", "count(*) = 2", 2),
    "session join": (channels.pair_in_sessions, "sensor_readings", "count(*) = 2", 2),
}


@pytest.fixture(scope="module")
def finished_jobs(spark, tmp_path_factory, concurrently):
    base_dir = tmp_path_factory.mktemp("late")

    def run_case(name: str):
        build_job, tables, *_ = CASES[name]
        case_dir = base_dir / name.replace(" ", "-")
        feeds = {
            table: Feed(spark, case_dir / table, SCHEMAS[table])
            for table in tables.split()
        }
        run = Run.fresh(spark, str(case_dir / "job"))
        job = build_job(*(feed.stream for feed in feeds.values()), run)
        for batch in ({0: NOW_MS, 1: NOW_MS + 48 * HOUR_MS}, {2: NOW_MS}):
            for table, feed in feeds.items():
                feed.add(
                    *(
                        row
                        for event in batch.items()
                        for row in make_rows_at(table, *event)
                    )
                )
            job.catch_up()
        job.finish()
        return job

    return concurrently("test_each_row_is_counted_or_set_aside", run_case)


@pytest.mark.parametrize("name", CASES)
def test_each_row_is_counted_or_set_aside(finished_jobs, name):
    job, (*_, condition, n_late) = finished_jobs[name,].result(), CASES[name]
    assert job.result().agg(expr(condition)).first()[0]
    assert (job.result("late").count() if "late" in job.outputs else 0) == n_late


def test_redelivered_start_raises_no_false_or_duplicate_alert(feed, run):
    def event(ride_id: int, start_hour: int, end_hour: int | None = None) -> tuple:
        start, end = (
            (NOW_MS + (hour or 0) * HOUR_MS) * 1000 for hour in (start_hour, end_hour)
        )
        return ride_id, end_hour is None, start, end

    rides = feed(
        "ride_id long, is_start boolean, start_time timestamp, end_time timestamp"
    )
    job = lifecycle.alert_unfinished_rides(rides.stream, run)
    rides.add(event(1, 0), event(1, 0, 1), event(2, 0), event(3, 15), event(3, 15, 15))
    assert to_multiset(job.catch_up().result().select("ride_id")) == Counter([(2,)])
    rides.add(event(1, 0), event(2, 0), event(3, 15))
    assert to_multiset(job.finish().select("ride_id")) == Counter([(2,)])
    assert to_multiset(job.result("late").select("ride_id")) == Counter([(1,), (2,)])


def test_streaming_sql_closes_custom_window_at_end_of_input(feed, run):
    sql = "SELECT window.start, count(*) AS n FROM clicks GROUP BY window(view_time, '5 minutes')"
    views = feed("view_time timestamp")
    views.add(*((minute * 60_000_000,) for minute in (1, 2, 6, -1)))
    job = view_counts.count_hourly_views(
        views.stream, run, sql=sql, view="clicks", max_delay="0 s"
    )
    query = job.start("100 ms")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not run.spark.streams.get(query.id)
    assert to_multiset(job.finish()) == Counter([(0, 2), (300_000, 1)])
    assert to_multiset(job.result("late")) == Counter([(-60_000,)])


def test_rule_arriving_after_its_items_is_reported_as_late(feed, run):
    items = feed(SCHEMAS["shape_events"])
    rules = feed(SCHEMAS["pattern_rules"])
    job = match_changing_rules(items.stream, rules.stream, run)
    items.add((2, "red", "oval"), (3, "red", "star"))
    job.catch_up()
    rules.add((1, "pair", "oval", "star"))
    items.add((4, "red", "oval"), (5, "red", "star"))
    assert to_multiset(job.finish().select("first_seq", "second_seq")) == Counter(
        [(4, 5)]
    )
    assert to_multiset(job.result("late")) == Counter([(1, "pair", "oval", "star", 3)])
