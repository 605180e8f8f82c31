"""Test jobs on small inputs against hand-computed results. Result times are in milliseconds."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from eventlens.folders import Folder
from eventlens.operators.user_aggregate import Aggregator
from eventlens.plans.audience import journeys, view_counts
from eventlens.plans.cards import fraud
from eventlens.plans.orders import peaks
from eventlens.plans.rides import earnings, fares, geography, lifecycle, routes
from eventlens.plans.sensors import outliers
from eventlens.plans.ticks import counts, delivery
from eventlens.plans.topics import audit
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.topics import StoredBroker
from eventlens.streaming.run import Run
from tests.compare import to_multiset
from tests.feed import delete_last_commit

SECOND, MINUTE, HOUR = 1_000, 60_000, 3_600_000

# Centre coordinates of grid cells 0 and 251.
CORNER_CELL_START = {"start_lon": -74.0493, "start_lat": 40.999375}
ADJACENT_CELL_START = {"start_lon": -74.0479, "start_lat": 40.998125}
CROSS_CELL_TRIP = CORNER_CELL_START | {"end_lon": -74.0479, "end_lat": 40.998125}


def build_table_rows(table_name: str, rows) -> list[tuple]:
    """Build tuples matching a table's schema from partial dicts with times in milliseconds."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    ts_cols = {
        field.name for field in schema if field.dataType.typeName() == "timestamp"
    }
    scaled = [
        {key: v * 1000 if key in ts_cols else v for key, v in row.items()}
        for row in rows
    ]
    return [
        tuple(({"seq": n} | row).get(f.name) for f in schema)
        for n, row in enumerate(scaled)
    ]


def ride(ride_id: int, start: int, end: int | None = None, **fields) -> dict:
    times = {"start_time": start, "end_time": end or 0}
    return {"ride_id": ride_id, "is_start": end is None, **times, **fields}


def fare(ride_id: int, arrived_at: int, **fields) -> dict:
    return {"ride_id": ride_id, "arrived_at": arrived_at, "start_time": 0, **fields}


def view(time: int, user: str = "a", url: str | None = "/") -> dict:
    return {"view_time": time, "user_name": user, "url": url}


@pytest.fixture
def rows(table):
    return lambda name, *records: table(SCHEMAS[name], *build_table_rows(name, records))


@pytest.fixture
def streamed(feed, run):
    """``streamed(job, table, batch, ...)`` runs the job on each batch and returns the final result."""

    def run_job(build_job, table_name: str, *batches, **options) -> Counter:
        source = feed(SCHEMAS[table_name])
        job = build_job(source.stream, run, **options)
        for batch in batches:
            source.add(*build_table_rows(table_name, batch))
            job.catch_up()
        return to_multiset(job.finish())

    return run_job


def test_order_attribution_window_includes_both_bounds(rows):
    times = [30 * MINUTE - 1, 30 * MINUTE, HOUR, HOUR + 1]
    views = rows(
        "page_views", *(view(time, url=f"/{time}") for time in times), view(HOUR, "b")
    )
    orders = rows(
        "shop_orders", *({"user_name": name, "order_time": HOUR} for name in "ac")
    )
    result = journeys.attribute_orders(orders, views).orderBy("order_seq").collect()
    assert [(row.views, row.last_url) for row in result] == [(2, f"/{HOUR}"), (0, None)]


def test_ride_fare_reconciliation_reports_each_outcome(rows):
    rides_df = rows(
        "taxi_rides", *(ride(n, 0, arrived_at=9 * SECOND) for n in (1, 2, 3))
    )
    fares_df = rows("taxi_fares", fare(1, 0), fare(2, 10 * SECOND), fare(4, HOUR))
    assert to_multiset(fares.reconcile_rides_with_fares(rides_df, fares_df)) == Counter(
        [(0, "joined", 1), (0, "missed", 1), (0, "no_fare", 1), (HOUR, "no_ride", 1)]
    )


def test_drivers_are_ranked_by_corrected_tips_then_id(rows):
    tips = [
        (1, 0, 7, 9.0),
        (1, 1, 7, 1.0),
        (2, 0, 9, 2.0),
        (3, 0, 8, 1.5),
        (4, 0, 8, 0.5),
    ]
    fares_df = rows(
        "taxi_fares",
        *(fare(n, ts, driver_id=driver, tip=tip) for n, ts, driver, tip in tips),
    )
    drivers_df = rows("driver_directory", {"driver_id": 8, "driver_name": "Eight"})
    assert to_multiset(fares.rank_drivers_by_tips(fares_df, drivers_df)) == Counter(
        [(0, 1, 8, "Eight", 200, 2), (0, 2, 9, None, 200, 1)]
    )


def test_popular_cells_deduplicate_redelivered_rides(streamed):
    starts = [ride(1, HOUR, **CORNER_CELL_START)] * 3 + [
        ride(n, HOUR, **ADJACENT_CELL_START) for n in (2, 3)
    ]
    assert streamed(geography.track_popular_cells, "taxi_rides", starts) == Counter(
        (minute * MINUTE, *ranking)
        for minute in (50, 55, 60)
        for ranking in [(1, 251, 2), (2, 0, 1)]
    )


def test_out_of_order_start_does_not_reopen_ended_ride(feed, run):
    ride_feed = feed(SCHEMAS["taxi_rides"])
    fare_feed = feed(SCHEMAS["taxi_fares"])
    ride_feed.add(
        *build_table_rows("taxi_rides", [ride(1, 5, 9), ride(1, 5), ride(2, 6)])
    )
    fare_rows = [
        fare(1, 2, total_fare=4.0),
        fare(1, 1, total_fare=8.0),
        fare(3, 1, total_fare=1.0),
    ]
    fare_feed.add(*build_table_rows("taxi_fares", fare_rows))
    states = lifecycle.maintain_ride_states(
        ride_feed.stream, fare_feed.stream, run
    ).finish()
    assert to_multiset(states.drop("driver_id")) == Counter(
        [
            (1, "ended", 5, 9, 4.0),
            (2, "started", 6, None, None),
            (3, "fare_only", None, None, 1.0),
        ]
    )


def test_ride_ending_exactly_at_deadline_raises_no_alert(streamed):
    ends = [ride(1, 0, 2 * HOUR), ride(2, 0, 2 * HOUR + 1), ride(4, 0, 9)]
    starts = [ride(n, 0) for n in (1, 2, 3)]
    alerts = streamed(lifecycle.alert_unfinished_rides, "taxi_rides", ends, starts)
    assert alerts == Counter([(2, 0, 2 * HOUR), (3, 0, 2 * HOUR)])


def test_fraud_audit_distinguishes_arrival_order_from_event_time_order(rows):
    charges = [(1, 0, 0.5), (1, 5, 900.0), (2, 5, 900.0), (2, 0, 0.5)]
    charges += [(3, 0, 0.5), (3, 5, 900.0), (3, 2, 20.0)]
    records = (
        dict(zip(["account_id", "ts_ms", "amount"], charge)) for charge in charges
    )
    result = fraud.audit_fraud_alerts(rows("card_transactions", *records))
    alert_sources = {row.account_id: row.found_by for row in result.collect()}
    assert alert_sources == {1: "both", 2: "backfill_only", 3: "live_only"}


def test_view_histogram_moves_users_between_buckets(streamed):
    batch1 = [view(0), view(0, "b"), view(0, "c", None)]
    batch2 = [view(0), view(0, "b")]
    result = streamed(view_counts.maintain_view_histogram, "page_views", batch1, batch2)
    assert result == Counter([(0, 1), (2, 2)])


def test_late_view_corrects_its_event_time_window(streamed):
    views = [view(5), view(HOUR), view(7)]
    assert streamed(view_counts.correct_hourly_views, "page_views", views) == Counter(
        [("/", 0, 1, 1, 2), ("/", HOUR, 1, 0, 1)]
    )


def test_event_time_and_processing_time_use_separate_windows(streamed):
    ticks = [
        {"id": 1, "ts_ms": ms, "arrived_at": 10 * SECOND} for ms in (0, 9_999, None)
    ]
    result = streamed(
        counts.total_by_both_clocks, "rate_events", ticks, clock="arrived_at"
    )
    assert result == Counter([("event", 0, 2), ("processing", 10 * SECOND, 3)])


def test_heat_map_counts_each_ride_at_pickup_and_dropoff(rows):
    stops = geography.map_stops(
        rows("taxi_rides", *(ride(n, 0, **CROSS_CELL_TRIP) for n in (1, 1, 2)))
    )
    assert sorted(stops.collect()) == [
        pytest.approx((0, *CORNER_CELL_START.values(), 2, 0)),
        pytest.approx((251, *ADJACENT_CELL_START.values(), 0, 2)),
    ]


def test_proximity_filter_selects_coordinates_by_event_type(rows):
    coords = {
        "start_lon": -74.0,
        "start_lat": 40.7578125,
        "end_lon": -74.0,
        "end_lat": 40.875,
    }
    events = rows("taxi_rides", ride(1, 0, **coords), ride(1, 0, 5, **coords))
    (nearby,) = geography.find_rides_near(
        events, lon=-74.0, lat=40.75, radius_km=1.0
    ).collect()
    assert (nearby.seq, nearby.distance_km) == (0, pytest.approx(110.25 / 128))


def test_gap_over_four_hours_ends_shift(rows):
    events = [ride(1, 0), ride(1, 0, HOUR), ride(2, 5 * HOUR), ride(3, 9 * HOUR + 1)]
    shifts = lifecycle.find_shifts(
        rows("taxi_rides", *(e | {"driver_id": 7} for e in events))
    )
    assert to_multiset(shifts) == Counter(
        [(7, 0, 5 * HOUR, 2), (7, 9 * HOUR + 1, 9 * HOUR + 1, 1)]
    )


def test_longer_watermark_delay_reduces_late_views(rows):
    views = rows(
        "page_views", view(HOUR + SECOND), view(1), view(HOUR + 2 * MINUTE), view(2)
    )
    result = journeys.count_late_views_by_delay(
        views, delays=["0 s", "1 minute", "1 hour"]
    )
    assert [row.late_views for row in sorted(result.collect())] == [2, 1, 0]


def test_peak_minute_ties_resolve_to_earliest(streamed):
    orders = [{"order_time": minute * MINUTE} for minute in (9, 9, 3, 3, 1, 60)]
    assert streamed(peaks.query_orders, "shop_orders", orders) == Counter(
        [(None, HOUR, 5, 3, 2, 3 * MINUTE), (None, 2 * HOUR, 1, 1, 1, HOUR)]
    )


def test_correction_reassigns_fare_to_high_volume_driver(streamed):
    batch1 = [
        fare(n, 0, driver_id=min(n, 1), tip=0.125, total_fare=1.0) for n in range(500)
    ]
    batch2 = [fare(0, 1, driver_id=1, tip=0.125, total_fare=1.0), batch1[0], batch1[1]]
    result = streamed(earnings.maintain_driver_earnings, "taxi_fares", batch1, batch2)
    assert result == Counter([(1, 500, 6500, 50_000, 0.13)])


def test_outliers_strictly_exceed_three_median_absolute_deviations(streamed):
    values = [(1, value) for value in (9, 10, 10, 10, 11, 13, 14)] + [(2, 0), (2, 99)]
    readings = [
        {"sensor_id": sensor, "reading": value, "ts_ms": 5} for sensor, value in values
    ]
    result = streamed(outliers.find_outliers, "sensor_readings", readings)
    assert result == Counter([(6, 1, 14, 0, HOUR, 10.0, 1.0)])


def test_large_window_passes_one_row_per_distinct_reading_to_python(
    streamed, monkeypatch
):
    original_outliers = outliers._outliers

    def outliers_with_row_count_check(factor, key, start, end, batches):
        batches = list(batches)
        if sum(batch.num_rows for batch in batches) != 4:
            raise ValueError("the window's readings were not counted first")
        return original_outliers(factor, key, start, end, batches)

    monkeypatch.setattr(outliers, "_outliers", outliers_with_row_count_check)
    values = [50, 50, *[9, 10, 11] * 300]
    readings = [{"sensor_id": 1, "reading": value, "ts_ms": 5} for value in values]
    result = streamed(outliers.find_outliers, "sensor_readings", readings)
    assert result == Counter((seq, 1, 50, 0, HOUR, 10.0, 1.0) for seq in (0, 1))


def test_aggregator_receives_window_bounds_in_result_key(streamed):
    class RateAggregator(Aggregator):
        schema = "rate double"

        def create(self):
            return 0

        def add(self, accumulator, rows):
            return accumulator + sum(rows["reading"].to_pylist())

        def merge(self, accumulator, other):
            return accumulator + other

        def results(self, key, accumulator):
            _, start, end = key
            yield (accumulator / (end - start).total_seconds(),)

    batch = [{"sensor_id": 1, "reading": 3, "ts_ms": ms} for ms in range(0, 2001, 10)]
    options = {"aggregator": RateAggregator(), "size": "2 seconds"}
    result = streamed(
        outliers.reduce_sensor_windows, "sensor_readings", batch, batch, **options
    )
    assert result == Counter([(1, 0, 2000, 600.0), (1, 2000, 4000, 3.0)])


def test_route_report_keeps_valid_trips_and_quarantines_invalid_rides(
    spark, rows, tmp_path
):
    events = [
        ride(1, 0, 10 * SECOND, **CROSS_CELL_TRIP),
        ride(1, 0, HOUR, **CROSS_CELL_TRIP),
    ]
    events += [
        ride(2, 0, 15 * SECOND, **CROSS_CELL_TRIP),
        ride(3, 0),
        ride(4, 5, 5),
        ride(5, 0, 9),
    ]
    fare_rows = [
        fare(1, 0, total_fare=9.0),
        fare(1, 1, total_fare=-0.125),
        fare(1, 2),
        fare(6, 0),
    ]
    inputs = (
        rows("taxi_rides", *events),
        rows("taxi_fares", *fare_rows),
        Folder(spark, str(tmp_path)),
    )
    assert to_multiset(routes.report_routes(*inputs)) == Counter(
        [(0, 251, 2, 1, 12.5, -13)]
    )

    run = Run.latest(spark, str(tmp_path))
    assert "day=1970-01-01" in run.output("trips").names()
    assert dict(spark.read.parquet(run.output("quarantine").path).collect()) == {
        3: "no_end_event",
        4: "no_positive_duration",
        5: "outside_city",
        6: "fare_without_ride",
    }


def test_delivery_audit_covers_every_id(spark, feed, caplog):
    payloads = [*(b'{"id":%d}' % n for n in (-1, 0, 1, 1, 10**15)), b"made-up junk"]
    messages = [
        ("rates", 0, offset, None, value, 0) for offset, value in enumerate(payloads)
    ]
    message_feed = feed(SCHEMAS["topic_messages"])
    message_feed.add(*messages, messages[0])
    with caplog.at_level("INFO", "eventlens"):
        ranges = audit.audit_delivery(
            StoredBroker(Folder(spark, str(message_feed.folder)))
        )
    assert sorted(ranges.collect()) == [
        (-1, 0, "once", 2),
        (1, 1, "repeated", 2),
        (2, 10**15 - 1, "missing", 0),
        (10**15, 10**15, "once", 1),
    ]
    assert "left out 1 invalid" in caplog.text


def test_replayed_batch_preserves_bucket_files(feed, run):
    ticks = feed(SCHEMAS["rate_events"])
    ticks.add((1, 0, 0), (2, 0, 0))
    job = delivery.split_to_parquet(ticks.stream, run).catch_up()
    files = sorted(job.result().inputFiles())
    delete_last_commit(run)
    assert sorted(job.catch_up().result().inputFiles()) == files and len(files) == 2
