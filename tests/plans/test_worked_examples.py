"""Test jobs end to end on small inputs against hand-computed results."""

import statistics
from collections import Counter

import pytest

from eventlens.folders import Folder
from eventlens.functions.geo import Grid
from eventlens.plans.audience import view_counts
from eventlens.plans.orders import backfill, prices, tables
from eventlens.plans.rides import fares, geography
from eventlens.plans.sensors import arrivals
from eventlens.plans.text import words
from eventlens.sources.replay import replay
from eventlens.streaming.job import append_job
from eventlens.streaming.run import Run
from tests.compare import to_multiset

HOUR_MS = 3_600_000

# View times per user, in minutes since the epoch.
VIEW_MINUTES = {"ana": [0, 2, 55, 120], "ben": [0, 61, 150, 160], "cy": [90, 119, 122]}


@pytest.fixture
def through(spark, feed):
    """``through(build_job, schema, rows)`` adds ``seq``, runs the job and returns its result."""

    def run_job(build_job, schema, rows, **options):
        source = feed(f"seq bigint, {schema}")
        source.add(*((seq, *row) for seq, row in enumerate(rows)))
        return build_job(source.stream, Run.one_pass(spark), **options).finish()

    return run_job


@pytest.fixture
def on_views(through):
    views = sorted(
        (minute, user) for user in VIEW_MINUTES for minute in VIEW_MINUTES[user]
    )
    rows = [(user, "/home", minute * 60 * 10**6) for minute, user in views]
    return lambda job: through(
        job, "user_name string, url string, view_time timestamp", rows
    )


def test_hourly_views_are_labelled_by_window_end(on_views):
    by_end = {
        1: {"ana": 3, "ben": 1},
        2: {"ben": 1, "cy": 2},
        3: {"ana": 1, "ben": 2, "cy": 1},
    }
    assert to_multiset(on_views(view_counts.count_hourly_views)) == Counter(
        (user, end * HOUR_MS, count)
        for end in by_end
        for user, count in by_end[end].items()
    )


def test_adds_minus_retractions_equal_final_view_counts(on_views):
    changelog = on_views(view_counts.log_view_count_changes)
    adds, retractions = (
        to_multiset(changelog.filter(cond).select("user_name", "url_count"))
        for cond in ("is_add", "NOT is_add")
    )
    assert (adds.total(), retractions.total()) == (11, 8)
    assert adds - retractions == Counter([("ana", 4), ("ben", 4), ("cy", 3)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (arrivals.track_minimum, [(2, 3), (2, 1), (2, 1), (3, 4), (3, 4), (3, 2)]),
        (arrivals.track_minimum_row, [(2, 3), (1, 1), (1, 1), (3, 4), (3, 4), (0, 2)]),
    ],
)
def test_non_aggregated_columns_come_from_first_or_minimum_row(through, job, expected):
    readings = [(0, 2, 3), (0, 1, 1), (0, 3, 4), (1, 3, 4), (1, 2, 9), (1, 0, 2)]
    schema = "sensor_id long, ts_ms long, reading long, channel string"
    result = through(job, schema, [(*reading, "A") for reading in readings])
    assert [
        (row.ts_ms, row.min_reading) for row in result.orderBy("seq").collect()
    ] == expected


def test_points_are_filtered_folded_and_unpivoted(through):
    points = [("r", x, y) for x, y in [(1.0, 2), (3.0, 4), (5.0, 6), (9.0, 1)]]
    schema = "region_name string, price double, quantity long"
    states = through(prices.fold_price_points, schema, points).drop("region_name")
    assert to_multiset(states) == Counter(
        [
            (1, "x", 3),
            (1, "y", 4),
            (2, "x", 7),
            (2, "y", 11),
            (3, "x", 18),
            (3, "y", 10),
        ]
    )


def test_word_spread_aggregates_per_file_counts(table):
    lines = table(
        "file_name string, line_text string", ("a", "to be or not to be"), ("b", "Be.")
    )
    assert to_multiset(words.measure_word_spread(lines)) == Counter(
        [("be", 3, 2, 2), ("not", 1, 1, 1), ("or", 1, 1, 1), ("to", 2, 1, 2)]
    )


def test_cost_table_is_overwritten_unless_append_is_set(spark, table, tmp_path):
    orders = table(tables.ORDER_LINE_SCHEMA, (1003, 50.0, 10))
    root = Folder(spark, str(tmp_path))
    for append, copies in ((False, 1), (True, 2), (False, 1)):
        loaded = tables.load_cost_table(orders, root, append=append)
        assert to_multiset(loaded) == Counter(copies * [(1003, 50.0, 10, 500.0)])


def test_replay_splits_two_rows_into_two_batches(table, run):
    orders = table("seq long, order_time timestamp", (9, None), (4, 5000))
    traced = (
        backfill.trace_order_progress(replay(orders, ["seq"], run), run)
        .catch_up()
        .result()
    )
    assert to_multiset(traced) == Counter([(4, 5, 5, 0), (9, None, 5, 1)])


def test_ride_stream_is_cleansed_and_mapped_to_custom_grid(through):
    grid = Grid(
        west=2, east=3, south=48, north=49, cell_width=0.25, cell_height=0.25, columns=4
    )
    coordinate_schema = ", ".join(
        f"{name} float" for name in (*geography.START, *geography.END)
    )
    located = through(
        lambda rides, run: append_job(geography.locate_rides(rides, grid=grid), run),
        f"ride_id long, is_start boolean, {coordinate_schema}",
        [(7, True, 2.0, 49.0, 2.6, 48.6), (8, True, 2.0, 49.0, 3.1, 48.6)],
    )
    assert to_multiset(located) == Counter([(0, 7, True, 0, 6)])


def test_user_defined_median_matches_built_in_median(table):
    def compute_median(key, start, end, batches):
        totals = [
            total for batch in batches for total in batch["total_fare"].to_pylist()
        ]
        yield *key, start, len(totals), statistics.median(totals)

    payments = [("CARD", 0, 1.0), ("CARD", 59, 4.0), ("CARD", 60, 9.0), (None, 0, -2.0)]
    fares_df = table(
        "payment_type string, start_time timestamp, total_fare float",
        *(
            (payment_type, minute * 60 * 10**6, amount)
            for payment_type, minute, amount in payments
        ),
    )
    schema = "kind string, start timestamp, fares long, median double"
    expected = Counter(
        [("CARD", 0, 2, 2.5), ("CARD", HOUR_MS, 1, 9.0), (None, 0, 1, -2.0)]
    )
    assert (
        to_multiset(fares.apply_to_fare_windows(fares_df, compute_median, schema))
        == expected
    )
    assert to_multiset(fares.find_median_fares(fares_df)) == expected
