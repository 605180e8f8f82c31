"""Test runtime behaviour of jobs: early results, processing time, callbacks, failures and replays."""

import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from eventlens.plans.audience.active_users import (
    report_active_users,
    track_active_users,
)
from eventlens.plans.cards.fraud import detect_fraud
from eventlens.plans.rides.fares import join_rides_to_fares
from eventlens.plans.ticks.counts import count_by_processing_time
from eventlens.plans.ticks.delivery import store_guarded
from eventlens.sinks.keyed_table import KeyedTable
from eventlens.sources.generated import tick_stream, ticks
from eventlens.sources.replay import replay
from eventlens.sources.tables import stream_parquet
from eventlens.streaming.job import stateful_job
from eventlens.streaming.restarts import RestartsExhaustedError, run_with_restarts
from eventlens.streaming.run import Run
from tests.compare import to_multiset

VIEWS_SCHEMA = "user_name string, view_time timestamp"
MINUTE_MS = 60_000


def view(user: str, minute: float):
    return user, int(minute * MINUTE_MS * 1000)


def test_open_period_emits_ticks_and_state_is_evicted_on_close(feed, run):
    views = feed(VIEWS_SCHEMA)
    job = track_active_users(views.stream, run, max_delay="0 seconds")

    def collect_ticks_by_minute():
        rows = to_multiset(job.catch_up().result()).elements()
        return sorted(
            (tick / MINUTE_MS, users, is_final) for _, tick, users, is_final in rows
        )

    views.add(view("a", 0), view("b", 0.5), view("c", 1.5))
    assert collect_ticks_by_minute() == [(1, 2, False)]
    views.add(view("a", 1.75), view("d", 7))
    closed_period_ticks = [(1, 2, False), (2, 3, False), (3, 3, False), (3.75, 3, True)]
    assert collect_ticks_by_minute() == closed_period_ticks
    members = KeyedTable(run.folder / "state" / "members", []).read()
    assert to_multiset(members.select("user_name")) == Counter([("d",)])

    views.add(view("e", 1))
    assert collect_ticks_by_minute() == closed_period_ticks
    assert to_multiset(job.result("late")) == Counter([("e", MINUTE_MS)])


def test_provisional_tick_is_readable_after_one_step_and_finalised_later(feed, run):
    views = feed(VIEWS_SCHEMA)
    job = track_active_users(views.stream, run)

    def read_live():
        return to_multiset(job.result("live").select("tick", "users", "is_settled"))

    views.add(view("a", 0), view("b", 1.5))
    assert job.catch_up().result().isEmpty()
    assert read_live() == Counter([(MINUTE_MS, 1, False)])
    views.add(view("c", 0.5))
    job.catch_up()
    assert read_live() == Counter([(MINUTE_MS, 2, False)])
    job.finish()
    expected = [(1, 2), (2, 3), (3, 3), (3.5, 3)]
    assert read_live() == Counter(
        (minute * MINUTE_MS, users, True) for minute, users in expected
    )


def test_late_view_moves_user_to_earlier_tick(feed, run):
    views = feed(VIEWS_SCHEMA)
    job = track_active_users(views.stream, run)
    views.add(view("a", 0), view("b", 2.5), view("c", 0.5))
    job.catch_up()
    views.add(view("b", 0.75), view("c", 1.5))
    counts = sorted(to_multiset(job.finish().select("tick", "users")).elements())
    assert counts == [(minute * MINUTE_MS, 3) for minute in (1, 2, 3, 4, 4.5)]


def test_active_user_reports_continue_while_stream_is_idle(feed, run):
    views = feed(VIEWS_SCHEMA)
    views.add(view("a", 1), view("b", 2), view("a", 3))
    job = report_active_users(views.stream, run, report_every="100 ms")
    query = job.start()
    deadline = time.monotonic() + 120
    try:
        while (
            len(query.recentProgress) < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    reports = list(to_multiset(job.result()).elements())
    assert len({reported_at for reported_at, _, _ in reports}) == len(reports) >= 2
    assert {report[1:] for report in reports} == {(0, 2)}


def test_processing_time_defaults_to_wall_clock(spark, run):
    job = count_by_processing_time(tick_stream(spark, rows_per_batch=5), run)
    counts = sorted(to_multiset(job.catch_up().result()))
    assert [(parity, count) for parity, _, count in counts] == [(0, 3), (1, 2)]
    assert abs(counts[0][1] / 1000 - time.time()) < 300


def test_job_without_input_returns_empty_table(feed, run):
    counts = count_by_processing_time(feed("id long").stream, run).finish()
    assert (
        counts.columns == ["parity", "window_start", "event_count"] and counts.isEmpty()
    )


def test_rides_and_fares_in_same_micro_batch_share_processing_time_window(feed, run):
    rides = feed("ride_id long, seq long, is_start boolean, driver_id long")
    fares = feed(
        "ride_id long, payment_type string, tip float, tolls float, total_fare float"
    )
    rides.add((1, 10, True, 7), (2, 11, True, 7))
    fares.add((1, "CARD", 1.0, 0.0, 9.5))
    joined = join_rides_to_fares(rides.stream, fares.stream, run).catch_up().result()
    assert to_multiset(joined.select("ride_seq", "total_fare")) == Counter([(10, 9.5)])


def test_fraud_alerts_are_sent_to_custom_sink(feed, run, tmp_path):
    account_histories = {
        1: [(0.50, 0), (600, 10)],
        2: [(0.50, 0), (20, 5), (600, 10)],
        3: [(0.50, 0), (600, 61)],
        4: [(1.00, 0), (600, 1)],
        5: [(0.50, 0), (500, 1)],
        6: [(0.50, 0), (0.20, 50), (600, 100), (700, 101)],
        7: [(0.50, 0), (600, 60)],
    }
    charges = feed("seq long, account_id long, amount double, ts_ms long")
    alert_dir = tmp_path / "alerts"
    alert_dir.mkdir()
    job = detect_fraud(
        charges.stream,
        run,
        on_alert=lambda a: Path(alert_dir, str(a.account_id)).touch(),
    )
    for charge_indices in ([0], [1, 2, 3]):
        charges.add(
            *(
                (10 * index + account, account, amount, minute * MINUTE_MS)
                for account, history in account_histories.items()
                for index, (amount, minute) in enumerate(history)
                if index in charge_indices
            )
        )
        job.catch_up()
    assert sorted(file.name for file in alert_dir.iterdir()) == ["1", "6", "7"]
    assert to_multiset(job.result().select("account_id")) == Counter([(1,), (6,), (7,)])


def test_job_resumes_after_poison_row_exhausts_restarts(spark, run):
    def build_stream():
        return replay(ticks(spark, start_ms=0), ["id"], run, batches=4)

    failing_job = store_guarded(build_stream(), run, poison_id=77)
    with pytest.raises(
        RestartsExhaustedError, match="met the poison id 77"
    ) as exc_info:
        run_with_restarts(failing_job, delay="0 seconds")
    assert exc_info.value.failed_runs == 4
    committed = sorted(row.id for row in failing_job.result().collect())
    assert committed == list(range(len(committed))) and 0 < len(committed) <= 77

    resumed = store_guarded(build_stream(), run).finish()
    assert to_multiset(resumed) == Counter((tick, tick * 1000) for tick in range(100))


def test_long_running_job_restarts_on_failure(feed, run):
    source = feed("id long, ts_ms long")
    source.add((77, 0))
    failing_job = store_guarded(
        source.stream, run, poison_id=77, checkpoint_every="100 ms"
    )
    with pytest.raises(RestartsExhaustedError, match="after 2 failed runs"):
        run_with_restarts(
            failing_job, restarts=1, delay="0 seconds", every=failing_job.every
        )


def test_input_after_final_batch_is_rejected_before_processing(feed, run):
    source = feed("id int")
    job = stateful_job(
        source.stream, run, lambda batch, state: batch.select(col("id") + 1)
    )
    source.add((1,), (21,), (22,))
    assert sorted(row[0] for row in job.iterate()) == [2, 22, 23]
    source.add((5,))
    with pytest.raises(RuntimeError, match="after the run's last"):
        job.catch_up()
    assert job.result().count() == 3


def test_one_pass_run_rejects_multi_batch_source(spark, feed):
    source = feed("id int")
    source.add((1,))
    source.add((2,))
    stream = stream_parquet(
        spark, str(source.folder), source.schema, maxFilesPerTrigger="1"
    )
    job = stateful_job(stream, Run.one_pass(spark), lambda batch, state: batch)
    with pytest.raises(StreamingQueryException, match="after the run's last"):
        job.finish()
