"""Cumulative distinct active user counts. User names are compared by exact match."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    xxhash64,
)

from eventlens.folders import Folder
from eventlens.functions import all_not_null
from eventlens.functions.time import (
    Duration,
    floor_time,
    timestamp_at_hour,
    last_instant,
    local_date,
    local_hour,
    add_duration,
)
from eventlens.operators.cumulative import PERIOD_START, cumulative_distinct
from eventlens.operators.distinct import deduplicate_with_state
from eventlens.operators.measures import frame_through_current_row
from eventlens.operators.progress import advance_watermark, is_overdue, load_watermark
from eventlens.operators.windows import WINDOW_START, window_aggregate
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.keyed_table import KeyedTable
from eventlens.sinks.partitioned_table import PartitionedTable
from eventlens.sources.generated import tick_stream
from eventlens.streaming.event_time import LATE, LateRowsOutput
from eventlens.streaming.job import (
    Job,
    custom_job,
    with_empty_fallback,
    stateful_job,
    upsert_job,
    with_trigger_stream,
)
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY

DAILY_CURVE_SCHEMA = (
    "local_day date, local_hour int, hour_end timestamp, new_users bigint, users bigint"
)


def track_active_users(
    page_views: DataFrame,
    run: Run,
    *,
    period: Duration = "5 minutes",
    step: Duration = "1 minute",
    grace: Duration = "2 minutes",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Count distinct users per period at each event-time step, with a final count after ``grace``.

    Each tick is appended to the main output once, when max_delay has passed and its count is final.
    The ``live`` output also includes provisional counts for newer ticks. Views that arrive after
    their period has closed go to the side output ``late``.
    """
    tick_log = BatchLog(run.output())
    late_log = BatchLog(run.output(LATE))
    provisional_table = KeyedTable(run.output("provisional"), [])

    def process_batch(views: DataFrame, state: State) -> None:
        counts = cumulative_distinct(
            views,
            "user_name",
            "view_time",
            period=period,
            step=step,
            grace=grace,
            max_delay=max_delay,
            state=state,
        )
        if not run.is_one_pass:
            late_log.append(counts.too_late, state.batch_id)
            provisional_table.replace(counts.provisional, state.batch_id)
        tick_log.append(
            counts.ticks.withColumnRenamed("members", "users"), state.batch_id
        )

    def read_live_counts() -> DataFrame:
        finalized = tick_log.read()
        provisional = with_empty_fallback(
            provisional_table.read, finalized
        )().withColumn("is_settled", lit(False))
        return finalized.withColumn("is_settled", lit(True)).union(provisional)

    views = _select_valid_views(page_views)
    outputs = {
        OUTPUT: tick_log.read,
        LATE: with_empty_fallback(late_log.read, views),
        "live": read_live_counts,
    }
    return custom_job(views, run, process_batch, outputs)


def report_active_users(
    page_views: DataFrame,
    run: Run,
    *,
    period: Duration = "1 day",
    report_every: Duration = "60 seconds",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Report distinct users per open period on a processing-time trigger, even when input is idle.

    A period stays open until event time is ``max_delay`` past its end. Views that arrive after that
    go to the side output ``late``.
    """
    late_output = LateRowsOutput(run, _select_valid_views(page_views))

    def process_batch(views: DataFrame, state: State) -> DataFrame:
        closes_at = add_duration(add_duration(PERIOD_START, period), max_delay)
        is_open = coalesce(closes_at > load_watermark(state / "clock"), lit(True))
        is_late = is_overdue(
            last_instant("view_time", period), max_delay, state / "clock"
        )
        views = late_output.divert(views, is_late, state)
        advance_watermark(views, "view_time", state / "clock")
        users = views.select(
            floor_time("view_time", period).alias(PERIOD_START), "user_name"
        )
        new_users = deduplicate_with_state(
            users, users.columns, state / "users", is_open
        )
        counts = (
            (state / "counts")
            .with_saved(new_users.select(PERIOD_START, lit(1).alias("users")))
            .filter(is_open)
            .groupBy(PERIOD_START)
            .agg(F.sum("users").alias("users"))
        )
        (state / "counts").replace(counts)
        return counts.select(current_timestamp().alias("reported_at"), "*")

    heartbeat = tick_stream(run.spark)
    job = stateful_job(
        with_trigger_stream(_select_valid_views(page_views), heartbeat),
        run,
        process_batch,
    )
    return job.triggered(report_every).with_outputs(**{LATE: late_output.read})


def estimate_daily_users(
    page_views: DataFrame, run: Run, *, precision: int = 15
) -> Job:
    """Estimate cumulative distinct users per UTC day at the end of each hour.

    Each hour stores only a HyperLogLog sketch with ``2 ** precision`` buckets: 32 KB by default,
    for a standard error of 0.6%. A day's hourly sketches are merged on read. Windows never close,
    so late views are always counted.
    """
    # Hash names first: sketches ignore empty strings, but an empty name is a valid user.
    sketch = hll_sketch_agg(xxhash64("user_name"), precision).alias("sketch")
    hourly_sketches = window_aggregate(
        _select_valid_views(page_views), [], "view_time", "1 hour", sketch
    )
    day_window = Window.partitionBy(floor_time(WINDOW_START, "1 day")).orderBy(
        WINDOW_START
    )
    estimated_users = hll_sketch_estimate(
        hll_union_agg("sketch").over(frame_through_current_row(day_window))
    )
    return upsert_job(hourly_sketches, run, [WINDOW_START]).presented(
        lambda df: df.select(
            col(WINDOW_START).alias("hour_start"), estimated_users.alias("users")
        )
    )


def backfill_daily_users(
    page_views: DataFrame,
    output: Folder,
    *,
    zone: str = "Asia/Shanghai",
    days: Sequence[str] = (),
) -> DataFrame:
    """Backfill hourly user counts for the given local days (default: all) and return the table.

    The table in ``output`` is partitioned by day. Partitions for other days are left unchanged.
    """
    views = _select_valid_views(page_views)
    target_days = sorted(date.fromisoformat(day) for day in days)
    if target_days:
        start = timestamp_at_hour(lit(target_days[0]), 0, zone)
        end = timestamp_at_hour(lit(target_days[-1]), 24, zone)
        # The range predicate enables file skipping; the isin filter selects the exact days.
        views = views.filter(col("view_time").between(start, end))
        views = views.filter(local_date("view_time", zone).isin(target_days))
    table = PartitionedTable(output, DAILY_CURVE_SCHEMA, "local_day")
    table.replace_partitions(daily_user_curve(views, zone), map(str, target_days))
    return table.read()


def daily_user_curve(views: DataFrame, zone: str) -> DataFrame:
    """Return new and cumulative users per hour, with 24 rows for each local day that has views."""
    hour = col("local_hour")
    day_window = Window.partitionBy("local_day").orderBy(hour)
    return (
        views.groupBy(local_date("view_time", zone).alias("local_day"), "user_name")
        .agg(F.min(local_hour("view_time", zone)).alias("first_hour"))
        .groupBy("local_day")
        .agg(
            array(*(count_if(col("first_hour") == h) for h in range(24))).alias("hours")
        )
        .select("local_day", posexplode("hours").alias("local_hour", "new_users"))
        .select(
            "local_day",
            hour,
            timestamp_at_hour("local_day", hour + 1, zone).alias("hour_end"),
            "new_users",
            F.sum("new_users")
            .over(frame_through_current_row(day_window))
            .alias("users"),
        )
    )


def _select_valid_views(page_views: DataFrame) -> DataFrame:
    return page_views.select("user_name", "view_time").filter(
        all_not_null("user_name", "view_time")
    )
