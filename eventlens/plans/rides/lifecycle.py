"""Ride and driver lifecycle tracking: event ordering, inactivity, shifts, timeouts and status."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, to_millis, add_duration
from eventlens.operators.inactivity import inactivity_counts
from eventlens.operators.keyed_process import (
    KeyContext,
    KeyedProcessFunction,
    process_keyed,
)
from eventlens.operators.ranking import with_row_number
from eventlens.operators.sessions import SESSION_START, session_aggregate
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import Job, append_job, stateful_job, upsert_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY, Watermark


def event_time() -> Column:
    """Return the event time: ``start_time`` for START events and ``end_time`` for END events."""
    return when(col("is_start"), col("start_time")).otherwise(col("end_time"))


def order_ride_events(taxi_rides: DataFrame) -> DataFrame:
    """Assign global row numbers by event time (nulls last), START before END, then arrival."""
    events = taxi_rides.select(
        "seq", "ride_id", "is_start", event_time().alias("event_time")
    )
    with_sort_keys = events.withColumns(
        {"is_untimed": col("event_time").isNull(), "is_end": ~col("is_start")}
    )
    sort_keys = ["is_untimed", "event_time", "is_end", "seq"]
    numbered = with_row_number(with_sort_keys, [], sort_keys, "event_no")
    return numbered.select("seq", "event_no", "ride_id", "is_start", "event_time")


def report_quiet_drivers(
    taxi_rides: DataFrame, run: Run, *, timeout: Duration = "60 seconds"
) -> Job:
    """Emit a driver's cumulative event count on each inactivity timeout.

    Inactivity is measured in event time, advanced by other rides, rather than processing time, so
    replays are deterministic. The count never resets.
    """
    events = taxi_rides.select("seq", "driver_id", event_time().alias("time"))

    def process_batch(batch: DataFrame, state: State) -> DataFrame:
        inactive_drivers = inactivity_counts(
            batch, ["driver_id"], ["seq"], "time", timeout, state
        )
        return inactive_drivers.withColumnRenamed("row_count", "event_count")

    return stateful_job(
        events.filter(all_not_null("driver_id", "time")), run, process_batch
    )


def find_shifts(taxi_rides: DataFrame, *, gap: Duration = "4 hours") -> DataFrame:
    """Sessionize each driver's events into shifts, using ``gap`` as the inactivity threshold."""
    events = taxi_rides.select(
        "seq", "driver_id", "ride_id", event_time().alias("time")
    )
    shifts = session_aggregate(
        events.filter(all_not_null("driver_id")),
        ["driver_id"],
        "time",
        gap,
        F.max("time").alias("shift_end"),
        count_distinct("ride_id").alias("rides"),
    )
    return shifts.withColumnRenamed(SESSION_START, "shift_start")


@dataclass
class RideTimeoutFunction(KeyedProcessFunction):
    """Track a ride's earliest start and end times and check for a timeout when its timer fires."""

    limit_micros: int
    schema = "ride_id bigint, started bigint, deadline bigint"
    state_schema = "started bigint, ended bigint, timer_ms bigint"

    def on_row(self, row: Row, context: KeyContext) -> Iterable[tuple]:
        started_at, ended_at, prev_timer_ms = context.state or (None, None, None)
        started_at = _earliest_time(started_at, row.started)
        ended_at = _earliest_time(ended_at, row.ended)
        # An END without a START also gets a timer, solely so that its state is eventually evicted.
        timer_ms = (
            (row.latest if started_at is None else started_at) + self.limit_micros
        ) // 1000 + 1
        context.state = started_at, ended_at, timer_ms
        if timer_ms != prev_timer_ms:
            context.set_timer(timer_ms)
            if prev_timer_ms is not None:
                context.delete_timer(prev_timer_ms)
        return ()

    def on_timer(self, timestamp_ms: int, context: KeyContext) -> Iterable[tuple]:
        (started_at, ended_at, _), context.state = context.state, None
        if started_at is not None and (
            ended_at is None or ended_at > started_at + self.limit_micros
        ):
            yield *context.key, started_at, started_at + self.limit_micros


def alert_unfinished_rides(
    taxi_rides: DataFrame,
    run: Run,
    *,
    limit: Duration = "2 hours",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Alert on rides that do not end within ``limit``, allowing for out-of-order events.

    A ride is evaluated once event time is ``max_delay`` past its deadline, so a delayed END can
    still prevent the alert. Rides without a START never trigger an alert.
    Events that arrive after evaluation go to the ``late`` side output, so a redelivered START
    cannot trigger a false or duplicate alert.
    """
    timeout_fn = RideTimeoutFunction(to_millis(limit) * 1000)
    is_start = col("is_start")
    event_micros = unix_micros(event_time())
    latest_time = greatest(event_time(), "start_time")

    def pre_aggregate(events: DataFrame) -> DataFrame:
        """Aggregate to one row per ride so duplicate events never reach the Python worker."""
        rides = events.groupBy("ride_id").agg(
            F.min(when(is_start, event_micros)).alias("started"),
            F.min(when(~is_start, event_micros)).alias("ended"),
            F.max(unix_micros(latest_time)).alias("latest"),
        )
        # A single-pass run has no further events, so rides that ended on time need no timer.
        ended_on_time = (
            col("ended") <= col("started") + timeout_fn.limit_micros
        ).eqNullSafe(True)
        return rides.filter(~ended_on_time) if run.is_one_pass else rides

    def build_job(rides: DataFrame, watermark: Watermark) -> Job:
        watermarked = watermark.apply(
            rides, add_duration(timestamp_micros("latest"), limit), lead=limit
        )
        alerts = process_keyed(watermarked, ["ride_id"], timeout_fn).select(
            "ride_id",
            timestamp_micros("started").alias("start_time"),
            timestamp_micros("deadline").alias("deadline"),
        )
        return append_job(alerts, run)

    events = taxi_rides.select("ride_id", "is_start", "start_time", "end_time")
    deadline = add_duration(coalesce("start_time", "end_time"), limit)
    valid_events = events.filter(all_not_null(event_time()))
    return late_filtered_job(
        valid_events,
        run,
        latest_time,
        max_delay,
        build_job,
        due=deadline,
        condense=pre_aggregate,
    )


def maintain_ride_states(taxi_rides: DataFrame, taxi_fares: DataFrame, run: Run) -> Job:
    """Upsert each ride's current state from START, END and fare events arriving in any order.

    The latest fare is used so that corrections take effect. A START that arrives after its END
    does not reopen the ride.
    """
    events = taxi_rides.select(
        "ride_id", "seq", "is_start", "start_time", "end_time", "driver_id"
    )
    fares = taxi_fares.select(
        "ride_id", struct("arrived_at", "total_fare").alias("fare")
    )
    end_seq = when(~col("is_start"), col("seq"))
    status = (
        when(all_not_null(F.max(end_seq)), "ended")
        .when(all_not_null(F.max("seq")), "started")
        .otherwise("fare_only")
    )
    ride_states = (
        events.unionByName(fares, allowMissingColumns=True)
        .groupBy("ride_id")
        .agg(
            status.alias("status"),
            max_by("start_time", "seq").alias("start_time"),
            max_by("end_time", end_seq).alias("end_time"),
            max_by("driver_id", "seq").alias("driver_id"),
            F.max("fare")["total_fare"].alias("total_fare"),
        )
    )
    return upsert_job(ride_states, run, ["ride_id"])


def _earliest_time(*timestamps: int | None) -> int | None:
    return min((ts for ts in timestamps if ts is not None), default=None)
