"""Ride-to-fare joins, reconciliation and fare aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit, when

from eventlens.functions import all_not_null
from eventlens.functions.numbers import float_cents, is_finite
from eventlens.functions.time import Duration, floor_time, processing_time
from eventlens.operators.joins import window_join
from eventlens.operators.lookup import AsyncLookupService, lookup_join
from eventlens.operators.ranking import exact_median, top_n
from eventlens.operators.windows import WINDOW_START, WindowFunction, apply_to_windows
from eventlens.streaming.event_time import join_job
from eventlens.streaming.job import Job, append_job
from eventlens.streaming.run import Run
from eventlens.streaming.watermarks import MAX_CLOCK_SKEW, Watermark

JOIN_WINDOW = "10 seconds"
AMOUNT_COLUMNS = ["tip", "tolls", "total_fare"]


def join_rides_to_fares(
    taxi_rides: DataFrame,
    taxi_fares: DataFrame,
    run: Run,
    *,
    size: Duration = JOIN_WINDOW,
    clock: str | None = None,
    max_delay: Duration = MAX_CLOCK_SKEW,
    salts: int = 1,
) -> Job:
    """Join ride events to fares on ``ride_id`` within tumbling arrival-time windows.

    ``clock`` names an arrival timestamp column in both streams; processing time is used by default.
    Rows whose recorded arrival lags by more than ``max_delay`` go to the ``late`` side output.
    """
    arrival_time = processing_time(clock)
    rides = taxi_rides.select(
        "ride_id",
        col("seq").alias("ride_seq"),
        "is_start",
        "driver_id",
        arrival_time.alias("ride_at"),
    )
    fares = taxi_fares.select(
        "ride_id", "payment_type", *AMOUNT_COLUMNS, arrival_time.alias("fare_at")
    )
    time_columns = ("ride_at", "fare_at")

    def join_streams(
        left: DataFrame, right: DataFrame, watermark: Watermark | None
    ) -> DataFrame:
        joined = window_join(
            left, right, ["ride_id"], *time_columns, size, None, watermark, salts
        )
        return joined.drop(*time_columns)

    return join_job(
        list(zip((rides, fares), time_columns)), run, join_streams, max_delay
    )


def reconcile_rides_with_fares(
    taxi_rides: DataFrame, taxi_fares: DataFrame, *, size: Duration = JOIN_WINDOW
) -> DataFrame:
    """Count rides per hour by window join outcome: joined, missed, no fare or no ride event.

    A ride is ``missed`` when it has both an event and a fare, but never in the same window. Each
    ride is assigned to the hour of its earliest arrival.
    """

    def tag_arrivals(df: DataFrame, is_ride: bool) -> DataFrame:
        return df.select("ride_id", "arrived_at", lit(is_ride).alias("is_ride"))

    outcome = (
        when(~bool_or("has_fare"), "no_fare")
        .when(~bool_or("has_ride"), "no_ride")
        .when(bool_or(col("has_ride") & col("has_fare")), "joined")
        .otherwise("missed")
    )
    return (
        tag_arrivals(taxi_rides, True)
        .unionByName(tag_arrivals(taxi_fares, False))
        .groupBy("ride_id", floor_time("arrived_at", size))
        .agg(
            bool_or("is_ride").alias("has_ride"),
            bool_or(~col("is_ride")).alias("has_fare"),
            F.min("arrived_at").alias("first_at"),
        )
        .groupBy("ride_id")
        .agg(
            floor_time(F.min("first_at"), "1 hour").alias("hour_start"),
            outcome.alias("outcome"),
        )
        .groupBy("hour_start", "outcome")
        .agg(count("*").alias("rides"))
    )


def name_drivers(
    taxi_rides: DataFrame, driver_directory: DataFrame | AsyncLookupService, run: Run
) -> Job:
    """Enrich ride events with driver names from a lookup table or an external service.

    This is a left join: all events are kept, and the name is null for unmatched drivers.
    """
    events = taxi_rides.select("seq", "ride_id", "driver_id")
    return append_job(
        lookup_join(events, "driver_id", "driver_name", driver_directory), run
    )


def rank_drivers_by_tips(
    taxi_fares: DataFrame,
    driver_directory: DataFrame | AsyncLookupService,
    *,
    ranks: int = 2,
) -> DataFrame:
    """Return the top drivers by total tips per hour, using only the latest fare for each ride.

    Tips are summed as integer cents so the ranking does not depend on row order.
    Ties are broken by lower driver ID.
    """
    valid_fares = taxi_fares.filter(
        all_not_null("driver_id", "start_time") & is_finite("tip")
    )
    latest_first = [desc("arrived_at"), desc("tip"), "driver_id", "start_time"]
    hourly_tips = (
        top_n(valid_fares, ["ride_id"], latest_first, 1, "version")
        .groupBy(floor_time("start_time", "1 hour").alias("hour_start"), "driver_id")
        .agg(F.sum(float_cents("tip")).alias("tip_cents"), count("*").alias("rides"))
    )
    top_drivers = top_n(
        hourly_tips,
        ["hour_start"],
        [desc("tip_cents"), "driver_id"],
        ranks,
        "driver_rank",
    )
    return lookup_join(
        top_drivers, "driver_id", "driver_name", driver_directory
    ).select(
        "hour_start", "driver_rank", "driver_id", "driver_name", "tip_cents", "rides"
    )


def find_median_fares(taxi_fares: DataFrame, *, size: Duration = "1 hour") -> DataFrame:
    """Compute the fare count and exact median per payment type and tumbling window.

    Fares without a start time or finite total are excluded. Each correction and refund is counted.
    """
    fares = _filter_valid_fares(taxi_fares).withColumn(
        WINDOW_START, floor_time("start_time", size)
    )
    medians = exact_median(fares, ["payment_type", WINDOW_START], "total_fare")
    return medians.withColumnsRenamed({"count": "fares", "median": "median_fare"})


def apply_to_fare_windows(
    taxi_fares: DataFrame,
    function: WindowFunction,
    schema: str,
    *,
    size: Duration = "1 hour",
) -> DataFrame:
    """Apply a user-defined function to the windows that :func:`find_median_fares` aggregates."""
    fares = _filter_valid_fares(taxi_fares)
    return apply_to_windows(
        fares, ["payment_type"], "start_time", size, function, schema
    )


def _filter_valid_fares(taxi_fares: DataFrame) -> DataFrame:
    return taxi_fares.filter(all_not_null("start_time") & is_finite("total_fare"))
