"""Build a validated trips table and a route report from raw ride events and fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from eventlens.folders import Folder, materialize
from eventlens.functions import all_not_null
from eventlens.functions.geo import NEW_YORK, Grid
from eventlens.functions.numbers import float_cents, is_finite
from eventlens.functions.time import local_date
from eventlens.operators.ranking import exact_median
from eventlens.plans.rides.geography import END, START, in_city
from eventlens.streaming.run import Run

ROUTE_KEYS = ["start_cell", "end_cell"]


def report_routes(
    taxi_rides: DataFrame,
    taxi_fares: DataFrame,
    output: Folder,
    *,
    grid: Grid = NEW_YORK
) -> DataFrame:
    """Build the trips table and report trip count, median duration and revenue per cell pair.

    A new run under the output folder holds ``trips``, partitioned by UTC start date;
    ``quarantine``, all other ride IDs from either input with a rejection reason; and ``output``,
    the report. A ride is valid if its first END event has a positive duration and both endpoints
    within the city. Its fare is the latest finite total by arrival, ties broken by higher total.
    """
    rides = materialize(_classify_rides(taxi_rides, taxi_fares, grid))
    trips = rides.filter(col("reason").isNull()).select(
        "ride_id",
        "start_time",
        "end_time",
        grid.cell_at(*START).alias("start_cell"),
        grid.cell_at(*END).alias("end_cell"),
        ((unix_micros("end_time") - unix_micros("start_time")) / 1e6).alias("seconds"),
        "total_fare",
        local_date("start_time").alias("day"),
    )
    medians = exact_median(trips, ROUTE_KEYS, "seconds").toDF(
        *ROUTE_KEYS, "trips", "median_seconds"
    )
    revenue = trips.groupBy(*ROUTE_KEYS).agg(
        count("total_fare").alias("paid_trips"),
        zeroifnull(F.sum(float_cents("total_fare"))).alias("revenue_cents"),
    )
    report = medians.join(revenue, ROUTE_KEYS).select(
        *ROUTE_KEYS, "trips", "paid_trips", "median_seconds", "revenue_cents"
    )

    run = Run.fresh(output.spark, output.path)
    trips.hint("rebalance", "day").write.partitionBy("day").parquet(
        run.output("trips").path
    )
    rejected_rides = rides.filter(all_not_null("reason")).select("ride_id", "reason")
    rejected_rides.write.parquet(run.output("quarantine").path)
    # Readers skip runs without an output, so writing the report last publishes all three datasets.
    report.write.parquet(run.output().path)
    return run.spark.read.schema(report.schema).parquet(run.output().path)


def _classify_rides(
    taxi_rides: DataFrame, taxi_fares: DataFrame, grid: Grid
) -> DataFrame:
    """Return one row per ride ID with its first END event, fare and rejection reason, if any."""
    trip_columns = ["start_time", "end_time", *START, *END]
    events = taxi_rides.select(
        "ride_id", when(~col("is_start"), col("seq")).alias("end_seq"), *trip_columns
    )
    valid_fare = when(is_finite("total_fare"), struct("arrived_at", "total_fare"))
    latest_fares = taxi_fares.groupBy("ride_id").agg(
        F.max(valid_fare)["total_fare"].alias("total_fare")
    )
    first_end_events = events.groupBy("ride_id").agg(
        count("end_seq").alias("ends"),
        *(min_by(name, "end_seq").alias(name) for name in trip_columns),
    )
    rejection_reason = (
        when(col("ends").isNull(), "fare_without_ride")
        .when(col("ends") == 0, "no_end_event")
        .when(
            ~(col("end_time") > col("start_time")).eqNullSafe(True),
            "no_positive_duration",
        )
        .when(~in_city(grid).eqNullSafe(True), "outside_city")
    )
    return (
        first_end_events.join(latest_fares, "ride_id", "full")
        .withColumn("reason", rejection_reason)
        .drop("ends")
    )
