"""Batch entry points that run the taxi jobs to completion on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import scratch_folder
from eventlens.plans.rides import (
    durations,
    earnings,
    exports,
    fares,
    geography,
    lifecycle,
    routes,
)
from eventlens.sources.tables import read_table
from eventlens.streaming.backfill import run_backfill


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride events that start and end within the city."""
    return geography.cleanse_rides(read_table(spark, data_dir, "taxi_rides"))


def ride_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end grid cells of each in-city ride event."""
    return geography.locate_rides(read_table(spark, data_dir, "taxi_rides"))


def cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides whose straight-line path crosses each cell."""
    return geography.count_cell_traffic(read_table(spark, data_dir, "taxi_rides"))


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per cell, with cell center coordinates."""
    return geography.map_stops(read_table(spark, data_dir, "taxi_rides"))


def rides_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride events within 1 km of a reference point in Midtown."""
    return geography.find_rides_near(read_table(spark, data_dir, "taxi_rides"))


def ride_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides in each of eight heading sectors."""
    return geography.count_headings(read_table(spark, data_dir, "taxi_rides"))


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each busy pickup cell with its connected zone."""
    return geography.find_pickup_zones(read_table(spark, data_dir, "taxi_rides"))


def popular_cells_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two pickup cells per 15-minute window, sliding every 5 minutes."""
    return run_backfill(geography.track_popular_cells, spark, data_dir, "taxi_rides")


def ride_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride event with its row number in event-time order."""
    return lifecycle.order_ride_events(read_table(spark, data_dir, "taxi_rides"))


def driver_quiet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative event count at every one-minute inactivity timeout."""
    return run_backfill(lifecycle.report_quiet_drivers, spark, data_dir, "taxi_rides")


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts, sessionized with a four-hour inactivity gap."""
    return lifecycle.find_shifts(read_table(spark, data_dir, "taxi_rides"))


def unfinished_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that did not end within two hours."""
    return run_backfill(lifecycle.alert_unfinished_rides, spark, data_dir, "taxi_rides")


def ride_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status, timestamps and fare of each ride."""
    build_job = lifecycle.maintain_ride_states
    return run_backfill(build_job, spark, data_dir, "taxi_rides", "taxi_fares")


def ride_fare_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ride events to fares that arrived in the same 10-second window."""
    build_job = fares.join_rides_to_fares
    return run_backfill(
        build_job, spark, data_dir, "taxi_rides", "taxi_fares", clock="arrived_at"
    )


def ride_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per hour by outcome of the 10-second window join."""
    rides = read_table(spark, data_dir, "taxi_rides")
    return fares.reconcile_rides_with_fares(
        rides, read_table(spark, data_dir, "taxi_fares")
    )


def async_driver_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ride events with driver names from the driver directory."""
    drivers = read_table(spark, data_dir, "driver_directory")
    return run_backfill(
        fares.name_drivers, spark, data_dir, "taxi_rides", driver_directory=drivers
    )


def top_drivers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two drivers by total tips per hour."""
    drivers = read_table(spark, data_dir, "driver_directory")
    return fares.rank_drivers_by_tips(
        read_table(spark, data_dir, "taxi_fares"), drivers
    )


def hourly_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median fare per payment type and hour."""
    return fares.find_median_fares(read_table(spark, data_dir, "taxi_fares"))


def driver_earnings_retracting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's ride count, tip total, fare total and tip rate after all corrections."""
    return run_backfill(
        earnings.maintain_driver_earnings, spark, data_dir, "taxi_fares"
    )


def taxi_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, median duration and revenue per origin-destination cell pair."""
    tables = (
        read_table(spark, data_dir, name) for name in ("taxi_rides", "taxi_fares")
    )
    return routes.report_routes(*tables, scratch_folder(spark))


def fare_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fares as text and return the lines."""
    return exports.export_fares(
        read_table(spark, data_dir, "taxi_fares"), scratch_folder(spark)
    )


def ride_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ride events as text and return the lines."""
    return exports.export_rides(
        read_table(spark, data_dir, "taxi_rides"), scratch_folder(spark)
    )


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model and return actual and predicted durations for the holdout set."""
    rides = read_table(spark, data_dir, "taxi_rides")
    return durations.train_duration_model(rides, scratch_folder(spark))
