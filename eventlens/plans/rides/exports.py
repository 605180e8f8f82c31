"""Export rides and fares as comma-delimited text for systems that require that format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from eventlens.folders import Folder
from eventlens.sinks.text import export_records

# Fields for each record type, in output order.
FARE_FIELDS = (
    "ride_id taxi_id driver_id start_time payment_type tip tolls total_fare".split()
)
RIDE_FIELDS = (
    "ride_id kind start_time end_time start_lon start_lat end_lon end_lat passenger_cnt taxi_id"
    " driver_id"
).split()


def export_fares(taxi_fares: DataFrame, output: Folder) -> DataFrame:
    """Export each fare as a line of text and return the lines."""
    return export_records(taxi_fares.select(*FARE_FIELDS), output)


def export_rides(taxi_rides: DataFrame, output: Folder) -> DataFrame:
    """Export each ride event as a line of text tagged START or END and return the lines."""
    event_type = when(col("is_start"), "START").otherwise("END")
    return export_records(
        taxi_rides.withColumn("kind", event_type).select(*RIDE_FIELDS), output
    )
