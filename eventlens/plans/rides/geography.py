"""Geospatial analysis of pickups, drop-offs and ride paths on a city grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from eventlens.functions import all_not_null
from eventlens.functions.geo import NEW_YORK, Grid, distance_km, heading
from eventlens.functions.time import (
    Duration,
    last_instant,
    subtract_duration,
    add_duration,
)
from eventlens.operators.cells import crossing_counts, with_zones
from eventlens.operators.distinct import first_by
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import WINDOW_START, assign_windows
from eventlens.sinks.batch_log import BatchLog
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.watermarks import EVENT_CLOCK, DEFAULT_MAX_DELAY, Watermark

START = ("start_lon", "start_lat")
END = ("end_lon", "end_lat")
SECTOR_DEGREES = 45


def in_city(grid: Grid = NEW_YORK) -> Column:
    """Return a predicate for rides that start and end within the grid's bounding box."""
    return grid.contains(*START) & grid.contains(*END)


def city_trips(taxi_rides: DataFrame, grid: Grid) -> DataFrame:
    """Return the start and end coordinates of each in-city ride, from its first START event."""
    start_events = taxi_rides.filter("is_start").select("ride_id", "seq", *START, *END)
    return first_by(start_events, ["ride_id"], "seq").filter(in_city(grid))


def cleanse_rides(taxi_rides: DataFrame, *, grid: Grid = NEW_YORK) -> DataFrame:
    """Filter to ride events that start and end within the city (batch or streaming)."""
    return taxi_rides.filter(in_city(grid)).select(
        "seq", "ride_id", "is_start", *START, *END
    )


def locate_rides(taxi_rides: DataFrame, *, grid: Grid = NEW_YORK) -> DataFrame:
    """Map cleansed ride events to their start and end grid cells (batch or streaming)."""
    return cleanse_rides(taxi_rides, grid=grid).select(
        "seq",
        "ride_id",
        "is_start",
        grid.cell_at(*START).alias("start_cell"),
        grid.cell_at(*END).alias("end_cell"),
    )


def count_cell_traffic(taxi_rides: DataFrame, *, grid: Grid = NEW_YORK) -> DataFrame:
    """Count the rides whose straight-line path crosses each cell.

    Events do not record the actual route, so it is approximated by a line from the center of the
    start cell to the center of the end cell.
    """
    trips = city_trips(taxi_rides, grid).select(
        grid.x("start_lon").alias("x0"),
        grid.y("start_lat").alias("y0"),
        grid.x("end_lon").alias("x1"),
        grid.y("end_lat").alias("y1"),
    )
    cell_id = grid.cell("x", "y").alias("cell")
    return crossing_counts(trips).select(cell_id, col("trips").alias("rides"))


def map_stops(taxi_rides: DataFrame, *, grid: Grid = NEW_YORK) -> DataFrame:
    """Count pickups and drop-offs per cell, with cell center coordinates for a heatmap."""

    def build_stop(lon: str, lat: str, is_pickup: bool) -> Column:
        cell_coords = grid.x(lon).alias("x"), grid.y(lat).alias("y")
        return struct(*cell_coords, lit(is_pickup).alias("is_pickup"))

    return (
        city_trips(taxi_rides, grid)
        .select(inline(array(build_stop(*START, True), build_stop(*END, False))))
        .groupBy("x", "y")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .select(
            grid.cell("x", "y").alias("cell"),
            grid.center_lon("x").alias("center_lon"),
            grid.center_lat("y").alias("center_lat"),
            "pickups",
            "dropoffs",
        )
    )


def find_rides_near(
    taxi_rides: DataFrame,
    *,
    lon: float = -73.984375,
    lat: float = 40.75,
    radius_km: float = 1.0,
) -> DataFrame:
    """Return ride events within ``radius_km`` of a point, using the uncorrected distance formula.

    START events use the pickup coordinates and END events use the drop-off coordinates.
    """
    event_coords = [
        when(col("is_start"), col(start_col)).otherwise(col(end_col))
        for start_col, end_col in zip(START, END, strict=True)
    ]
    return taxi_rides.select(
        "seq",
        "ride_id",
        "is_start",
        distance_km(*event_coords, lon, lat, corrected=False).alias("distance_km"),
        distance_km(*event_coords, lon, lat, corrected=True).alias("corrected_km"),
    ).filter(col("distance_km") <= radius_km)


def count_headings(taxi_rides: DataFrame, *, grid: Grid = NEW_YORK) -> DataFrame:
    """Count rides per heading sector under both heading formulas, excluding zero-distance rides.

    Sectors are 45 degrees wide. Comparing the two sets of counts shows the error introduced by the
    uncorrected formula.
    """
    has_moved = (col("start_lon") != col("end_lon")) | (
        col("start_lat") != col("end_lat")
    )

    def compute_sector(corrected: bool) -> Column:
        return floor(heading(*START, *END, corrected=corrected) / SECTOR_DEGREES).cast(
            "int"
        )

    return (
        city_trips(taxi_rides, grid)
        .filter(has_moved)
        .select(
            compute_sector(False).alias("original"),
            compute_sector(True).alias("corrected"),
        )
        .unpivot([], ["original", "corrected"], "formula", "sector")
        .groupBy("formula", "sector")
        .agg(count("*").alias("rides"))
    )


def find_pickup_zones(
    taxi_rides: DataFrame, *, grid: Grid = NEW_YORK, busy_factor: int = 2
) -> DataFrame:
    """Group adjacent cells with at least ``busy_factor`` times the mean pickup count into zones.

    Each zone is a connected component (including diagonals), identified by its lowest cell ID.
    """
    cell_counts = (
        city_trips(taxi_rides, grid)
        .groupBy(grid.x("start_lon").alias("x"), grid.y("start_lat").alias("y"))
        .agg(count("*").alias("pickups"))
    )
    threshold = cell_counts.agg(busy_factor * avg("pickups")).scalar()
    zoned_cells = with_zones(cell_counts.filter(col("pickups") >= threshold), grid)
    zone_totals = zoned_cells.groupBy("zone").agg(
        F.sum("pickups").alias("zone_pickups")
    )
    cell_id = grid.cell("x", "y").alias("cell")
    return zoned_cells.join(zone_totals, "zone").select(
        cell_id, "pickups", "zone", "zone_pickups"
    )


def track_popular_cells(
    taxi_rides: DataFrame,
    run: Run,
    *,
    size: Duration = "15 minutes",
    slide: Duration = "5 minutes",
    ranks: int = 2,
    grid: Grid = NEW_YORK,
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Rank pickup cells by distinct ride count as each sliding window closes.

    Only the pickup location must be within the city. Ties are broken by lower cell ID.
    Pickups that belong to any already closed window go to the ``late`` side output.
    """
    start_events = taxi_rides.filter(
        col("is_start") & grid.contains(*START) & all_not_null("start_time")
    )
    pickups = start_events.select(
        "ride_id", "start_time", grid.cell_at(*START).alias("cell")
    )
    sink = BatchLog(run.output())

    def write_top_cells(closed_windows: DataFrame, batch_id: int) -> None:
        cell_counts = closed_windows.groupBy(WINDOW_START, "cell").agg(
            count("*").alias("rides")
        )
        ranked = top_n(
            cell_counts, [WINDOW_START], [desc("rides"), "cell"], ranks, "cell_rank"
        )
        sink.append(ranked.select(WINDOW_START, "cell_rank", "cell", "rides"), batch_id)

    def build_job(on_time_pickups: DataFrame, watermark: Watermark) -> Job:
        windowed = assign_windows(on_time_pickups, "start_time", size, slide, watermark)
        distinct_rides = windowed.groupBy(
            WINDOW_START, EVENT_CLOCK, "cell", "ride_id"
        ).count()
        return Job(
            run,
            distinct_rides.writeStream.foreachBatch(write_top_cells),
            {OUTPUT: sink.read},
        )

    first_window_end = add_duration(
        last_instant(subtract_duration("start_time", size), slide), size
    )
    return late_filtered_job(
        pickups, run, "start_time", max_delay, build_job, due=first_window_end
    )
