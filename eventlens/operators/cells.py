"""Path crossings and connected components (zones) over grid cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from eventlens.folders import materialize
from eventlens.functions.geo import Grid
from eventlens.session import shuffle_partitions

# Each pair of adjacent cells is found once, from the cell that comes first in row-major order.
FORWARD_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def crossing_counts(trips: DataFrame) -> DataFrame:
    """Count the ``trips`` from cell ``x0, y0`` to cell ``x1, y1`` that cross each cell ``x, y``.

    A trip is the segment between the two cells' centres. It crosses a cell if it intersects the
    cell's interior; touching a corner is not enough. Integer arithmetic keeps that test exact.
    """
    dx = F.abs(col("x1") - col("x0"))
    dy = F.abs(col("y1") - col("y0"))

    def y_offset_at(half_steps: Column, edge_adjustment: int) -> Column:
        numerator = dy.cast("long") * half_steps + dx - edge_adjustment
        return call_function("div", numerator, 2 * dx).cast("int")

    def to_coordinate(axis: str, offset: Column) -> Column:
        start, end = col(f"{axis}0"), col(f"{axis}1")
        return when(end >= start, start + offset).otherwise(start - offset)

    step = col("step")
    entry_dy = when(dx == 0, 0).otherwise(
        y_offset_at(greatest(2 * step - 1, lit(0)), 0)
    )
    exit_dy = when(dx == 0, dy).otherwise(y_offset_at(least(2 * step + 1, 2 * dx), 1))
    # Set the partition count explicitly: each distinct trip can explode into hundreds of cells.
    num_partitions = shuffle_partitions(trips.sparkSession)
    return (
        trips.groupBy("x0", "y0", "x1", "y1")
        .count()
        .repartition(num_partitions)
        .withColumn("step", explode(sequence(lit(0), dx)))
        .withColumn(
            "y",
            explode(
                sequence(to_coordinate("y", entry_dy), to_coordinate("y", exit_dy))
            ),
        )
        .groupBy(to_coordinate("x", step).alias("x"), "y")
        .agg(F.sum("count").alias("trips"))
    )


def with_zones(cells: DataFrame, grid: Grid, fan_out: int = 32) -> DataFrame:
    """Add ``zone``: the lowest cell number in each ``x, y`` cell's connected component.

    Zones are first found within tiles of ``fan_out`` by ``fan_out`` cells. Each later pass uses
    tiles ``fan_out`` times as wide and merges zones along the inner borders only, so the number of
    passes depends on the grid size and not on the size or shape of a zone.
    """
    if fan_out < 2:
        raise ValueError(f"expected a fan-out of at least 2, got {fan_out}")
    cells = materialize(cells.withColumn("zone", grid.cell("x", "y")))
    tile_size = 1
    while tile_size < grid.side:
        tile_size *= fan_out
        zone_mapping = (
            _find_adjacent_zones(cells, tile_size)
            .groupBy("tile_x", "tile_y")
            .applyInPandas(_merge_zones, "zone int, merged int")
        )
        relabelled = cells.join(zone_mapping, "zone", "left").withColumn(
            "zone", coalesce("merged", "zone")
        )
        cells = materialize(relabelled.drop("merged"))
    return cells


def _find_adjacent_zones(cells: DataFrame, tile_size: int) -> DataFrame:
    """Return the pairs of different zones that are adjacent within each tile."""
    neighbours = array(
        *(
            struct((col("x") + dx).alias("x"), (col("y") + dy).alias("y"))
            for dx, dy in FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    tiled = cells.withColumns(
        {f"tile_{axis}": floor(col(axis) / tile_size) for axis in "xy"}
    )
    candidates = tiled.select(
        "tile_x", "tile_y", col("zone").alias("other"), inline(neighbours)
    )
    return (
        tiled.join(candidates, ["tile_x", "tile_y", "x", "y"])
        .where(col("zone") != col("other"))
        .select("tile_x", "tile_y", "zone", "other")
    )


def _merge_zones(touches: pd.DataFrame) -> pd.DataFrame:
    """Map each zone in a tile to the lowest zone connected to it, using union-find."""
    parent: dict[int, int] = {}

    def find_root(zone: int) -> int:
        while parent.setdefault(zone, zone) != zone:
            parent[zone] = parent[parent[zone]]
            zone = parent[zone]
        return zone

    for edge in zip(touches["zone"].tolist(), touches["other"].tolist(), strict=True):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pd.DataFrame(
        {"zone": list(parent), "merged": [find_root(zone) for zone in parent]}
    )
