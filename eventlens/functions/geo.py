"""Bounding boxes, grid cells, distances and headings. Coordinates are compared as doubles."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, degrees, floor, lit, pmod, radians, sqrt

from eventlens.functions import ColumnOrName, to_column

# Kilometres per degree of latitude.
KM_PER_DEGREE = 110.25


@dataclass(frozen=True)
class Grid:
    """A bounding box divided into cells, numbered in row-major order from its north-west corner.

    The defaults cover New York City with cells of a little over 100 metres.
    """

    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    cell_width: float = 0.0014
    cell_height: float = 0.00125
    columns: int = 250

    def contains(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Check whether the point is within bounds (inclusive). Null and NaN never match."""
        return to_column(lon).between(self.west, self.east) & to_column(lat).between(
            self.south, self.north
        )

    def x(self, lon: ColumnOrName) -> Column:
        """Return the column index for a longitude inside the bounding box."""
        return floor((_to_double(lon) - self.west) / self.cell_width).cast("int")

    def y(self, lat: ColumnOrName) -> Column:
        """Return the row index for a latitude inside the bounding box."""
        return floor((self.north - _to_double(lat)) / self.cell_height).cast("int")

    def cell(self, x: ColumnOrName, y: ColumnOrName) -> Column:
        """Return the cell id for column ``x`` and row ``y``."""
        return to_column(x) + to_column(y) * self.columns

    def cell_at(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Return the cell id for a point inside the bounding box."""
        return self.cell(self.x(lon), self.y(lat))

    def center_lon(self, x: ColumnOrName) -> Column:
        return self.west + (to_column(x) + 0.5) * self.cell_width

    def center_lat(self, y: ColumnOrName) -> Column:
        return self.north - (to_column(y) + 0.5) * self.cell_height

    @property
    def side(self) -> int:
        """The number of cells along the longer side, including any that only touch the boundary."""
        width_in_cells = (self.east - self.west) / self.cell_width
        height_in_cells = (self.north - self.south) / self.cell_height
        return math.floor(max(width_in_cells, height_in_cells)) + 1


NEW_YORK = Grid()


def distance_km(
    lon: ColumnOrName,
    lat: ColumnOrName,
    from_lon: float,
    from_lat: float,
    *,
    corrected: bool,
) -> Column:
    """Return the equirectangular distance from a fixed point. See :func:`longitude_scale`."""
    dy = _to_double(lat) - from_lat
    dx = (_to_double(lon) - from_lon) * longitude_scale(lat, corrected=corrected)
    return KM_PER_DEGREE * sqrt(dy * dy + dx * dx)


def heading(
    start_lon: ColumnOrName,
    start_lat: ColumnOrName,
    end_lon: ColumnOrName,
    end_lat: ColumnOrName,
    *,
    corrected: bool,
) -> Column:
    """Return the heading (0 to 359): whole degrees counter-clockwise from east, offset by 179."""
    dy = _to_double(end_lat) - _to_double(start_lat)
    dx = (_to_double(end_lon) - _to_double(start_lon)) * longitude_scale(
        start_lat, corrected=corrected
    )
    angle = degrees(atan2(dy, dx)).cast("int")
    return pmod(angle + 179, lit(360))


def longitude_scale(lat: ColumnOrName, *, corrected: bool) -> Column:
    """Return the length of a degree of longitude at ``lat``, relative to a degree of latitude.

    With ``corrected=False``, degrees are passed to the cosine as if they were radians. This is
    incorrect, and is kept so that results computed that way can still be reproduced and compared.
    """
    return cos(radians(_to_double(lat)) if corrected else _to_double(lat))


def _to_double(value: ColumnOrName) -> Column:
    return to_column(value).cast("double")
