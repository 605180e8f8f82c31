from collections import Counter
from math import nan

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventlens.functions.geo import Grid, heading
from eventlens.functions.numbers import (
    decimal_part,
    decimal_residual,
    weighted_average,
    weighted_cents,
)
from tests.compare import to_multiset


def test_weighted_average_truncates_exact_sums_and_handles_retractions(table):
    groups = {
        "exact": [(0.1, 1), (2.3, 1), (0.6, 1)],
        "negative": [(-7.5, 2)],
        "cancelled": [(5.0, 1), (9.0, -1)],
        "retracted": [(10.0, 1), (99.0, 4), (99.0, -4)],
        "skipped": [(4.0, 1), (nan, 5), (None, 5), (8.0, None)],
    }
    df = table(
        "key string, v double, w long",
        *((key, *row) for key in groups for row in groups[key])
    )
    assert to_multiset(df.groupBy("key").agg(weighted_average("v", "w"))) == Counter(
        [
            ("exact", 1),
            ("negative", -7),
            ("cancelled", None),
            ("retracted", 10),
            ("skipped", 4),
        ]
    )


def test_weighted_cents_rounds_decimal_price_half_away_from_zero(table):
    prices_df = table("price double", (1.005,), (-1.005,), (0.125,))
    cents_df = prices_df.select(weighted_cents("price", lit(1)))
    assert to_multiset(cents_df) == Counter([(101,), (-101,), (13,)])


def test_decimal_and_residual_sums_preserve_extreme_magnitudes(table):
    df = table(
        "key int, v double", (1, 0.1), (1, 0.2), (2, 1e-30), (3, 1e300), (3, 1e300)
    )
    sums_df = df.groupBy("key").agg(
        F.sum(decimal_part("v")) + F.sum(decimal_residual("v"))
    )
    assert to_multiset(sums_df) == Counter([(1, 0.3), (2, 1e-30), (3, 2e300)])


def test_uncorrected_heading_swaps_east_and_west(table):
    due_east_df = table(
        "a double, b double, c double, d double", (-74.0, 40.75, -73.9, 40.75)
    )
    headings = (
        heading("a", "b", "c", "d", corrected=corrected) for corrected in (False, True)
    )
    assert tuple(due_east_df.select(*headings).first()) == (359, 179)


def test_grid_can_span_prime_meridian(table):
    grid = Grid(
        west=-1, east=1, south=51, north=52, cell_width=0.5, cell_height=0.5, columns=4
    )
    points_df = table("lon double, lat double", (-0.9, 51.9), (0.6, 51.2), (1.1, 51.2))
    in_bounds_df = points_df.filter(grid.contains("lon", "lat"))
    assert to_multiset(in_bounds_df.select(grid.cell_at("lon", "lat"))) == Counter(
        [(0,), (7,)]
    )
