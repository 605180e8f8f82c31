import random
from collections import Counter

from eventlens.functions.geo import Grid
from eventlens.operators.cells import crossing_counts, with_zones
from tests.compare import to_multiset

TRIPS_SCHEMA = "x0 int, y0 int, x1 int, y1 int"
SMALL_GRID = Grid(
    west=0, east=26.5, south=0, north=26.5, cell_width=1, cell_height=1, columns=27
)


def test_crossing_counts_excludes_cells_touched_only_at_corner(table):
    trips_df = table(
        TRIPS_SCHEMA, (0, 0, 2, 2), (2, 2, 0, 0), (5, 5, 5, 5), (10, 1, 13, 0)
    )
    counts_df = crossing_counts(trips_df)
    assert to_multiset(counts_df) == Counter(
        [
            (0, 0, 2),
            (1, 1, 2),
            (2, 2, 2),
            (5, 5, 1),
            (10, 1, 1),
            (11, 1, 1),
            (12, 0, 1),
            (13, 0, 1),
        ]
    )


def test_zones_spanning_multiple_tiles_match_flood_fill(table):
    rng = random.Random(4)
    cells = {(x, y) for x in range(27) for y in range(27) if rng.random() < 0.4}
    expected_zones = {}
    for seed_cell in sorted(cells, key=lambda cell: cell[::-1]):
        frontier = [seed_cell]
        while frontier:
            x, y = cell = frontier.pop()
            if cell in cells and cell not in expected_zones:
                expected_zones[cell] = seed_cell[0] + 27 * seed_cell[1]
                frontier += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

    zones_df = with_zones(table("x int, y int", *cells), SMALL_GRID, fan_out=3)
    assert to_multiset(zones_df.select("x", "y", "zone")) == Counter(
        (*c, zone) for c, zone in expected_zones.items()
    )
