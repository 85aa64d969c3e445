"""Nearest grid places against a comparison with every place."""

import math
import random

from stratoflow.operators.nearest import EARTH_RADIUS_KM, field_grids, nearest_places


def distance_km(a, b):
    lat, lon = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(lat / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(lon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1)))


def test_nearest_places_equal_a_full_search(spark):
    draw = random.Random(3)
    region = [("region", r, c, 30 + r * 0.3 + c * 0.01, 235 + c * 0.4) for r in range(40) for c in range(40)]
    globe = [("globe", r, c, -90.0 + 10 * r, 10.0 * c) for r in range(19) for c in range(36)]
    points = [(i, math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(150)]
    points += [(200, 90.0, 0.0), (201, -90.0, 55.0), (202, 0.0, 180.0), (203, 0.0, -180.0), (204, 35.0, -123.0), (204, 35.0, -123.0)]
    odd = [(300, None, 1.0), (301, float("nan"), 1.0)]
    rows = spark.createDataFrame(region * 2 + globe + [("region", 99, 99, None, 3.0)], "grid string, row int, col int, lat double, lon double")
    found = nearest_places(spark.createDataFrame(points + odd, "point int, lat double, lon double"), rows).collect()
    assert len(found) == 2 * len({p for p, _, _ in points})
    coordinates = {(g, r, c): (lat, lon) for g, r, c, lat, lon in region + globe}
    places = {p: (lat, lon) for p, lat, lon in points}
    for f in found:
        best = min(distance_km(places[f.point], at) for (g, _, _), at in coordinates.items() if g == f.grid)
        assert math.isclose(f.distance_km, best, abs_tol=1e-4)
        assert math.isclose(distance_km(places[f.point], coordinates[f.grid, f.row, f.col]), best, abs_tol=1e-4)


def test_ties_go_to_the_least_row_and_column(spark):
    places = spark.createDataFrame([("g", r, c, 10.0, 20.0) for r, c in ((2, 1), (1, 5), (1, 3))], "grid string, row int, col int, lat double, lon double")
    (found,) = nearest_places(spark.createDataFrame([(1, 11.0, 380.0)], "point int, lat double, lon double"), places).collect()
    assert (found.row, found.col) == (1, 3)


def test_fields_on_the_same_places_share_a_grid(spark):
    cells = [(f, r, 0, float(r), 1.0) for f in "ab" for r in range(3)] * 2 + [("c", 0, 0, 0.0, 1.0)]
    fields, places = field_grids(spark.createDataFrame(cells, "field string, row int, col int, lat double, lon double"), ["field"])
    grids = {r.field: r.grid for r in fields.collect()}
    assert grids["a"] == grids["b"] != grids["c"]
    assert places.count() == 4
