import pytest
from stratoflow.operators import terrain as T


def test_terrain_centre_cell(spark):
    rows = [("g", r, c, float(z)) for r, line in enumerate([[10, 10, 10], [0, 20, 60], [40, 40, 40]]) for c, z in enumerate(line)]
    dem = spark.createDataFrame(rows, "grid_id string, row int, col int, elevation double")
    out = {(r["row"], r["col"]): r for r in T.terrain_features(dem, 30.0).collect()}
    centre = out[(1, 1)]
    assert centre["slope"] == pytest.approx(48.189685, abs=1e-6)
    assert centre["aspect"] == pytest.approx(116.565051, abs=1e-6)
    assert (centre["d2x"], centre["d2y"], centre["dxy"]) == (20.0, 10.0, 0.0)
    assert all(out[k]["slope"] == 0.0 and out[k]["aspect"] == 0.0 for k in out if k != (1, 1))


def test_terrain_hole_is_not_bridged(spark):
    rows = [("g", r, c, float(r * 10 + c)) for r in range(4) for c in range(4) if (r, c) != (1, 2)]
    dem = spark.createDataFrame(rows, "grid_id string, row int, col int, elevation double")
    out = {(r["row"], r["col"]): r for r in T.terrain_features(dem).collect()}
    assert (1, 2) not in out
    assert out[(1, 1)]["slope"] is None and out[(2, 2)]["slope"] is None
    assert out[(2, 1)]["slope"] is not None and out[(2, 1)]["dxy"] is None
