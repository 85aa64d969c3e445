"""Forecasts at points: scores against SQL, answers to requests against a plain search over all cells."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratoflow.plans import forecasts
from tests.compare import assert_same, duck
from tests.test_nearest import distance_km


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_scores_match_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(forecasts.forecast_verification(spark, folder), duck(folder), forecasts.FORECAST_VERIFICATION_SQL, digits=6)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_answers_equal_a_search_over_all_cells(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    cells = con.execute("SELECT DISTINCT model, cycle_time, forecast_hour, row, col, lat, lon, value FROM served_cells WHERE variable = 'TMP'").fetchall()
    grids, values = {}, {}
    for model, cycle, hour, row, col, lat, lon, value in cells:
        grids.setdefault(model, {})[row, col] = (lat, lon)
        if value is not None and not math.isnan(value):
            values[model, cycle + dt.timedelta(hours=hour), row, col, cycle] = value
    asked = con.execute("SELECT request_id, ts, try_cast(lat AS DOUBLE), try_cast(lon AS DOUBLE) FROM served_requests WHERE kind = 'forecast'").fetchall()
    valid = {i: (ts, lat, lon) for i, ts, lat, lon in asked if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180}
    found = forecasts.point_forecast(spark, folder).collect()
    assert sorted((r.request_id, r.hour) for r in found) == [(i, h) for i in sorted(valid) for h in range(24)]
    for r in found[::17]:
        ts, lat, lon = valid[r.request_id]
        best = None
        for model, grid in grids.items():
            place = min(grid, key=lambda p: (round(distance_km((lat, lon), grid[p]), 6), p))
            hour = ts.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=r.hour)
            cycles = [(c, v) for (m, valid_at, *at, c), v in values.items() if m == model and valid_at == hour and tuple(at) == place and c <= ts]
            if cycles:
                answer = (distance_km((lat, lon), grid[place]), model, max(cycles)[1])
                best = min(best or answer, answer)
        if best is None:
            assert r.temperature_f is None and r.model is None
        else:
            assert (r.model, r.temperature_f) == (best[1], pytest.approx((best[2] - 273.15) * 1.8 + 32))
            assert r.distance_km == pytest.approx(best[0], abs=1e-3)


def test_wind_and_missing_values(spark):
    at = dt.datetime(2024, 5, 1, 6)
    schema = "model string, cycle_time timestamp, forecast_hour int, variable string, level string, row int, col int, lat double, lon double, value double"
    cells = [("m", at, h, v, level, 0, 0, 40.0, 250.0, x) for h in (0, 1) for v, level, x in (("UGRD", "10 m above ground", 3.0), ("VGRD", "10 m above ground", 0.0), ("TMP", "2 m above ground", float("nan")))]
    asked = [(1, at + dt.timedelta(minutes=9), "forecast", "here", " 41 ", "-109", None), (2, at, "forecast", "bad", "x", "1", None), (3, at, "radar", "box", "1", "1", "1,2,3,4")]
    asked = spark.createDataFrame(asked, "request_id long, ts timestamp, kind string, location string, lat string, lon string, bbox string")
    found = sorted(forecasts.answer_points(asked, spark.createDataFrame(cells, schema), hours=3).collect(), key=lambda r: r.hour)
    assert [(r.request_id, r.hour, r.temperature_f, r.wind_from_deg) for r in found] == [(1, 0, None, 270.0), (1, 1, None, 270.0), (1, 2, None, None)]
    assert found[0].wind_mph == pytest.approx(3 * 2.23694)


def test_stored_values_are_not_copied_to_every_point(spark):
    """Thirty points near one cell of 40 fields, two for each hour: one row per hour, not one per point and field."""
    fields = spark.range(40).selectExpr(
        "'m' AS model", "timestamp '2024-05-01 00:00:00' + make_interval(0, 0, 0, 0, id % 2) AS cycle_time", "CAST(id div 2 + 1 - id % 2 AS int) AS forecast_hour",
        "'TMP' AS variable", "'2 m above ground' AS level", "0 AS row", "0 AS col", "40d AS lat", "250d AS lon", "CAST(id AS double) AS value",
    )
    points = spark.range(30).selectExpr("id AS point", "40d + id / 100 AS lat", "-110d AS lon")
    chosen, values = forecasts.values_near(fields.unionByName(fields), points)
    assert (chosen.count(), values.count()) == (30, 20)
    assert {len(r["values"]) for r in values.collect()} == {2}


def test_stored_values_are_gathered_by_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(forecasts, "TASK_CELLS", 100, raising=False)
    cells = spark.range(1000).selectExpr(
        "'m' AS model", "timestamp '2024-05-01 00:00:00' AS cycle_time", "CAST(id div 10 AS int) AS forecast_hour", "'TMP' AS variable",
        "'2 m above ground' AS level", "CAST(id % 2 AS int) AS row", "CAST(id % 10 AS int) AS col", "40d AS lat", "250d + id % 10 AS lon", "CAST(id AS double) AS value",
    )
    _, values = forecasts.values_near(cells, spark.range(10).selectExpr("id AS point", "40d AS lat", "250d + id AS lon"))
    in_tasks = [r["count"] for r in values.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 1000 and max(in_tasks) < 300
