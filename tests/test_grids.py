import pytest

from stratoflow.plans import grids as gr
from tests.compare import assert_same, duck

CASES = [
    (gr.grid_subset, gr.GRID_SUBSET_SQL),
    (gr.grid_display_units, gr.GRID_DISPLAY_UNITS_SQL),
    (gr.grid_daily_summary, gr.GRID_DAILY_SUMMARY_SQL),
    (gr.gfs_cycle_ingest, gr.GFS_CYCLE_INGEST_SQL),
    (gr.hrrr_cycle_ingest, gr.HRRR_CYCLE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_several_hrrr_cycles_are_stored_and_read_back(spark, tmp_path):
    cells = spark.range(8).selectExpr(
        "'hrrr' AS model", "timestamp '2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, id % 2) AS cycle_time", "1 AS forecast_hour", "cycle_time AS valid_time",
        "if(id < 4, 'TMP', 'DPT') AS variable", "'surface' AS level", "CAST(id AS int) AS row", "0 AS col", "40d AS lat", "-100d AS lon", "CAST(id AS double) AS value",
    )
    cells.write.parquet(f"{tmp_path}/grid_cells.parquet")
    listed = [("wx-archive-hrrr", f"hrrr.20240301/conus/hrrr.t{hour}z.wrfsfcf00.grib2") for hour in ("00", "01")]
    spark.createDataFrame(listed, "bucket string, path string").write.parquet(f"{tmp_path}/object_listing.parquet")
    stored = gr.hrrr_cycle_ingest(spark, str(tmp_path)).select("cycle_time", "variable", "row")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, cells.select("cycle_time", "variable", "row").collect()))
