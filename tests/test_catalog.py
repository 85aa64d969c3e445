import pytest

from stratoflow.operators import catalog as C
from stratoflow.plans import catalog as cat
from tests.compare import assert_same, duck

CASES = [
    (cat.forecast_manifest, cat.FORECAST_MANIFEST_SQL),
    (cat.cycle_availability, cat.CYCLE_AVAILABILITY_SQL),
    (cat.archive_manifest, cat.ARCHIVE_MANIFEST_SQL),
    (cat.latest_band_file, cat.LATEST_BAND_FILE_SQL),
    (cat.latest_scan_time, cat.LATEST_SCAN_TIME_SQL),
    (cat.latest_radar_volumes, cat.LATEST_RADAR_VOLUMES_SQL),
    (cat.filename_fields, cat.FILENAME_FIELDS_SQL),
    (cat.retention_plan, cat.RETENTION_PLAN_SQL),
    (cat.station_catalog, cat.STATION_CATALOG_SQL),
    (cat.backfill_plan, cat.BACKFILL_PLAN_SQL),
    (cat.scan_fetch_plan, cat.SCAN_FETCH_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_retention_keeps_newest_and_rejects_zero(spark):
    rows = [("wx-store", f"gfs/2024/01/0{d}/00z.zarr/x", 1, None) for d in range(1, 6)]
    df = spark.createDataFrame(rows, "bucket string, path string, size_bytes long, modified timestamp")
    expired = sorted(r.cycle_key for r in C.retention_plan(df, 3).collect())
    assert expired == ["gfs/2024/01/01/00z.zarr", "gfs/2024/01/02/00z.zarr"]
    assert C.retention_plan(df.limit(3), 3).count() == 0
    with pytest.raises(ValueError):
        C.retention_plan(df, 0)


def test_forecast_manifest_sizes(spark):
    cycles = spark.createDataFrame([("gfs", "2024-01-01 12:00:00"), ("hrrr", "2024-01-01 12:00:00")], "model string, cycle_time string")
    cycles = cycles.selectExpr("model", "cast(cycle_time as timestamp) as cycle_time")
    files = {(r.model, r.forecast_hour): r for r in C.cycle_files(cycles).collect()}
    assert len(files) == 385 + 19
    assert files[("gfs", 6)].file_name == "gfs.t12z.pgrb2.0p25.f006"
    assert files[("gfs", 6)].directory == "/gfs.20240101/12/atmos"
    assert files[("hrrr", 6)].file_name == "hrrr.t12z.wrfsfcf06.grib2"
