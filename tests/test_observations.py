import pytest

from stratoflow.plans import observations as obs
from tests.compare import assert_same, duck

CASES = [
    (obs.qc_step_check, obs.QC_STEP_CHECK_SQL),
    (obs.gap_fill, obs.GAP_FILL_SQL),
    (obs.qc_min_check, obs.QC_MIN_CHECK_SQL),
    (obs.qc_pass_rate, obs.QC_PASS_RATE_SQL),
    (obs.station_qc_run, obs.STATION_QC_RUN_SQL),
    (obs.station_qc_summary, obs.STATION_QC_SUMMARY_SQL),
    (obs.obs_pressure_inhg, obs.OBS_PRESSURE_INHG_SQL),
    (obs.obs_subset, obs.OBS_SUBSET_SQL),
    (obs.dataset_summary, obs.DATASET_SUMMARY_SQL),
    (obs.station_obs_upsert, obs.STATION_OBS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_unit_ingest_checks_in_metric_units(spark):
    from stratoflow.operators.qc import station_series

    # A made-up series: 50 F then 70 F is a change of 11.1 C (flagged); 18 kt then 70 kt is 26.8 m/s (not flagged).
    rows = [("KTST", f"2024-01-01 0{i}:00:00", t, w, 0.01) for i, (t, w) in enumerate([(50.0, 18.0), (70.0, 70.0)])]
    df = spark.createDataFrame(rows, "station string, ts string, temperature double, wind_speed double, precipitation double")
    df = df.selectExpr("station", "cast(ts as timestamp) as ts", "temperature", "wind_speed", "precipitation",
                       "cast(null as double) as pressure")
    s = obs.to_metric_units(station_series(df)).select("station", "ts", "obs_day", *obs.QC_VARIABLES)
    from stratoflow.operators.qc import qc_scan, STEP_LIMITS, MINIMUMS
    out = qc_scan(s, STEP_LIMITS, [], MINIMUMS).orderBy("ts").collect()
    assert [r.temperature_step for r in out] == [False, True]
    assert [r.wind_speed_step for r in out] == [False, False]
    assert out[0].precipitation == pytest.approx(0.254)
