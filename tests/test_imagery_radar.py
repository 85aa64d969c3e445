import pytest

from stratoflow.operators import radar as RD
from stratoflow.plans import imagery as im
from stratoflow.plans import radar as rd
from stratoflow.plans import requests as rq
from tests.compare import assert_same, duck

CASES = [
    (im.imagery_primary_variable, im.IMAGERY_PRIMARY_VARIABLE_SQL, 9),
    (im.band_stack, im.BAND_STACK_SQL, 9),
    (rd.radar_scan_summary, rd.RADAR_SCAN_SUMMARY_SQL, 9),
    (rd.radar_gridding, rd.RADAR_GRIDDING_SQL, 7),
    (rd.radar_region_summary, rd.RADAR_REGION_SUMMARY_SQL, 9),
    (rd.radar_mosaic, rd.RADAR_MOSAIC_SQL, 9),
    (rq.location_validate, rq.LOCATION_VALIDATE_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql, digits):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql, digits=digits)


def test_gridding_matches_brute_force(spark):
    import math

    rows = [("KTST", "2024-01-01 00:00:00", 0.5, float(az), rng, 10.0 + az / 10, None if az % 2 else 1.0, 2.0)
            for az in range(0, 360, 7) for rng in (55000.0, 90000.0, 120000.0)]
    gates = spark.createDataFrame(
        rows, "station string, scan_time string, elevation_deg double, azimuth_deg double, range_m double, "
        "reflectivity double, velocity double, spectrum_width double")
    gates = gates.selectExpr("station", "cast(scan_time as timestamp) as scan_time", "elevation_deg", "azimuth_deg", "range_m",
                             "reflectivity", "velocity", "spectrum_width")
    got = {(r.row, r.col): r for r in RD.grid_volumes(gates, extent=150000.0, cells=300, roi=3000.0).collect()}
    R = 4.0 / 3.0 * 6371000.0
    pos = []
    for (_, _, el, az, r, refl, vel, sw) in rows:
        z = math.sqrt(r * r + R * R + 2 * r * R * math.sin(math.radians(el))) - R
        s = R * math.asin(r * math.cos(math.radians(el)) / (R + z))
        pos.append((s * math.sin(math.radians(az)), s * math.cos(math.radians(az)), z, refl, vel))
    sp = 300000.0 / 299
    want = {}
    for i in range(300):
        for j in range(300):
            xc, yc = -150000.0 + j * sp, -150000.0 + i * sp
            sw_, w_, svw, vw = 0.0, 0.0, 0.0, 0.0
            for x, y, z, refl, vel in pos:
                d2 = (x - xc) ** 2 + (y - yc) ** 2 + (z - 1000.0) ** 2
                if d2 < 9e6:
                    w = math.exp(-4 * d2 / 9e6)
                    sw_ += w * refl
                    w_ += w
                    if vel is not None:
                        svw += w * vel
                        vw += w
            if w_ > 0:
                want[(i, j)] = (sw_ / w_, svw / vw if vw > 0 else None)
    assert set(got) == set(want)
    for k, (refl, vel) in want.items():
        assert got[k].reflectivity == pytest.approx(refl, rel=1e-9)
        assert (got[k].radial_velocity is None) == (vel is None)
    assert RD.max_fanout(150000.0, 300, 3000.0) >= 1
