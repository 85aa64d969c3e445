"""One answer per request, equal to what the point and box jobs say."""

import datetime as dt

import pytest

from stratoflow.plans import forecasts, radar, requests
from stratoflow.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_request_has_one_answer(spark, tables, request):
    folder = request.getfixturevalue(tables)
    asked = read_table(spark, folder, "served_requests")
    found = {r.request_id: r for r in requests.forecast_request_service(spark, folder).collect()}
    assert sorted(found) == sorted(r.request_id for r in asked.collect())
    points = forecasts.point_forecast(spark, folder).collect()
    assert {(r.request_id, r.hour, r.temperature_f) for r in points} == {
        (i, h.hour, h.temperature_f) for i, r in found.items() for h in r.forecast or []
    }
    boxes = radar.answer_boxes(asked, radar.gates(spark, folder), read_table(spark, folder, "stations")).collect()
    assert {tuple(r) for r in boxes} == {(i, *r.radar) for i, r in found.items() if r.radar}
    assert all((r.status == "rejected") == (r.reason is not None) == (r.forecast is None and r.radar is None) for r in found.values())


def test_kinds_and_faults(spark, sf001):
    """Requests made up for the test: two boxes, one far from every radar site, and a kind that nobody serves."""
    ts = dt.datetime(2024, 12, 31)
    rows = [(1, ts, "radar", "a", None, None, "-180,-90,180,90"), (2, ts, "radar", "b", None, None, "0,-90,1,-89"), (3, ts, "radar", "c", None, None, "1,2,3"), (4, ts, "tides", "d", "1", "1", None)]
    asked = spark.createDataFrame(rows, "request_id long, ts timestamp, kind string, location string, lat string, lon string, bbox string")
    found = requests.serve_requests(asked, *(read_table(spark, sf001, name) for name in ("served_cells", "radar_gates", "stations")))
    assert [(r.status, r.reason) for r in found.orderBy("request_id").collect()] == [
        ("ok", None), ("no_data", None), ("rejected", "bad_box"), ("rejected", "unknown_kind")
    ]
