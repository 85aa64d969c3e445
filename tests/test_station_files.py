import pytest
from pyspark.sql import functions as F

from stratoflow.plans import station_files as sf
from stratoflow.sources import station_csv as S
from tests.compare import assert_same, duck

CASES = [
    (sf.station_csv_ingest, sf.STATION_CSV_INGEST_SQL),
    (sf.station_batch_ingest, sf.STATION_BATCH_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


FILE = [
    "station,valid,tmpf,dwpf,sknt,drct,p01i,mslp,vsby",
    "JFK,2024-01-01 00:51,41.0,30.0,8,270,0.00,1016.2,10",
    "JFK,2024-01-01 01:51,M,29.0,,280,T,bad,10",
    "JFK,2024-01-01 02:51,39.0",
    "JFK,not-a-time,38.0,28.0,6,290,0.00,1016.9,10",
    "JFK,2024-01-01 04:51,37.0,27.0,5,300,0.01,1017.0,9,extra",
]


def _lines(spark):
    rows = [("asos/2024/01/01/KJFK_20240101_20240102.csv", i + 1, t) for i, t in enumerate(FILE)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_strict_keeps_rows_one_two_five(spark):
    out = S.read_strict(_lines(spark)).orderBy("ts").collect()
    assert [r.ts.hour for r in out] == [0, 1, 4]
    assert {r.station for r in out} == {"KJFK"}
    second = out[1]
    assert second.temperature is None and second.wind_speed is None and second.precipitation is None
    assert second.pressure is None and second.is_trace is True and second.dewpoint == 29.0
    q = {r.line_no: r.reason for r in S.quarantine(_lines(spark)).collect()}
    assert q == {4: "short_line", 5: "bad_time"}


def test_lenient_keeps_all_five(spark):
    out = S.read_lenient(_lines(spark)).collect()
    assert len(out) == 5
    assert sum(r.ts is None for r in out) == 1


def test_reads_files_from_storage(spark, tmp_path):
    p = tmp_path / "KJFK_20240101_20240102.csv"
    p.write_text("\r\n".join(FILE) + "\r\n")
    lines = S.read_lines(spark, str(p))
    assert lines.where(F.trim(F.regexp_replace("line", "\r$", "")) != "").count() == len(FILE)
    assert S.read_strict(lines).count() == 3
