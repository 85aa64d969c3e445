"""Stores that take several batches: what an earlier one wrote stays, and a faulty store is never replaced."""

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F
from stratoflow.plans import observations, station_files
from stratoflow.streaming import jobs


def test_upserts_merge_and_a_damaged_table_is_left_alone(spark, sf001, tmp_path):
    reports, path = observations.observations(spark, sf001), str(tmp_path / "obs")
    for half in (0, 1, 1):
        observations.upsert_observations(spark, reports.where(F.abs(F.hash("source_file", "received")) % 2 == half), path)
    assert spark.read.parquet(path).count() == observations.station_obs_upsert(spark, sf001).count()
    for file in glob.glob(f"{path}/date=*/*.parquet"):
        with open(file, "wb") as damaged:
            damaged.write(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        observations.upsert_observations(spark, reports, path)


def whole(df):
    return Counter(map(repr, df.select(*sorted(df.columns)).collect()))


def test_jumps_over_midnight_are_flagged_however_the_days_arrive(spark, tmp_path):
    header = "station,valid,tmpf,dwpf,sknt,drct,p01i,mslp,vsby"
    days = {"20240501": "2024-05-01 23:50", "20240503": "2024-05-03 00:10", "20240502": "2024-05-02 12:00"}
    temperature = {"20240501": 50, "20240502": 70, "20240503": 71}
    for day, valid in days.items():
        rows = [(f"asos/KAAA_{day}_{day}.csv", 1, header), (f"asos/KAAA_{day}_{day}.csv", 2, f"AAA,{valid},{temperature[day]},M,1,1,0,1000,9")]
        station_files.ingest_station_files(spark.createDataFrame(rows, "file_path string, line_no int, line string"), str(tmp_path / "store"))
    found = station_files.station_flags(spark, str(tmp_path / "store")).orderBy("ts").collect()
    assert [r.temperature_step for r in found] == [False, True, False]


def test_stream_reads_a_table_folder_and_late_headers(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "STREAM_ROOT", str(tmp_path / "streams"))
    lines, folder = station_files.report_lines(spark, sf001), str(tmp_path / "tables")
    for part in (2, 1, 0):
        lines.where(F.col("line_no") % 3 == part).write.mode("append").parquet(f"{folder}/report_lines.parquet")
        found = jobs.stream_station_ingest(spark, folder)
    wanted = station_files.station_csv_ingest(spark, sf001)
    assert found.count() == wanted.count() and wanted.exceptAll(found.select(*wanted.columns)).isEmpty()
