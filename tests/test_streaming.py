"""Streams run to completion over the tables and must equal their batch twins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratoflow.plans import ingestion as ing
from stratoflow.plans import observations as obs
from stratoflow.plans import station_files as sf
from stratoflow.streaming import jobs as J
from tests.compare import spark_rows


def same(a, b):
    key = lambda r: tuple((0, "") if x is None else (1, repr(x)) for x in r)
    assert sorted(spark_rows(a), key=key) == sorted(spark_rows(b), key=key)


@pytest.fixture(autouse=True)
def fresh_streams(tmp_path):
    J.STREAM_ROOT = str(tmp_path / "streams")
    yield
    J.STREAM_ROOT = None


def test_windowed_rates_equal_batch(spark, sf01):
    runs = ing.run_rows(spark, sf01)
    batch = runs.groupBy("source", F.window("ts", "10 minutes")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("success")).alias("failures")
    ).withColumn("failure_share", F.col("failures") / F.col("runs"))
    same(J.stream_windowed_rates(spark, sf01), batch)


def test_source_health_equals_batch_and_survives_restart(spark, sf01):
    first = J.stream_source_health(spark, sf01)
    same(first, ing.source_status(spark, sf01))
    same(J.stream_source_health(spark, sf01), ing.source_status(spark, sf01))


def test_obs_upsert_equals_batch(spark, sf01):
    batch = obs.station_obs_upsert(spark, sf01).select("station", "ts", "temperature", "pressure", "wind_speed", "precipitation", "received")
    same(J.stream_obs_upsert(spark, sf01), batch)


def test_station_ingest_equals_batch(spark, sf01):
    same(J.stream_station_ingest(spark, sf01), sf.station_csv_ingest(spark, sf01))


def test_staleness_matches_batch_gaps(spark, sf01):
    runs = ing.run_rows(spark, sf01).where("success")
    exp = spark.createDataFrame([("gfs", 360), ("hrrr", 60), ("goes", 15), ("nexrad", 5), ("asos", 60)], "source string, m int")
    w = Window.partitionBy("source").orderBy("ts", "seq")
    r = runs.join(exp, "source").withColumn("nxt", F.lead("ts").over(w))
    gap = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("m") * 2)
    batch = r.where(F.col("nxt").isNotNull() & (F.col("nxt") > gap)).select("source", F.col("ts").alias("last_success"), gap.alias("alert_ts"))
    got = J.stream_staleness(spark, sf01)
    inner = got.join(batch, ["source", "last_success"], "inner").count()
    assert inner == batch.count()
    assert got.count() - inner <= 5
