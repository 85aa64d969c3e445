"""Fetching planned files: outcomes, reruns, and lots of even size."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stratoflow.operators import fetching
from stratoflow.operators.fetching import  in_lots
from stratoflow.plans.archives import MANIFEST_FETCH_SQL, manifest_fetch
from tests.compare import assert_same, duck

ARCHIVE = "bucket string, path string, content binary"


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_outcomes_match_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(manifest_fetch(spark, folder), duck(folder), MANIFEST_FETCH_SQL)


def test_lots_hold_about_the_same_bytes(spark, monkeypatch):
    monkeypatch.setattr(fetching, "LOT_BYTES", 100)
    files = spark.createDataFrame([("a", str(i), 1000 if i == 0 else 7) for i in range(200)], "bucket string, path string, size_bytes long")
    lots = in_lots(files).groupBy("lot").agg(F.sum("size_bytes").alias("bytes"), F.count("*").alias("files")).collect()
    assert max(r.bytes for r in lots if r.bytes < 1000) <= 107
    assert [r.files for r in lots if r.bytes >= 1000] == [1]
