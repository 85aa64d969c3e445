"""Jobs over the files of the remote archives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratoflow.operators.fetching import fetch_files
from stratoflow.session import scratch_path
from stratoflow.sources.gridded_files import read_gridded_files
from stratoflow.tables import read_table


def binary_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid cell in the archives' files, with a row for each file or message that can't be read."""
    return read_gridded_files(read_table(spark, tables_dir, "archive_files"))


def manifest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each planned file? Good ones are in a new store under the checkpoint folder afterwards."""
    store = scratch_path(spark, "fetched", uuid.uuid4().hex)
    return fetch_files(read_table(spark, tables_dir, "fetch_plan"), read_table(spark, tables_dir, "archive_files"), store)


# DuckDB statement of the same result.
MANIFEST_FETCH_SQL = """
WITH held AS (SELECT bucket, path, max(octet_length(content)) AS size_bytes, true AS there FROM archive_files GROUP BY ALL)
SELECT bucket, path,
  CASE WHEN there IS NULL THEN 'absent' WHEN size_bytes IS NULL THEN 'refused' WHEN size_bytes = 0 THEN 'empty' ELSE 'fetched' END AS outcome,
  size_bytes, 1 AS attempts
FROM (SELECT DISTINCT bucket, path FROM fetch_plan) LEFT JOIN held USING (bucket, path)"""
