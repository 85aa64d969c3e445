"""Reading the library's input tables from a folder of Parquet files.

Each table is one Parquet dataset named ``{name}.parquet`` inside a tables folder. Reads are lazy,
so filters and projections placed on the result reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stratoflow.session import ensure_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that a writer keeps at ``path``, or None before its first run; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
