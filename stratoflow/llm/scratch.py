"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratoflow.session import checkpoint_root, scratch_path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that no other run uses."""
    return scratch_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read from a table written just now, so that nothing before it can run again or be lost."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same for tables of a few small rows, which Spark removes when they are no longer used."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``checkpointed`` rows and their number, which is counted on the way."""
    seen = Observation()
    rows = checkpointed(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return rows, seen.get["rows"]
