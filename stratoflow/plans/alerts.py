"""The shipped alert rules over a week of metric samples."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators.alert_rules import STEP_S, rule_conditions, rule_states
from stratoflow.plans.metrics import WEEK_END, WEEK_START, samples


def shown(states: DataFrame) -> DataFrame:
    """States as they are reported: rule, severity, series, ts and state."""
    return states.select("rule", "severity", "series", F.timestamp_seconds(F.col("step") * STEP_S).alias("ts"), "state")


def alert_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive, pending or firing, for each rule, series and half minute of the week.

    Every rule is tested on each series by itself, so one stuck worker shows among many busy ones.
    """
    start, end = (int(datetime.fromisoformat(t).replace(tzinfo=timezone.utc).timestamp()) for t in (WEEK_START, WEEK_END))
    return shown(rule_states(rule_conditions(samples(spark, tables_dir), start, end)))
