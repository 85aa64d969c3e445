"""The alert rules kept running over arriving metric samples.

Each micro-batch works out the evaluation times that have become due, with the same functions as the batch job. From one
batch to the next it keeps the samples that ranges may still reach back to, and the runs under way: one row for each
rule and series whose condition holds, with the time at which that began.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators.alert_rules import LONGEST_RANGE_S, STEP_S, rule_conditions, rule_states
from stratoflow.plans.alerts import shown
from stratoflow.streaming import jobs
from stratoflow.tables import stored_table

#: How long an evaluation waits for late samples, in seconds of sample time.
WAIT_S = 120


def alert_writer(folder: str, wait_s: int = WAIT_S) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``states``, ``running`` and ``samples`` of each batch under ``folder``.

    What a batch wrote counts once its row in ``progress`` is there, which comes last. A batch that is run again starts
    from the one before and replaces its own output. A sample that comes later than ``wait_s`` after newer ones counts
    only for the ranges still to be worked out.
    """

    def write(arrived: DataFrame, batch: int) -> None:
        spark = arrived.sparkSession
        progress = stored_table(spark, f"{folder}/progress")
        last = progress and progress.where(F.col("batch") < batch).orderBy(F.desc("batch")).first()
        recent, running = arrived.select("metric", "labels", "ts", "value"), None
        if last:
            recent = recent.unionByName(spark.read.parquet(f"{folder}/samples/batch={last.batch}"))
            running = spark.read.parquet(f"{folder}/running/batch={last.batch}")
        times = recent.agg(F.min(F.unix_seconds("ts")).alias("first"), F.max(F.unix_seconds("ts")).alias("last")).first()
        if times.last is None:
            return
        start = last.done + 1 if last else times.first // STEP_S
        done = max((times.last - wait_s) // STEP_S, start - 1)
        states = rule_states(rule_conditions(recent, start * STEP_S, done * STEP_S), running)
        states.write.mode("overwrite").parquet(f"{folder}/states/batch={batch}")
        under_way = spark.read.parquet(f"{folder}/states/batch={batch}").where((F.col("step") == done) & (F.col("state") != "inactive"))
        under_way = running if running is not None and done < start else under_way
        under_way.write.mode("overwrite").parquet(f"{folder}/running/batch={batch}")
        recent.where(F.unix_seconds("ts") > done * STEP_S - LONGEST_RANGE_S).write.mode("overwrite").parquet(f"{folder}/samples/batch={batch}")
        spark.range(1).select(F.lit(done).cast("long").alias("done")).write.mode("overwrite").parquet(f"{folder}/progress/batch={batch}")

    return write


def stored_states(spark: SparkSession, folder: str) -> DataFrame:
    """The states that all finished batches have written."""
    finished = spark.read.parquet(f"{folder}/progress").select("batch")
    return shown(spark.read.parquet(f"{folder}/states").join(F.broadcast(finished), "batch", "left_semi"))


def stream_alert_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive, pending or firing, for each rule, series and half minute, up to shortly before the newest sample."""
    folder, checkpoint = jobs._paths(spark, "alert_states", tables_dir)
    arriving = jobs.table_stream(spark, tables_dir, "metric_samples")
    jobs.run_available(arriving.writeStream.foreachBatch(alert_writer(folder)), checkpoint)
    return stored_states(spark, folder)
