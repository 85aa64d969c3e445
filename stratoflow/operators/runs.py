"""Ingestion health over outcome events: per-run streaks, per-source status, staleness and counters.

A run is an ``ingest_events`` row of stage ``run``. Runs of a source are ordered by ``(ts, seq)``;
``seq`` is unique per event and copies of an event share it. Ordered per-source work goes through
``series_scan`` bucketed by day, so a source that sends most of the runs still spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.operators.series import series_scan

RUN_BUCKET = "run_day"

# Expected sources and how often each should succeed, in minutes.
EXPECTED_INTERVALS = (("gfs", 360), ("hrrr", 60), ("goes", 15), ("nexrad", 5), ("asos", 60))

# Histogram bounds: seconds for stage durations, bytes for download sizes (labels as exported).
DURATION_BOUNDS = (("1", 1.0), ("5", 5.0), ("10", 10.0), ("30", 30.0), ("60", 60.0), ("120", 120.0), ("300", 300.0), ("600", 600.0))
SIZE_BOUNDS = (("1e6", 1e6), ("1e7", 1e7), ("1e8", 1e8), ("5e8", 5e8), ("1e9", 1e9), ("5e9", 5e9), ("1e10", 1e10))


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with copies (equal ``seq``) collapsed. Copies agree on every column."""
    return events.dropDuplicates(["seq"])


def runs(events: DataFrame) -> DataFrame:
    """Run rows, one per ``seq``, carrying a day bucket.

    Copies share source and ts, hence the same (source, day) partition: the collapse is done in the
    partitioning the per-source scans use, so it costs no shuffle of its own.
    """
    r = events.where(F.col("stage") == "run").withColumn(RUN_BUCKET, F.to_date("ts"))
    w = Window.partitionBy("source", RUN_BUCKET).orderBy("ts", "seq")
    prev = F.lag("seq").over(w)
    return r.withColumn("_first", prev.isNull() | (prev != F.col("seq"))).where("_first").drop("_first")


def with_streaks(run_rows: DataFrame) -> DataFrame:
    """Adds ``streak`` (failed runs since the source's last success, 0 on a success) and
    ``last_success`` (ts of the latest success at or before the run, NULL meaning never)."""
    scanned = series_scan(
        run_rows,
        ["source"],
        ["ts", "seq"],
        RUN_BUCKET,
        position="run_pos",
        last_nonnull={"last_ok": F.when(F.col("success"), F.col("ts"))},
    )
    last = F.col("last_ok")
    streak = F.when(F.col("success"), F.lit(0)).otherwise(F.col("run_pos") - F.coalesce(last["pos"], F.lit(0)))
    return scanned.withColumn("streak", streak.cast("long")).withColumn("last_success", last["v"]).drop("run_pos", "last_ok")


def failure_alerts(run_rows: DataFrame, threshold: int = 3) -> DataFrame:
    """Every failed run whose streak reaches ``threshold`` or more, with its last error and last success."""
    s = with_streaks(run_rows)
    err = F.when(F.col("error").isNull() | (F.col("error") == ""), F.lit("Unknown")).otherwise(F.col("error"))
    return s.where(~F.col("success") & (F.col("streak") >= threshold)).select(
        "source", "seq", "ts", "streak", err.alias("last_error"), "last_success"
    )


def source_status(run_rows: DataFrame) -> DataFrame:
    """Per source: totals, last success and failure, current failure streak and mean success latency
    (0.0 when nothing succeeded)."""
    s = with_streaks(run_rows)
    order = F.struct("ts", "seq")
    return s.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.max(F.when(F.col("success"), F.col("ts"))).alias("last_success"),
        F.max(F.when(~F.col("success"), F.col("ts"))).alias("last_failure"),
        F.max_by("streak", order).alias("consecutive_failures"),
        F.coalesce(F.avg(F.when(F.col("success"), F.col("latency_seconds"))), F.lit(0.0)).alias("avg_latency"),
    )


def ingest_summary(run_rows: DataFrame) -> DataFrame:
    """Totals and success rate (a 0-1 fraction, 0.0 when empty) per source and overall (source NULL).

    The overall row exists even with no runs: it is a global aggregate, which always yields a row.
    """
    cols = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
    ]
    per = run_rows.groupBy("source").agg(*cols)
    overall = per.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum("successes"), F.lit(0)).cast("long").alias("successes"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
    ).select(F.lit(None).cast("string").alias("source"), "total", "successes", "failures")
    both = per.unionByName(overall)
    rate = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("successes") / F.col("total"))
    return both.withColumn("success_rate", rate)


def expected_sources(spark: SparkSession, intervals: Sequence[tuple[str, int]] = EXPECTED_INTERVALS) -> DataFrame:
    """The expected-source configuration as a small table (a handful of rows)."""
    return spark.createDataFrame(list(intervals), "source string, interval_minutes int")


def source_staleness(spark: SparkSession, run_rows: DataFrame, as_of: str, intervals=EXPECTED_INTERVALS) -> DataFrame:
    """Each expected source as never_seen, never_succeeded, stale (last success older than twice its
    interval at ``as_of``) or healthy. Other sources are ignored."""
    per = run_rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.when(F.col("success"), F.col("ts"))).alias("last_success")
    )
    exp = expected_sources(spark, intervals)
    t = F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(t) - F.unix_micros(F.col("last_success"))) / F.lit(60_000_000.0)
    j = exp.join(F.broadcast(per), "source", "left")
    state = (
        F.when(F.col("runs").isNull(), "never_seen")
        .when(F.col("last_success").isNull(), "never_succeeded")
        .when(age > F.col("interval_minutes") * 2, "stale")
        .otherwise("healthy")
    )
    return j.select("source", state.alias("state"), "last_success", age.alias("age_minutes"), "interval_minutes", "runs")


def recent_errors(run_rows: DataFrame, n: int = 10) -> DataFrame:
    """Per source, the last ``n`` non-empty errors of failed runs, oldest first.

    The per-source top-n is a ranked window with a limit, which Spark plans as a group limit applied
    before the shuffle, so each task ships at most ``n`` rows per source.
    """
    failed = run_rows.where(~F.col("success") & F.col("error").isNotNull() & (F.col("error") != ""))
    w = Window.partitionBy("source").orderBy(F.col("ts").desc(), F.col("seq").desc())
    top = failed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.groupBy("source").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ts", "seq", "error"))), lambda x: x["error"]).alias("errors")
    )


def recent_runs(run_rows: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` most recent runs across all sources, newest first (a distributed top-n)."""
    return run_rows.orderBy(F.col("ts").desc(), F.col("seq").desc()).limit(n)


def run_results(events: DataFrame, run_rows: DataFrame) -> DataFrame:
    """One result per (source, cycle_time): attempts, outcome and error of the last run, files
    downloaded successfully for that cycle, and the output path of the last successful run.
    A NULL cycle_time is one group per source."""
    order = F.struct("ts", "seq")
    per = run_rows.groupBy("source", "cycle_time").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("success", "error"), order).alias("_last"),
        F.max_by(F.col("path"), F.when(F.col("success"), order)).alias("path"),
    )
    downloads = (
        events.where((F.col("stage") == "download") & F.col("success"))
        .groupBy("source", "cycle_time")
        .agg(F.count_distinct("seq").alias("files_processed"))
    )
    j = per.join(
        downloads,
        (per["source"] == downloads["source"]) & per["cycle_time"].eqNullSafe(downloads["cycle_time"]),
        "left",
    )
    return j.select(
        per["source"],
        per["cycle_time"],
        "attempts",
        F.col("_last")["success"].alias("success"),
        F.coalesce(F.col("files_processed"), F.lit(0)).alias("files_processed"),
        "path",
        F.col("_last")["error"].alias("error"),
    )


def latest_by_source(results: DataFrame) -> DataFrame:
    """Per source: its newest cycle, that cycle's status and file count, and the total over sources.

    The total is a window over the per-source rows, one row per source."""
    per = (
        results.where(F.col("cycle_time").isNotNull())
        .groupBy("source")
        .agg(F.max_by(F.struct("cycle_time", "success", "files_processed"), F.col("cycle_time")).alias("_l"))
    )
    out = per.select(
        "source",
        F.col("_l")["cycle_time"].alias("cycle"),
        F.when(F.col("_l")["success"], "ok").otherwise("failed").alias("status"),
        F.col("_l")["files_processed"].alias("files"),
    )
    return out.withColumn("total_files", F.sum("files").over(Window.partitionBy()))


def stage_timings(events: DataFrame, stages: Sequence[str] = ("download", "process", "upload")) -> DataFrame:
    """Per source, mean seconds of successful rows per stage; NULL where a stage has none."""
    e = events.where(F.col("stage").isin(list(stages)))
    aggs = [F.avg(F.when((F.col("stage") == s) & F.col("success"), F.col("latency_seconds"))).alias(s) for s in stages]
    return e.groupBy("source").agg(*aggs)


def event_counters(events: DataFrame) -> DataFrame:
    """Counter totals: downloads by source and status, errors by stage and type, processed files by source."""
    status = F.when(F.col("success"), "success").otherwise("failure")
    null = F.lit(None).cast("string")
    downloads = (
        events.where(F.col("stage") == "download")
        .groupBy("source", status.alias("status"))
        .count()
        .select(F.lit("download_total").alias("counter"), "source", null.alias("stage"), "status", null.alias("error_type"), "count")
    )
    errors = (
        events.where(~F.col("success"))
        .groupBy("stage", F.coalesce(F.col("error_type"), F.lit("Unknown")).alias("error_type"))
        .count()
        .select(F.lit("errors_total").alias("counter"), null.alias("source"), "stage", null.alias("status"), "error_type", "count")
    )
    processed = (
        events.where((F.col("stage") == "process") & F.col("success"))
        .groupBy("source")
        .count()
        .select(
            F.lit("files_processed_total").alias("counter"), "source", null.alias("stage"), null.alias("status"), null.alias("error_type"), "count"
        )
    )
    return downloads.unionByName(errors).unionByName(processed).withColumnRenamed("count", "value")


def _histogram(df: DataFrame, name: str, keys: list[Column], value: Column, bounds) -> DataFrame:
    aggs = [F.count_if(value <= F.lit(b)).alias(f"_b{i}") for i, (_, b) in enumerate(bounds)]
    aggs += [F.count(value).alias("count"), F.sum(value).alias("sum")]
    g = df.groupBy(*keys).agg(*aggs)
    pairs = ", ".join(f"'{label}', `_b{i}`" for i, (label, _) in enumerate(bounds))
    long = g.selectExpr("source", "stage", "sum", "count", f"stack({len(bounds) + 1}, {pairs}, '+Inf', count) as (le, bucket_count)")
    return long.select(F.lit(name).alias("histogram"), "source", "stage", "le", "bucket_count", "sum", "count")


def event_histograms(events: DataFrame) -> DataFrame:
    """Cumulative histograms: stage durations per (source, stage), failures included, and sizes of
    successful downloads per source. One aggregation per histogram, then ``stack`` to long form."""
    dur = events.where(F.col("stage").isin("download", "process", "upload"))
    durations = _histogram(dur, "stage_duration_seconds", [F.col("source"), F.col("stage")], F.col("latency_seconds"), DURATION_BOUNDS)
    sizes_in = events.where((F.col("stage") == "download") & F.col("success") & F.col("size_bytes").isNotNull())
    sizes = _histogram(
        sizes_in, "download_size_bytes", [F.col("source"), F.col("stage")], F.col("size_bytes").cast("double"), SIZE_BOUNDS
    )
    return durations.unionByName(sizes)


def output_location(run_rows: DataFrame) -> DataFrame:
    """The dated storage location of each run's output, from its source and cycle time."""
    c = F.col("cycle_time")
    d = F.date_format(c, "yyyy/MM/dd")
    hh = F.date_format(c, "HH")
    src = F.col("source")
    loc = (
        F.when(src == "gfs", F.format_string("gfs/%s/%sz.zarr", d, hh))
        .when(src == "hrrr", F.format_string("hrrr/%s/%sz.zarr", d, hh))
        .when(src == "goes", F.format_string("goes/16/%s/CONUS/", d))
        .when(src == "nexrad", F.format_string("nexrad/%s/KTLX/", d))
        .when(src == "asos", F.format_string("asos/%s/hourly.zarr", d))
        .otherwise(F.format_string("%s/%s/", src, d))
    )
    return run_rows.where(c.isNotNull()).select("seq", "source", "cycle_time", loc.alias("location"))
