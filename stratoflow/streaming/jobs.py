"""Structured Streaming jobs: the batch operators kept running over arriving rows.

Every stream reads its table folder as a file stream (new files are picked up once), keeps its
progress and state in a checkpoint under ``spark.checkpoint.dir``, and writes each micro-batch
idempotently: batch ``n`` goes to ``.../batch=n`` with overwrite, so a batch replayed after a failure
replaces its own output. Readers of a sink take, per key, the row of the latest batch.

``run_available`` processes everything available and stops, so a scheduler can start the same job
again later and it resumes from the checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratoflow.operators import runs as R
from stratoflow.operators.series import latest_per_key
from stratoflow.plans import observations as O
from stratoflow.session import ensure_utc, scratch_path
from stratoflow.sources import station_csv as S


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """A file stream over table ``name`` in ``tables_dir``, be it one Parquet file or a folder of part files.

    The path is given as a pattern since a file stream takes a single file only in that form."""
    ensure_utc(spark)
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
    )


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int = 1) -> DataFrame:
    """A file stream over a folder of Parquet files of one table (new files as they land)."""
    ensure_utc(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to its own folder, replacing it on replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over all available input, then stop (resumable from ``checkpoint``)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_by_batch(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch of an update-mode sink."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")


# Folder for stream sinks and checkpoints; by default under the shared checkpoint folder.
STREAM_ROOT: str | None = None


def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    """Sink and checkpoint of one job over one input folder; the same input resumes the same stream."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{STREAM_ROOT}/{job}-{tag}" if STREAM_ROOT else scratch_path(spark, "streams", f"{job}-{tag}")
    return f"{base}/sink", f"{base}/checkpoint"


def windowed_counts(stream: DataFrame, window: str, keys: list[str], watermark: str, aggs) -> DataFrame:
    """Event-time window counts over a stream that carries a watermark of ``watermark`` on ``ts``;
    updated windows are emitted each batch and closed windows leave the state."""
    return stream.groupBy(F.window("ts", window).alias("w"), *keys).agg(*aggs)


def stream_log_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per service per minute of receive time, counted as lines arrive."""
    sink, ckpt = _paths(spark, "log_volume", tables_dir)
    s = table_stream(spark, tables_dir, "log_lines").withWatermark("ts", "10 minutes").dropDuplicatesWithinWatermark(["seq"])
    counts = windowed_counts(s, "1 minute", ["service"], "10 minutes", [F.count(F.lit(1)).alias("lines")])
    out = counts.select(F.col("w.start").alias("window_start"), "service", "lines")
    run_available(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), ckpt)
    return latest_by_batch(spark, sink, ["window_start", "service"])


def stream_windowed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and failures per source in ten-minute event-time windows, from the event stream."""
    sink, ckpt = _paths(spark, "windowed_rates", tables_dir)
    s = table_stream(spark, tables_dir, "ingest_events").where(F.col("stage") == "run")
    s = s.withWatermark("ts", "30 minutes").dropDuplicatesWithinWatermark(["seq"])
    counts = windowed_counts(
        s, "10 minutes", ["source"], "30 minutes", [F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("success")).alias("failures")]
    )
    out = counts.select("source", F.col("w.start").alias("window_start"), "runs", "failures", (F.col("failures") / F.col("runs")).alias("failure_share"))
    run_available(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), ckpt)
    return latest_by_batch(spark, sink, ["source", "window_start"])


def stream_obs_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving station reports merged into the keyed observation table, late ones included; reports
    without a time go to a quarantine folder."""
    sink, ckpt = _paths(spark, "obs_upsert", tables_dir)
    table = f"{sink}/observations"
    quarantine = f"{sink}/quarantine"

    def upsert(df: DataFrame, batch_id: int) -> None:
        O.quarantined_reports(df).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        O.upsert_observations(df.sparkSession, df, table)

    run_available(table_stream(spark, tables_dir, "station_obs").writeStream.foreachBatch(upsert), ckpt)
    return spark.read.parquet(table).select("station", "ts", "temperature", "pressure", "wind_speed", "precipitation", "received")


def stream_station_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station CSV lines read strictly as they land, each line once across batches and restarts.

    A file's header and its lines may land in different batches. Lines are stored as they come, and each
    batch reads anew all stored lines of the files it touches; of each file the latest reading counts."""
    sink, ckpt = _paths(spark, "station_ingest", tables_dir)
    landed = f"{sink}-lines"

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        touched = df.select("file_path").distinct()
        lines = df.sparkSession.read.parquet(landed).drop("batch").join(touched, "file_path", "left_semi")
        S.read_strict(lines).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_available(table_stream(spark, tables_dir, "report_lines").writeStream.foreachBatch(write), ckpt)
    read = spark.read.parquet(sink).withColumn("_latest", F.max("batch").over(Window.partitionBy("source_file")))
    return read.where("batch = _latest").drop("batch", "_latest")


def stream_station_files(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Station CSV files landing in a folder, read strictly once each (whole files per row)."""
    files = spark.readStream.option("wholetext", "true").option("maxFilesPerTrigger", 100).text(landing)
    lines = files.select(F.input_file_name().alias("file_path"), F.posexplode(F.split("value", "\n")).alias("_pos", "line")).select(
        "file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )
    run_available(lines.writeStream.foreachBatch(batch_writer(out, S.read_strict)), checkpoint)


def _typed(frame: pd.DataFrame, schema: str) -> pd.DataFrame:
    """Give pandas columns the types of ``schema`` so that missing values travel as NULLs."""
    for part in schema.split(", "):
        name, kind = part.split(" ")
        if kind == "timestamp":
            frame[name] = pd.to_datetime(frame[name])
        elif kind == "long":
            frame[name] = pd.array(frame[name], dtype="Int64")
        elif kind == "double":
            frame[name] = pd.to_numeric(frame[name]).astype("float64")
    return frame


HEALTH_STATE = (
    "total long, successes long, failures long, last_success timestamp, last_failure timestamp, "
    "lat_sum double, lat_n long, ok_ts timestamp, ok_seq long, fail_ts array<timestamp>, fail_seq array<long>"
)
HEALTH_OUT = (
    "kind string, source string, total long, successes long, failures long, last_success timestamp, "
    "last_failure timestamp, consecutive_failures long, avg_latency double, seq long, ts timestamp, streak long"
)


def _health(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per source: fold arriving runs into totals, last times, latency and the failures after the last
    success (kept as keys so that runs arriving out of order land in their place)."""
    source = key[0]
    if state.exists:
        (total, ok, bad, last_ok, last_bad, lat_sum, lat_n, ok_ts, ok_seq, fail_ts, fail_seq) = state.get
        fails = list(zip(fail_ts or [], fail_seq or []))
    else:
        total = ok = bad = lat_n = 0
        lat_sum = 0.0
        last_ok = last_bad = ok_ts = ok_seq = None
        fails = []
    rows = pd.concat(list(pdfs)).sort_values(["ts", "seq"])
    alerts = []
    for r in rows.itertuples(index=False):
        total += 1
        k = (r.ts, r.seq)
        after_ok = ok_ts is None or k > (ok_ts, ok_seq)
        if r.success:
            ok += 1
            lat_sum += float(r.latency_seconds)
            lat_n += 1
            last_ok = r.ts if last_ok is None or r.ts > last_ok else last_ok
            if after_ok:
                ok_ts, ok_seq = r.ts, r.seq
                fails = [f for f in fails if f > k]
        else:
            bad += 1
            last_bad = r.ts if last_bad is None or r.ts > last_bad else last_bad
            if after_ok:
                fails.append(k)
                fails.sort()
                streak = sum(1 for f in fails if f <= k)
                if streak >= 3:
                    alerts.append((r.seq, r.ts, streak))
    state.update((total, ok, bad, last_ok, last_bad, lat_sum, lat_n, ok_ts, ok_seq, [f[0] for f in fails], [f[1] for f in fails]))
    out = [
        {
            "kind": "state",
            "source": source,
            "total": total,
            "successes": ok,
            "failures": bad,
            "last_success": last_ok,
            "last_failure": last_bad,
            "consecutive_failures": len(fails),
            "avg_latency": lat_sum / lat_n if lat_n else 0.0,
        }
    ]
    out += [{"kind": "alert", "source": source, "seq": s, "ts": t, "streak": n} for s, t, n in alerts]
    frame = pd.DataFrame(out, columns=[c.split(" ")[0] for c in HEALTH_OUT.split(", ")])
    yield _typed(frame, HEALTH_OUT)


def stream_source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source ingestion health kept in checkpointed state across restarts; failure alerts are
    written beside the states. Late events count like any other, so the result is that of the whole table;
    the price is a remembered ``seq`` per event."""
    sink, ckpt = _paths(spark, "source_health", tables_dir)
    s = table_stream(spark, tables_dir, "ingest_events").where(F.col("stage") == "run")
    s = s.dropDuplicates(["seq"])
    out = s.groupBy("source").applyInPandasWithState(_health, HEALTH_OUT, HEALTH_STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(out.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), ckpt)
    states = latest_by_batch(spark, sink, ["kind", "source"]).where(F.col("kind") == "state")
    return states.select(
        "source", "total", "successes", "failures", "last_success", "last_failure", "consecutive_failures", "avg_latency"
    )


STALE_STATE = "last_success timestamp, interval_minutes int, alerted boolean"
STALE_OUT = "source string, last_success timestamp, alert_ts timestamp"


def _staleness(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per source: alert when no success follows the last one within twice the interval. A later
    success closes the gap (alerting if it was too long); otherwise the event-time timeout alerts."""
    source = key[0]
    alerts = []
    if state.hasTimedOut:
        last, interval, alerted = state.get
        if not alerted:
            alerts.append((source, last, last + pd.Timedelta(minutes=2 * interval)))
        state.update((last, interval, True))
    else:
        if state.exists:
            last, interval, alerted = state.get
        else:
            last, interval, alerted = None, None, False
        rows = pd.concat(list(pdfs)).sort_values(["ts", "seq"])
        for r in rows.itertuples(index=False):
            interval = int(r.interval_minutes)
            if not r.success:
                continue
            if last is not None and r.ts <= last:
                continue
            if last is not None and not alerted and r.ts - last > pd.Timedelta(minutes=2 * interval):
                alerts.append((source, last, last + pd.Timedelta(minutes=2 * interval)))
            last, alerted = r.ts, False
        if last is not None and not alerted:
            due = last + pd.Timedelta(minutes=2 * interval)
            due_ms = int(due.timestamp() * 1000) + 1
            if due_ms > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(due_ms)
            else:
                alerts.append((source, last, due))
                alerted = True
        state.update((last, interval, alerted))
    yield _typed(pd.DataFrame(alerts, columns=["source", "last_success", "alert_ts"]), STALE_OUT)


def stream_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts while a source stays quiet longer than twice its expected interval (event time)."""
    sink, ckpt = _paths(spark, "staleness", tables_dir)
    exp = R.expected_sources(spark)
    s = table_stream(spark, tables_dir, "ingest_events").where(F.col("stage") == "run")
    s = s.join(F.broadcast(exp), "source").withWatermark("ts", "10 minutes").dropDuplicatesWithinWatermark(["seq"])
    out = s.groupBy("source").applyInPandasWithState(_staleness, STALE_OUT, STALE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_available(out.writeStream.outputMode("append").foreachBatch(batch_writer(sink)), ckpt)
    return latest_per_key(spark.read.parquet(sink), ["source", "last_success"], [F.col("batch")]).drop("batch")


# DuckDB statements of the final results, which equal the batch results over the whole table.
STREAM_LOG_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM log_lines)
SELECT date_trunc('minute', ts) AS window_start, service, count(*)::BIGINT AS lines FROM d GROUP BY 1, 2"""

STREAM_WINDOWED_RATES_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
g AS (
  SELECT source, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*)::BIGINT AS runs, count_if(NOT success)::BIGINT AS failures
  FROM r GROUP BY 1, 2
)
SELECT source, window_start, runs, failures, failures / runs AS failure_share FROM g"""
