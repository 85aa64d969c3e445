"""Jobs over ingestion outcome events: source health, alerts, results, timings and counters.

Each job reads ``ingest_events`` from a tables folder. Sources are compared as stored (case matters);
copies of an event share its ``seq`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.bands import grade
from stratoflow.functions.cycles import gfs_current_cycle, hrrr_current_cycle, next_gfs_due, next_hrrr_due
from stratoflow.operators import runs as R
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table

# Evaluation time for staleness and overview reports.
HEALTH_AS_OF = "2025-01-01 00:00:00"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_events")


def run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.runs(events(spark, tables_dir))


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: totals, last success and failure, current failure streak, mean success latency."""
    return R.source_status(run_rows(spark, tables_dir))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and success rate per source plus an overall row."""
    return R.ingest_summary(run_rows(spark, tables_dir))


def failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every failed run that makes a streak of three or more consecutive failures."""
    return R.failure_alerts(run_rows(spark, tables_dir), threshold=3)


def source_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness state of each expected source at the evaluation time."""
    s = R.source_staleness(spark, run_rows(spark, tables_dir), HEALTH_AS_OF)
    return s.select("source", "state", "last_success", "age_minutes")


def recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the ten most recent non-empty run errors, oldest first."""
    return R.recent_errors(run_rows(spark, tables_dir), 10)


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thousand most recent runs across all sources, newest first."""
    return R.recent_runs(run_rows(spark, tables_dir), 1000).select("seq", "source", "ts", "success", "latency_seconds", "error")


def run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per source and cycle, failed and unknown sources included."""
    ev = events(spark, tables_dir)
    return R.run_results(ev, R.runs(ev))


def ingest_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the results of all sources as one table, month by month, and read it back."""
    table = new_table(spark, "run-results")
    publish(run_results(spark, tables_dir), table, F.date_format("cycle_time", "yyyyMM"), sort=("source", "cycle_time"))
    return published(spark, table)


def latest_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: newest cycle, its status and file count, and the total over sources."""
    return R.latest_by_source(run_results(spark, tables_dir))


def stage_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, mean seconds of successful download, process and upload stages."""
    return R.stage_timings(R.distinct_events(events(spark, tables_dir)))


def event_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download, error and processed-file counters."""
    return R.event_counters(R.distinct_events(events(spark, tables_dir)))


def event_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative histograms of stage durations and download sizes."""
    return R.event_histograms(R.distinct_events(events(spark, tables_dir)))


def _success_pct(run: DataFrame) -> DataFrame:
    return run.groupBy("source").agg(
        (F.count_if(F.col("success")) * F.lit(100.0) / F.count(F.lit(1))).alias("success_pct"),
    )


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's run success rate graded red, yellow or green."""
    p = _success_pct(run_rows(spark, tables_dir))
    return p.select("source", "success_pct", grade(F.col("success_pct")).alias("band"))


def source_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health line per expected source: staleness state, success band and failure streak."""
    rr = run_rows(spark, tables_dir)
    st = R.source_staleness(spark, rr, HEALTH_AS_OF).select("source", "state")
    status = R.source_status(rr).select(
        "source", (F.col("successes") * F.lit(100.0) / F.col("total")).alias("success_pct"), F.col("consecutive_failures").alias("streak")
    )
    j = st.join(status, "source", "left")
    return j.select(
        "source", "state", "success_pct", grade(F.col("success_pct")).alias("band"), F.coalesce("streak", F.lit(0)).alias("streak")
    )


def output_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated storage location each run's output belongs in."""
    return R.output_location(run_rows(spark, tables_dir))


def cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and next GFS and HRRR cycles for each distinct event time."""
    ts = events(spark, tables_dir).select("ts").where(F.col("ts").isNotNull()).distinct()
    t = F.col("ts")
    return ts.select(
        "ts",
        gfs_current_cycle(t).alias("gfs_current"),
        hrrr_current_cycle(t).alias("hrrr_current"),
        next_gfs_due(t).alias("next_gfs_due"),
        next_hrrr_due(t).alias("next_hrrr_due"),
    )


# DuckDB statements of the same results, over views named like the tables.
_STREAKS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'
), p AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY ts, seq) AS pos FROM runs
), s AS (
  SELECT *,
    max(CASE WHEN success THEN pos END) OVER w AS last_ok_pos,
    max(CASE WHEN success THEN ts END) OVER w AS last_success
  FROM p WINDOW w AS (PARTITION BY source ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), streaks AS (
  SELECT *, CASE WHEN success THEN 0 ELSE pos - coalesce(last_ok_pos, 0) END AS streak FROM s
)"""

FAILURE_ALERTS_SQL = (
    _STREAKS_SQL
    + """
SELECT source, seq, ts, streak::BIGINT AS streak,
       CASE WHEN error IS NULL OR error = '' THEN 'Unknown' ELSE error END AS last_error, last_success
FROM streaks WHERE NOT success AND streak >= 3"""
)

SOURCE_STATUS_SQL = (
    _STREAKS_SQL
    + """
SELECT source, count(*)::BIGINT AS total, count_if(success)::BIGINT AS successes, count_if(NOT success)::BIGINT AS failures,
       max(CASE WHEN success THEN ts END) AS last_success, max(CASE WHEN NOT success THEN ts END) AS last_failure,
       arg_max(streak, (ts, seq))::BIGINT AS consecutive_failures,
       coalesce(avg(CASE WHEN success THEN latency_seconds END), 0.0) AS avg_latency
FROM streaks GROUP BY source"""
)

INGEST_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
per AS (
  SELECT source, count(*)::BIGINT AS total, count_if(success)::BIGINT AS successes, count_if(NOT success)::BIGINT AS failures
  FROM runs GROUP BY source
), allr AS (
  SELECT * FROM per
  UNION ALL
  SELECT NULL, coalesce(sum(total), 0)::BIGINT, coalesce(sum(successes), 0)::BIGINT, coalesce(sum(failures), 0)::BIGINT FROM per
)
SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE successes / total END AS success_rate FROM allr"""

_EXPECTED_SQL = """
exp(source, interval_minutes) AS (VALUES ('gfs', 360), ('hrrr', 60), ('goes', 15), ('nexrad', 5), ('asos', 60))"""

SOURCE_STALENESS_SQL = (
    """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),"""
    + _EXPECTED_SQL
    + """,
per AS (SELECT source, count(*) AS runs, max(CASE WHEN success THEN ts END) AS last_success FROM runs GROUP BY source),
j AS (
  SELECT e.source, e.interval_minutes, p.runs, p.last_success,
         (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(p.last_success)) / 60000000.0 AS age_minutes
  FROM exp e LEFT JOIN per p USING (source)
)
SELECT source,
  CASE WHEN runs IS NULL THEN 'never_seen' WHEN last_success IS NULL THEN 'never_succeeded'
       WHEN age_minutes > interval_minutes * 2 THEN 'stale' ELSE 'healthy' END AS state,
  last_success, age_minutes
FROM j"""
)

RECENT_ERRORS_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
f AS (
  SELECT source, ts, seq, error,
         row_number() OVER (PARTITION BY source ORDER BY ts DESC, seq DESC) AS rn
  FROM runs WHERE NOT success AND error IS NOT NULL AND error <> ''
)
SELECT source, list(error ORDER BY ts, seq) AS errors FROM f WHERE rn <= 10 GROUP BY source"""

RECENT_EVENTS_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run')
SELECT seq, source, ts, success, latency_seconds, error FROM runs ORDER BY ts DESC, seq DESC LIMIT 1000"""

INGEST_RUN_RESULTS_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
per AS (
  SELECT source, cycle_time, count(*)::BIGINT AS attempts,
         arg_max(success, (ts, seq)) AS success, arg_max(error, (ts, seq)) AS error,
         arg_max(path, (ts, seq)) FILTER (WHERE success) AS path
  FROM runs GROUP BY source, cycle_time
), dl AS (
  SELECT source, cycle_time, count(DISTINCT seq) AS files
  FROM ingest_events WHERE stage = 'download' AND success GROUP BY source, cycle_time
)
SELECT p.source, p.cycle_time, p.attempts, p.success, coalesce(d.files, 0)::BIGINT AS files_processed, p.path, p.error
FROM per p LEFT JOIN dl d ON p.source = d.source AND p.cycle_time IS NOT DISTINCT FROM d.cycle_time"""

LATEST_BY_SOURCE_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
per AS (
  SELECT source, cycle_time, arg_max(success, (ts, seq)) AS success
  FROM runs WHERE cycle_time IS NOT NULL GROUP BY source, cycle_time
), dl AS (
  SELECT source, cycle_time, count(DISTINCT seq) AS files
  FROM ingest_events WHERE stage = 'download' AND success GROUP BY source, cycle_time
), l AS (
  SELECT p.source, arg_max(p.cycle_time, p.cycle_time) AS cycle, arg_max(p.success, p.cycle_time) AS success,
         arg_max(coalesce(d.files, 0), p.cycle_time) AS files
  FROM per p LEFT JOIN dl d ON p.source = d.source AND p.cycle_time = d.cycle_time GROUP BY p.source
)
SELECT source, cycle, CASE WHEN success THEN 'ok' ELSE 'failed' END AS status, files::BIGINT AS files,
       (sum(files) OVER ())::BIGINT AS total_files
FROM l"""

STAGE_TIMINGS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage IN ('download', 'process', 'upload'))
SELECT source,
  avg(CASE WHEN stage = 'download' AND success THEN latency_seconds END) AS download,
  avg(CASE WHEN stage = 'process' AND success THEN latency_seconds END) AS process,
  avg(CASE WHEN stage = 'upload' AND success THEN latency_seconds END) AS upload
FROM e GROUP BY source"""

EVENT_COUNTERS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM ingest_events)
SELECT 'download_total' AS counter, source, NULL AS stage,
       CASE WHEN success THEN 'success' ELSE 'failure' END AS status, NULL AS error_type, count(*)::BIGINT AS value
FROM e WHERE stage = 'download' GROUP BY 2, 4
UNION ALL
SELECT 'errors_total', NULL, stage, NULL, coalesce(error_type, 'Unknown'), count(*)::BIGINT
FROM e WHERE NOT success GROUP BY 3, 5
UNION ALL
SELECT 'files_processed_total', source, NULL, NULL, NULL, count(*)::BIGINT
FROM e WHERE stage = 'process' AND success GROUP BY 2"""

EVENT_HISTOGRAMS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM ingest_events),
db(le, b, o) AS (VALUES ('1', 1.0, 1), ('5', 5.0, 2), ('10', 10.0, 3), ('30', 30.0, 4), ('60', 60.0, 5),
                       ('120', 120.0, 6), ('300', 300.0, 7), ('600', 600.0, 8), ('+Inf', 'inf'::DOUBLE, 9)),
sb(le, b, o) AS (VALUES ('1e6', 1e6, 1), ('1e7', 1e7, 2), ('1e8', 1e8, 3), ('5e8', 5e8, 4), ('1e9', 1e9, 5),
                       ('5e9', 5e9, 6), ('1e10', 1e10, 7), ('+Inf', 'inf'::DOUBLE, 8)),
dur AS (SELECT source, stage, latency_seconds AS v FROM e WHERE stage IN ('download', 'process', 'upload')),
siz AS (SELECT source, stage, size_bytes::DOUBLE AS v FROM e WHERE stage = 'download' AND success AND size_bytes IS NOT NULL),
dg AS (SELECT source, stage, sum(v) AS s, count(v) AS c FROM dur GROUP BY 1, 2),
sg AS (SELECT source, stage, sum(v) AS s, count(v) AS c FROM siz GROUP BY 1, 2)
SELECT 'stage_duration_seconds' AS histogram, g.source, g.stage, b.le,
       (SELECT count(*) FROM dur d WHERE d.source = g.source AND d.stage = g.stage AND d.v <= b.b)::BIGINT AS bucket_count,
       g.s AS sum, g.c::BIGINT AS count
FROM dg g, db b
UNION ALL
SELECT 'download_size_bytes', g.source, g.stage, b.le,
       (SELECT count(*) FROM siz d WHERE d.source = g.source AND d.stage = g.stage AND d.v <= b.b)::BIGINT,
       g.s, g.c::BIGINT
FROM sg g, sb b"""

THRESHOLD_BANDS_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
p AS (SELECT source, count_if(success) * 100.0 / count(*) AS success_pct FROM runs GROUP BY source)
SELECT source, success_pct,
       CASE WHEN success_pct < 90 THEN 'red' WHEN success_pct < 95 THEN 'yellow' ELSE 'green' END AS band
FROM p"""

SOURCE_OVERVIEW_SQL = (
    _STREAKS_SQL
    + ","
    + _EXPECTED_SQL
    + """,
per AS (
  SELECT source, count(*) AS runs, max(CASE WHEN success THEN ts END) AS last_success,
         count_if(success) * 100.0 / count(*) AS success_pct, arg_max(streak, (ts, seq)) AS streak
  FROM streaks GROUP BY source
), j AS (
  SELECT e.source, e.interval_minutes, p.*  EXCLUDE (source),
         (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(p.last_success)) / 60000000.0 AS age
  FROM exp e LEFT JOIN per p USING (source)
)
SELECT source,
  CASE WHEN runs IS NULL THEN 'never_seen' WHEN last_success IS NULL THEN 'never_succeeded'
       WHEN age > interval_minutes * 2 THEN 'stale' ELSE 'healthy' END AS state,
  success_pct,
  CASE WHEN success_pct IS NULL THEN NULL WHEN success_pct < 90 THEN 'red' WHEN success_pct < 95 THEN 'yellow' ELSE 'green' END AS band,
  coalesce(streak, 0)::BIGINT AS streak
FROM j"""
)

OUTPUT_LOCATION_SQL = """
WITH runs AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run')
SELECT seq, source, cycle_time,
  CASE source
    WHEN 'gfs' THEN 'gfs/' || strftime(cycle_time, '%Y/%m/%d') || '/' || strftime(cycle_time, '%H') || 'z.zarr'
    WHEN 'hrrr' THEN 'hrrr/' || strftime(cycle_time, '%Y/%m/%d') || '/' || strftime(cycle_time, '%H') || 'z.zarr'
    WHEN 'goes' THEN 'goes/16/' || strftime(cycle_time, '%Y/%m/%d') || '/CONUS/'
    WHEN 'nexrad' THEN 'nexrad/' || strftime(cycle_time, '%Y/%m/%d') || '/KTLX/'
    WHEN 'asos' THEN 'asos/' || strftime(cycle_time, '%Y/%m/%d') || '/hourly.zarr'
    ELSE source || '/' || strftime(cycle_time, '%Y/%m/%d') || '/' END AS location
FROM runs WHERE cycle_time IS NOT NULL"""

CYCLE_TIMES_SQL = """
WITH t AS (SELECT DISTINCT ts FROM ingest_events WHERE ts IS NOT NULL)
SELECT ts,
  CASE WHEN hour(ts) < 5 THEN '00' WHEN hour(ts) < 11 THEN '06' WHEN hour(ts) < 17 THEN '12' ELSE '18' END AS gfs_current,
  strftime(ts, '%H') AS hrrr_current,
  date_trunc('day', ts) + to_hours((hour(ts) // 6 + 1) * 6) + INTERVAL 270 MINUTE AS next_gfs_due,
  date_trunc('hour', ts) + INTERVAL 105 MINUTE AS next_hrrr_due
FROM t"""
