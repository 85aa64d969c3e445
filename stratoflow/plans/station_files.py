"""Jobs over raw station CSV files (as numbered lines): strict and lenient ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.operators.qc import MINIMUMS, SERIES_BUCKET, STEP_LIMITS, qc_scan, station_series, step_change, step_flag
from stratoflow.plans.observations import QC_CHECKS, QC_VARIABLES
from stratoflow.sources import station_csv as S
from stratoflow.sources.published import new_table, publish, published, upsert
from stratoflow.tables import read_table


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def ingest_station_files(lines: DataFrame, store: str) -> None:
    """Read station files strictly, store their reports by day, and check the quality of the days touched.

    Running the job on some files and then on others leaves the same tables in ``store`` as one run over all of them, and
    repeating it changes nothing:

    - ``observations``: one row per kept line. A file that comes again replaces its lines on the days it touches.
    - ``quarantine``: file, line number and reason of each dropped line.
    - ``day_flags``: flags of every report, checked against the one before it on the same day.
    - ``station_days``: per station and day the number of reports and of flags, and the first and last report.

    ``station_flags`` and ``station_pass_rates`` read the last two and add the checks over midnight, for which the first
    and last reports suffice, however long ago the day before was stored.
    """
    spark = lines.sparkSession
    observed = S.read_strict(lines)
    day = F.date_format("ts", "yyyyMMdd")
    upsert(observed, f"{store}/observations", day, ["source_file"], sort=("station", "ts"))

    dropped, known = S.quarantine(lines), published(spark, f"{store}/quarantine")
    publish(dropped if known is None else dropped.join(known, ["file_path", "line_no"], "left_anti"), f"{store}/quarantine")

    touched = observed.select(day.alias("day")).distinct()
    rows = published(spark, f"{store}/observations").withColumn("day", day).join(touched, "day", "left_semi")
    series = station_series(rows.select("station", "ts", *QC_VARIABLES, "source_file")).select("station", "ts", SERIES_BUCKET, *QC_VARIABLES)
    flags = qc_scan(series, STEP_LIMITS, (), MINIMUMS, keys=("station", SERIES_BUCKET))
    flags = flags.select("station", "ts", SERIES_BUCKET, *QC_VARIABLES, *QC_CHECKS.values())
    publish(flags, f"{store}/day_flags", day, sort=("station", "ts"))

    stored = published(spark, f"{store}/day_flags").withColumn("day", day).join(touched, "day", "left_semi")
    report = F.struct("ts", *QC_VARIABLES)
    counts = [F.count_if(F.col(flag)).alias(flag) for flag in QC_CHECKS.values()]
    days = stored.groupBy("station", SERIES_BUCKET).agg(F.count("*").alias("total"), *counts, F.min_by(report, "ts").alias("first"), F.max_by(report, "ts").alias("last"))
    publish(days, f"{store}/station_days", F.date_format(SERIES_BUCKET, "yyyyMMdd"), sort=("station",))


def _midnight_flags(days: DataFrame) -> DataFrame:
    """Station days with the step checks of their first report against the last one of the station's day before."""
    before = F.lag("last").over(Window.partitionBy("station").orderBy(SERIES_BUCKET))
    days = days.withColumn("before", before)
    return days.withColumns({f"midnight_{v}": step_flag(step_change(F.col("first")[v], F.col("before")[v]), limit) for v, limit in STEP_LIMITS.items()})


def station_flags(spark: SparkSession, store: str) -> DataFrame:
    """Station, time and flags of every stored report."""
    midnight = _midnight_flags(published(spark, f"{store}/station_days")).select("station", F.col("first.ts").alias("ts"), *(f"midnight_{v}" for v in STEP_LIMITS))
    rows = published(spark, f"{store}/day_flags").join(midnight, ["station", "ts"], "left")
    steps = {f"{v}_step": F.col(f"{v}_step") | F.coalesce(f"midnight_{v}", F.lit(False)) for v in STEP_LIMITS}
    return rows.withColumns(steps).select("station", "ts", *QC_CHECKS.values())


def station_pass_rates(spark: SparkSession, store: str) -> DataFrame:
    """Points checked and flagged and the pass percentage, per station and check, over all that is stored."""
    days = _midnight_flags(published(spark, f"{store}/station_days"))
    flagged = {flag: F.sum(F.col(flag) + (F.col(f"midnight_{flag.removesuffix('_step')}").cast("int") if flag.endswith("_step") else 0)) for flag in QC_CHECKS.values()}
    totals = days.groupBy("station").agg(F.sum("total").alias("total"), *(count.alias(flag) for flag, count in flagged.items()))
    checks = F.inline(F.array(*(F.struct(F.lit(name).alias("check_type"), F.col(flag).alias("flagged")) for name, flag in QC_CHECKS.items())))
    rates = totals.select("station", "total", checks)
    share = (F.col("total") - F.col("flagged")) * 100.0 / F.col("total")
    return rates.select("station", "check_type", "total", "flagged", share.alias("pass_rate"), (F.col("flagged") == 0).alias("passed"))


def station_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reports in station CSV files, read strictly and checked, and read them back."""
    store = new_table(spark, "station-files")
    ingest_station_files(report_lines(spark, tables_dir), store)
    return published(spark, f"{store}/observations")


def ingest_file_batch(lines: DataFrame, store: str) -> None:
    """Read many station files leniently into one table grouped by station, and list the files that can't be read.

    ``store`` receives ``observations`` and ``unreadable``, which the batch replaces as a whole for the stations it holds.
    """
    unreadable = S.unreadable_files(lines)
    publish(unreadable, f"{store}/unreadable", F.lit("files"))
    publish(S.read_lenient(lines.join(unreadable, "file_path", "left_anti")), f"{store}/observations", F.col("station"), sort=("ts",))


def station_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reports of many station CSV files in one table and read it back; later files win per station and time."""
    store = new_table(spark, "station-batch")
    ingest_file_batch(report_lines(spark, tables_dir), store)
    return published(spark, f"{store}/observations")


# DuckDB statements of the same results, over views named like the tables.
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_PARSED_SQL = f"""
WITH rl AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM report_lines),
h AS (
  SELECT file_path, list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: trim(x)) AS header
  FROM rl WHERE line_no = 1
), d AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text FROM rl WHERE line_no > 1
), j AS (
  SELECT d.*, h.header, string_split(d.text, ',') AS fields FROM d JOIN h USING (file_path) WHERE trim(d.text) <> ''
), b AS (
  SELECT *,
    CASE WHEN coalesce(list_position(header, 'valid'), 0) > 0 THEN trim(fields[list_position(header, 'valid')]) END AS valid,
    {{cols}}
  FROM j
), parsed AS (
  SELECT *,
    CASE WHEN upper(trim(split_part(string_split(file_path, '/')[-1], '_', 1))) LIKE 'K%'
           OR upper(trim(split_part(string_split(file_path, '/')[-1], '_', 1))) LIKE 'P%'
         THEN upper(trim(split_part(string_split(file_path, '/')[-1], '_', 1)))
         ELSE 'K' || upper(trim(split_part(string_split(file_path, '/')[-1], '_', 1))) END AS station,
    CASE WHEN regexp_full_match(valid, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN try_strptime(valid, '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS ts
  FROM b
)"""

_COLS = ",\n    ".join(
    f"CASE WHEN coalesce(list_position(header, '{src}'), 0) > 0 AND regexp_full_match(trim(fields[list_position(header, '{src}')]), {_DEC}) "
    f"THEN trim(fields[list_position(header, '{src}')])::DOUBLE END AS {dst}"
    for src, dst in S.CSV_COLUMNS
) + ",\n    CASE WHEN coalesce(list_position(header, 'p01i'), 0) > 0 THEN trim(fields[list_position(header, 'p01i')]) = 'T' END AS is_trace"

PARSED_REPORT_LINES_SQL = _PARSED_SQL.replace("{cols}", _COLS)
_OUT = "station, ts, temperature, dewpoint, wind_speed, wind_direction, precipitation, pressure, visibility, is_trace, file_path AS source_file"

STATION_CSV_INGEST_SQL = PARSED_REPORT_LINES_SQL + f"\nSELECT {_OUT} FROM parsed WHERE len(fields) >= len(header) AND ts IS NOT NULL"

STATION_BATCH_INGEST_SQL = (
    PARSED_REPORT_LINES_SQL
    + f""", m AS (SELECT *, max(file_path) OVER (PARTITION BY station, ts) AS latest FROM parsed)
SELECT {_OUT} FROM m WHERE ts IS NULL OR file_path = latest"""
)
