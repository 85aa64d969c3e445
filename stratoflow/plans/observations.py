"""Jobs over stored station observations: cleaning, QC, gap fill, summaries and merges.

Every job reads the ``station_obs`` table from a tables folder and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.units import hpa_to_inhg
from stratoflow.functions.values import nan_to_null, normalize_station
from stratoflow.operators.qc import MEASURES, MINIMUMS, STEP_LIMITS, pass_rates, qc_scan, station_series
from stratoflow.operators.series import latest_per_key
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table, stored_table

QC_VARIABLES = ("temperature", "pressure", "wind_speed", "precipitation")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_obs")


def series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_series(observations(spark, tables_dir))


def qc_step_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings whose change from the station's previous reading exceeds 10."""
    s = series(spark, tables_dir).select("station", "ts", "obs_day", "temperature")
    out = qc_scan(s, step_limits={"temperature": STEP_LIMITS["temperature"]}, minimums={})
    return out.select(
        "station", "ts", "temperature", F.col("temperature_change").alias("change"), F.col("temperature_step").alias("flagged")
    )


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing temperatures filled by linear interpolation over row position within each station."""
    s = series(spark, tables_dir).select("station", "ts", "obs_day", "temperature")
    out = qc_scan(s, step_limits={}, fill=["temperature"], minimums={})
    return out.select(
        "station",
        "ts",
        "temperature",
        "temperature_filled",
        F.col("temperature_was_filled").alias("was_filled"),
    )


def qc_min_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation readings below the configured minimum (a trace, stored as NULL, passes)."""
    s = series(spark, tables_dir)
    lim = MINIMUMS["precipitation"]
    return s.select(
        "station", "ts", "precipitation", F.coalesce(F.col("precipitation") < F.lit(lim), F.lit(False)).alias("below_min")
    )


QC_CHECKS = {
    "step_temperature": "temperature_step",
    "step_pressure": "pressure_step",
    "step_wind_speed": "wind_speed_step",
    "min_precipitation": "precipitation_below_min",
}


def qc_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and check: points checked, flagged, pass percentage and whether it passed."""
    s = series(spark, tables_dir).select("station", "ts", "obs_day", *QC_VARIABLES)
    return pass_rates(qc_scan(s, step_limits=STEP_LIMITS, minimums=MINIMUMS), QC_CHECKS)


def checked_reports(observed: DataFrame) -> DataFrame:
    """All configured checks and the gap fill on every station series; values are the repaired ones,
    flags are computed on the values as received."""
    rows = station_series(observed).select("station", "ts", "obs_day", *QC_VARIABLES)
    out = qc_scan(rows, step_limits=STEP_LIMITS, fill=QC_VARIABLES, minimums=MINIMUMS)
    return out.select(
        "station",
        "ts",
        F.col("temperature_filled").alias("temperature"),
        "temperature_step",
        F.col("pressure_filled").alias("pressure"),
        "pressure_step",
        F.col("wind_speed_filled").alias("wind_speed"),
        "wind_speed_step",
        F.col("precipitation_filled").alias("precipitation"),
        "precipitation_below_min",
    )


def store_checked_reports(observed: DataFrame, store: str) -> None:
    """Check and repair whole station series and store the outcome, month by month.

    ``store`` receives ``reports``, with flags and repaired values, and ``pass_rates`` per station and check over all that is
    stored. A later run replaces the months that it covers in the first and all of the second.
    """
    publish(checked_reports(observed), f"{store}/reports", F.date_format("ts", "yyyyMM"), sort=("station", "ts"))
    rates = pass_rates(published(observed.sparkSession, f"{store}/reports"), QC_CHECKS)
    publish(rates, f"{store}/pass_rates", F.lit("all"))


def station_qc_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the checked and repaired reports of all stations with their pass rates, and read the reports back."""
    store = new_table(spark, "checked-reports")
    store_checked_reports(observations(spark, tables_dir), store)
    return published(spark, f"{store}/reports")


def station_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, missing, gap-filled and step-flagged temperatures, and the pass rate."""
    s = series(spark, tables_dir).select("station", "ts", "obs_day", "temperature")
    out = qc_scan(s, step_limits={"temperature": STEP_LIMITS["temperature"]}, fill=["temperature"], minimums={})
    agg = out.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("temperature").isNull()).alias("missing"),
        F.count_if(F.col("temperature_was_filled")).alias("filled"),
        F.count_if(F.col("temperature_step")).alias("flagged"),
    )
    return agg.withColumn("pass_rate", (F.col("rows") - F.col("flagged")) * F.lit(100.0) / F.col("rows"))


def obs_pressure_inhg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station pressure in inches of mercury for display."""
    s = series(spark, tables_dir)
    return s.select("station", "ts", "pressure", hpa_to_inhg(F.col("pressure")).alias("pressure_inhg"))


# Subset parameters: stations, id prefix, variables and the half-open UTC range.
SUBSET_STATIONS = ("PHQ7",)
SUBSET_PREFIX = "KA"
SUBSET_VARIABLES = ("temperature", "pressure")
SUBSET_START = "2024-03-01 00:00:00"
SUBSET_END = "2024-04-01 00:00:00"


def select_observations(obs: DataFrame, stations, prefixes, variables, start: str, end: str) -> DataFrame:
    """Stations (by normalised id or id prefix), variables and a half-open UTC range.

    The time range and station test are applied to the raw rows, before the per-key merge, so the
    range reaches the Parquet scan as a pushed filter.
    """
    sid = normalize_station("station")
    cond = sid.isin(list(stations))
    for p in prefixes:
        cond = cond | sid.startswith(p)
    raw = obs.where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")) & cond)
    return station_series(raw, variables).select("station", "ts", *variables)


def obs_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen stations, temperature and pressure, March 2024."""
    return select_observations(
        observations(spark, tables_dir), SUBSET_STATIONS, [SUBSET_PREFIX], SUBSET_VARIABLES, SUBSET_START, SUBSET_END
    )


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, first and last time, and whether it holds any data; plus a total row
    (station NULL) that also counts the stations."""
    s = series(spark, tables_dir)
    has_data = F.greatest(*[F.col(m).isNotNull() for m in MEASURES])
    per = s.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (~F.bool_or(has_data)).alias("empty"),
    )
    total = per.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.bool_and("empty"), F.lit(False)).alias("empty"),
        F.count(F.lit(1)).alias("stations"),
    ).select(F.lit(None).cast("string").alias("station"), "rows", "first_ts", "last_ts", "empty", "stations")
    return per.withColumn("stations", F.lit(None).cast("long")).unionByName(total)


UPSERT_COLUMNS = (
    "station",
    "ts",
    *MEASURES,
    "is_trace",
    "received",
    "source_file",
)


def clean_reports(reports: DataFrame) -> DataFrame:
    """Arriving reports with normalised ids and NaN as NULL; rows without a time are kept (for quarantine)."""
    return reports.select(
        normalize_station("station").alias("station"),
        "ts",
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "is_trace",
        "received",
        "source_file",
    )


def merge_latest(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keyed merge on (station, ts): the row with the greatest ``received`` wins; exact repeats collapse.

    The result does not depend on row order or on how updates are split into batches, and merging
    the same updates again changes nothing.
    """
    both = updates if existing is None else existing.select(*UPSERT_COLUMNS).unionByName(updates.select(*UPSERT_COLUMNS))
    order = [F.col("received"), F.col("source_file"), *[F.col(m) for m in MEASURES], F.col("is_trace")]
    return latest_per_key(both, ["station", "ts"], order)


def latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report of each station and time; rows without a time are left to ``quarantined_reports``."""
    clean = clean_reports(observations(spark, tables_dir))
    return merge_latest(None, clean.where(F.col("ts").isNotNull()))


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Reports that cannot be keyed (no valid time), with the reason."""
    return clean_reports(reports).where(F.col("ts").isNull()).withColumn("reason", F.lit("null_ts"))


def upsert_observations(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge ``updates`` into the observation table at ``table_path`` (Parquet, partitioned by date).

    Only dates touched by the updates are read and rewritten (dynamic partition overwrite). The merged
    rows are checkpointed to the shared checkpoint folder first, so the rewrite never reads the files it
    replaces. Returns the merged rows of the touched dates.
    """
    from stratoflow.session import checkpoint_root

    checkpoint_root(spark)
    keyed = clean_reports(updates).where(F.col("ts").isNotNull()).withColumn("date", F.to_date("ts"))
    existing = stored_table(spark, table_path)
    if existing is not None:
        existing = existing.join(keyed.select("date").distinct(), "date", "left_semi")
    merged = merge_latest(existing, keyed).withColumn("date", F.to_date("ts")).checkpoint(eager=True)
    spread = merged.repartitionByRange("date", "station", "ts")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)
    return merged


def store_reports(reports: DataFrame, store: str) -> None:
    """Merge arriving reports into ``observations`` in ``store`` and add those without a time to ``quarantine``.

    Late reports replace earlier ones of the same station and time. Storing the same reports again changes neither table.
    """
    spark = reports.sparkSession
    upsert_observations(spark, reports, f"{store}/observations")
    unkeyed, known = quarantined_reports(reports).distinct(), published(spark, f"{store}/quarantine")
    publish(unkeyed if known is None else unkeyed.subtract(known), f"{store}/quarantine")


def station_obs_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every arriving report into a keyed observation table and read it back."""
    store, reports = new_table(spark, "observations"), observations(spark, tables_dir)
    store_reports(reports, store)
    return spark.read.schema(clean_reports(reports).schema).parquet(f"{store}/observations").select(*UPSERT_COLUMNS)


# DuckDB statement of the station series every query above starts from.
STATION_SERIES_SQL = """
WITH norm AS (
  SELECT CASE WHEN upper(trim(station)) LIKE 'K%' OR upper(trim(station)) LIKE 'P%'
              THEN upper(trim(station)) ELSE 'K' || upper(trim(station)) END AS station,
         ts,
         CASE WHEN (temperature::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN (dewpoint::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE dewpoint END AS dewpoint,
         CASE WHEN (wind_speed::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN (wind_direction::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE wind_direction END AS wind_direction,
         CASE WHEN (precipitation::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE precipitation END AS precipitation,
         CASE WHEN (pressure::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN (visibility::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE visibility END AS visibility,
         is_trace, received, source_file
  FROM station_obs WHERE ts IS NOT NULL
), series AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received DESC NULLS LAST,
      source_file DESC NULLS LAST, temperature DESC NULLS LAST, dewpoint DESC NULLS LAST,
      wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST, precipitation DESC NULLS LAST,
      pressure DESC NULLS LAST, visibility DESC NULLS LAST, is_trace DESC NULLS LAST) AS rn FROM norm
  ) WHERE rn = 1
)"""

QC_STEP_CHECK_SQL = (
    STATION_SERIES_SQL
    + """, d AS (
  SELECT station, ts, temperature,
         temperature - lag(temperature) OVER (PARTITION BY station ORDER BY ts) AS raw_change
  FROM series
)
SELECT station, ts, temperature,
       CASE WHEN (raw_change::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE raw_change END AS change,
       coalesce(abs(CASE WHEN (raw_change::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE raw_change END) > 10, false) AS flagged
FROM d"""
)

_FILL_SQL = """, p AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts) AS pos FROM series
), nb AS (
  SELECT *,
    last_value(CASE WHEN {v} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa_{v},
    last_value({v} IGNORE NULLS) OVER (PARTITION BY station ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_{v},
    first_value(CASE WHEN {v} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb_{v},
    first_value({v} IGNORE NULLS) OVER (PARTITION BY station ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_{v}
  FROM p
), f AS (
  SELECT *,
    CASE WHEN {v} IS NOT NULL THEN {v}
         WHEN pa_{v} IS NULL THEN NULL
         WHEN pb_{v} IS NULL THEN va_{v}
         WHEN isinf(va_{v}) AND isinf(vb_{v}) THEN CASE WHEN va_{v} = vb_{v} THEN va_{v} END
         WHEN isinf(va_{v}) THEN va_{v}
         WHEN isinf(vb_{v}) THEN vb_{v}
         ELSE (vb_{v} - va_{v}) / (pb_{v} - pa_{v}) * (pos - pa_{v}) + va_{v} END AS {v}_filled
  FROM nb
)"""

GAP_FILL_SQL = (
    STATION_SERIES_SQL
    + _FILL_SQL.format(v="temperature")
    + """
SELECT station, ts, temperature, temperature_filled,
       temperature IS NULL AND temperature_filled IS NOT NULL AS was_filled
FROM f"""
)

QC_MIN_CHECK_SQL = (
    STATION_SERIES_SQL
    + """
SELECT station, ts, precipitation, coalesce(precipitation < 0, false) AS below_min FROM series"""
)

_STEP_FLAGS_SQL = """, s AS (
  SELECT *,
    coalesce(abs(CASE WHEN isnan(temperature - lag(temperature) OVER w) THEN NULL
                      ELSE temperature - lag(temperature) OVER w END) > 10, false) AS temperature_step,
    coalesce(abs(CASE WHEN isnan(pressure - lag(pressure) OVER w) THEN NULL
                      ELSE pressure - lag(pressure) OVER w END) > 10, false) AS pressure_step,
    coalesce(abs(CASE WHEN isnan(wind_speed - lag(wind_speed) OVER w) THEN NULL
                      ELSE wind_speed - lag(wind_speed) OVER w END) > 30, false) AS wind_speed_step,
    coalesce(precipitation < 0, false) AS precipitation_below_min
  FROM series WINDOW w AS (PARTITION BY station ORDER BY ts)
)"""

QC_PASS_RATE_SQL = (
    STATION_SERIES_SQL
    + _STEP_FLAGS_SQL
    + """, c AS (
  SELECT station, count(*) AS total,
         count_if(temperature_step) AS f1, count_if(pressure_step) AS f2,
         count_if(wind_speed_step) AS f3, count_if(precipitation_below_min) AS f4
  FROM s GROUP BY station
), l AS (
  SELECT station, 'step_temperature' AS check_type, total, f1 AS flagged FROM c
  UNION ALL SELECT station, 'step_pressure', total, f2 FROM c
  UNION ALL SELECT station, 'step_wind_speed', total, f3 FROM c
  UNION ALL SELECT station, 'min_precipitation', total, f4 FROM c
)
SELECT station, check_type, total::BIGINT AS total, flagged::BIGINT AS flagged,
       (total - flagged) * 100.0 / total AS pass_rate, flagged = 0 AS passed
FROM l"""
)

STATION_QC_RUN_SQL = (
    STATION_SERIES_SQL
    + _STEP_FLAGS_SQL.replace("FROM series WINDOW", "FROM series_pos WINDOW")
    .replace(", s AS (", ", series_pos AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts) AS pos FROM series), s AS (")
    + """, nb AS (
  SELECT *,
    last_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER a AS pa_t,
    last_value(temperature IGNORE NULLS) OVER a AS va_t,
    first_value(CASE WHEN temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pb_t,
    first_value(temperature IGNORE NULLS) OVER b AS vb_t,
    last_value(CASE WHEN pressure IS NOT NULL THEN pos END IGNORE NULLS) OVER a AS pa_p,
    last_value(pressure IGNORE NULLS) OVER a AS va_p,
    first_value(CASE WHEN pressure IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pb_p,
    first_value(pressure IGNORE NULLS) OVER b AS vb_p,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER a AS pa_w,
    last_value(wind_speed IGNORE NULLS) OVER a AS va_w,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pb_w,
    first_value(wind_speed IGNORE NULLS) OVER b AS vb_w,
    last_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER a AS pa_r,
    last_value(precipitation IGNORE NULLS) OVER a AS va_r,
    first_value(CASE WHEN precipitation IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pb_r,
    first_value(precipitation IGNORE NULLS) OVER b AS vb_r
  FROM s
  WINDOW a AS (PARTITION BY station ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY station ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station, ts,
  {t} AS temperature, temperature_step,
  {p} AS pressure, pressure_step,
  {w} AS wind_speed, wind_speed_step,
  {r} AS precipitation, precipitation_below_min
FROM nb""".format(
        **{
            k: (
                "CASE WHEN {v} IS NOT NULL THEN {v} WHEN pa_{s} IS NULL THEN NULL WHEN pb_{s} IS NULL THEN va_{s} "
                "WHEN isinf(va_{s}) AND isinf(vb_{s}) THEN CASE WHEN va_{s} = vb_{s} THEN va_{s} END "
                "WHEN isinf(va_{s}) THEN va_{s} WHEN isinf(vb_{s}) THEN vb_{s} "
                "ELSE (vb_{s} - va_{s}) / (pb_{s} - pa_{s}) * (pos - pa_{s}) + va_{s} END"
            ).format(v=v, s=k)
            for k, v in (("t", "temperature"), ("p", "pressure"), ("w", "wind_speed"), ("r", "precipitation"))
        }
    )
)

STATION_QC_SUMMARY_SQL = (
    STATION_SERIES_SQL
    + _FILL_SQL.format(v="temperature")
    + """, g AS (
  SELECT *, coalesce(abs(CASE WHEN isnan(temperature - lag(temperature) OVER (PARTITION BY station ORDER BY ts)) THEN NULL
            ELSE temperature - lag(temperature) OVER (PARTITION BY station ORDER BY ts) END) > 10, false) AS step
  FROM f
)
SELECT station, count(*)::BIGINT AS rows, count_if(temperature IS NULL)::BIGINT AS missing,
       count_if(temperature IS NULL AND temperature_filled IS NOT NULL)::BIGINT AS filled,
       count_if(step)::BIGINT AS flagged,
       (count(*) - count_if(step)) * 100.0 / count(*) AS pass_rate
FROM g GROUP BY station"""
)

OBS_PRESSURE_INHG_SQL = (
    STATION_SERIES_SQL
    + """
SELECT station, ts, pressure, pressure * 0.02953 AS pressure_inhg FROM series"""
)

OBS_SUBSET_SQL = (
    STATION_SERIES_SQL
    + """
SELECT station, ts, temperature, pressure FROM series
WHERE (station = 'PHQ7' OR station LIKE 'KA%')
  AND ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""
)

DATASET_SUMMARY_SQL = (
    STATION_SERIES_SQL
    + """, per AS (
  SELECT station, count(*)::BIGINT AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
         NOT bool_or(temperature IS NOT NULL OR dewpoint IS NOT NULL OR wind_speed IS NOT NULL
             OR wind_direction IS NOT NULL OR precipitation IS NOT NULL OR pressure IS NOT NULL
             OR visibility IS NOT NULL) AS empty
  FROM series GROUP BY station
)
SELECT station, rows, first_ts, last_ts, empty, NULL::BIGINT AS stations FROM per
UNION ALL
SELECT NULL, sum(rows)::BIGINT, min(first_ts), max(last_ts), coalesce(bool_and(empty), false), count(*)::BIGINT FROM per"""
)

STATION_OBS_UPSERT_SQL = (
    STATION_SERIES_SQL
    + """
SELECT station, ts, temperature, dewpoint, wind_speed, wind_direction, precipitation, pressure, visibility,
       is_trace, received, source_file FROM series"""
)


def to_metric_units(series_df: DataFrame) -> DataFrame:
    """Station units (F, kt, in, hPa) converted to the units of the QC limits (C, m/s, mm, hPa).
    Columns the input lacks are left out."""
    conversions = {
        "temperature": lambda c: (c - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0),
        "dewpoint": lambda c: (c - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0),
        "wind_speed": lambda c: c * F.lit(1852.0 / 3600.0),
        "precipitation": lambda c: c * F.lit(25.4),
    }
    for name, convert in conversions.items():
        if name in series_df.columns:
            series_df = series_df.withColumn(name, convert(F.col(name)))
    return series_df


def station_unit_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations converted to metric units, then checked against the QC limits in those units:
    step flags for temperature (C), pressure (hPa) and wind speed (m/s), and the precipitation minimum."""
    s = to_metric_units(series(spark, tables_dir)).select("station", "ts", "obs_day", *QC_VARIABLES)
    out = qc_scan(s, step_limits=STEP_LIMITS, fill=[], minimums=MINIMUMS)
    return out.select(
        "station",
        "ts",
        F.col("temperature").alias("temperature_c"),
        "temperature_step",
        F.col("pressure").alias("pressure_hpa"),
        "pressure_step",
        F.col("wind_speed").alias("wind_speed_mps"),
        "wind_speed_step",
        F.col("precipitation").alias("precipitation_mm"),
        "precipitation_below_min",
    )
