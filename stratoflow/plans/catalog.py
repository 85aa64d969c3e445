"""Jobs over archive listings and catalogs: manifests, availability, latest files, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratoflow.operators import catalog as C
from stratoflow.operators.runs import runs
from stratoflow.tables import read_table

# Station report download period, inclusive.
ARCHIVE_START = "2024-03-01"
ARCHIVE_END = "2024-03-07"
KEEP_CYCLES = 3
# The year that backfills and scan downloads are planned for, in UTC.
PLAN_START = "2024-01-01 00:00:00"
PLAN_END = "2024-12-31 23:59:00"


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listing")


def forecast_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_cells").select("model", "cycle_time").distinct()


def forecast_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each forecast cycle needs: one row per cycle and lead hour."""
    return C.cycle_files(forecast_cycles(spark, tables_dir))


def cycle_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cycle is published and which of its files are missing."""
    return C.cycle_availability(C.cycle_files(forecast_cycles(spark, tables_dir)), listing(spark, tables_dir))


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station report downloads for each catalogued station and day of the period."""
    return C.station_days(read_table(spark, tables_dir, "stations"), ARCHIVE_START, ARCHIVE_END)


def latest_band_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last listed CONUS radiance file per satellite, hour and band."""
    return C.latest_band_file(listing(spark, tables_dir))


def latest_scan_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan end time of each day's last CONUS radiance file."""
    return C.latest_scan_time(listing(spark, tables_dir))


def latest_radar_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest complete volume file per radar site and day."""
    return C.latest_radar_volumes(listing(spark, tables_dir), max_files=1)


def filename_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and band parsed from archive file names."""
    return C.filename_fields(listing(spark, tables_dir))


def retention_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored paths to delete so that each source keeps its newest three cycles."""
    return C.retention_plan(listing(spark, tables_dir), KEEP_CYCLES)


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station and radar-site catalog, one row per normalised id."""
    return C.station_catalog(read_table(spark, tables_dir, "stations"))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which forecast cycles of the year were never ingested, why, and can the archive still supply them?"""
    cycles = C.scheduled_cycles(spark, PLAN_START, PLAN_END)
    return C.backfill_plan(cycles, runs(read_table(spark, tables_dir, "ingest_events")), listing(spark, tables_dir))


def scan_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each radar day and satellite hour of the year lie in the archives, and what is its newest file?"""
    return C.scan_fetch_plan(read_table(spark, tables_dir, "stations"), listing(spark, tables_dir), PLAN_START, PLAN_END)


# DuckDB statements of the same results, over views named like the tables.
FORECAST_MANIFEST_SQL = """
WITH c AS (SELECT DISTINCT model, cycle_time FROM grid_cells),
h AS (
  SELECT model, cycle_time, unnest(range(0, CASE model WHEN 'gfs' THEN 385 WHEN 'hrrr' THEN 19 END)) AS forecast_hour
  FROM c WHERE model IN ('gfs', 'hrrr')
)
SELECT model, cycle_time, forecast_hour::INTEGER AS forecast_hour,
  CASE model WHEN 'gfs' THEN '/gfs.' || strftime(cycle_time, '%Y%m%d') || '/' || strftime(cycle_time, '%H') || '/atmos'
             ELSE '/hrrr.' || strftime(cycle_time, '%Y%m%d') || '/' || strftime(cycle_time, '%H') || '/' END AS directory,
  CASE model WHEN 'gfs' THEN 'gfs.t' || strftime(cycle_time, '%H') || 'z.pgrb2.0p25.f' || lpad(forecast_hour::VARCHAR, 3, '0')
             ELSE 'hrrr.t' || strftime(cycle_time, '%H') || 'z.wrfsfcf' || lpad(forecast_hour::VARCHAR, 2, '0') || '.grib2' END AS file_name
FROM h"""

CYCLE_AVAILABILITY_SQL = (
    "WITH m AS ("
    + FORECAST_MANIFEST_SQL
    + """
), l AS (
  SELECT DISTINCT CASE bucket WHEN 'wx-archive-gfs' THEN 'gfs' ELSE 'hrrr' END AS model,
         split_part(path, '/', 1) AS first, string_split(path, '/')[-1] AS file_name
  FROM object_listing WHERE bucket IN ('wx-archive-gfs', 'wx-archive-hrrr')
), j AS (
  SELECT m.*, l.model IS NOT NULL AS present FROM m
  LEFT JOIN l ON l.model = m.model AND l.first = m.model || '.' || strftime(m.cycle_time, '%Y%m%d') AND l.file_name = m.file_name
)
SELECT model, cycle_time, coalesce(bool_or(forecast_hour = 0 AND present), false) AS available,
       count_if(NOT present)::BIGINT AS missing,
       coalesce(list_sort(list(forecast_hour) FILTER (WHERE NOT present)), []::INTEGER[]) AS missing_hours
FROM j GROUP BY model, cycle_time"""
)

ARCHIVE_MANIFEST_SQL = """
WITH s AS (
  SELECT DISTINCT CASE WHEN upper(trim(station)) LIKE 'K%' OR upper(trim(station)) LIKE 'P%'
         THEN upper(trim(station)) ELSE 'K' || upper(trim(station)) END AS station
  FROM stations WHERE network = 'ASOS'
), d AS (SELECT station, unnest(range(DATE '2024-03-01', DATE '2024-03-08', INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT station, day, station || '_' || strftime(day, '%Y%m%d') || '_' || strftime(day + 1, '%Y%m%d') || '.csv' AS file_name,
       strftime(day, '%Y/%m/%d') || '/' || station AS prefix
FROM d"""

_GOES_SQL = """
WITH g AS (
  SELECT CASE bucket WHEN 'wx-archive-goes16' THEN 'goes16' ELSE 'goes18' END AS satellite, path,
         string_split(path, '/')[-1] AS name,
         try_strptime(split_part(path, '/', 2) || split_part(path, '/', 3) || split_part(path, '/', 4), '%Y%j%H') AS hour_start,
         try_strptime(split_part(path, '/', 2) || split_part(path, '/', 3), '%Y%j')::DATE AS day
  FROM object_listing WHERE bucket IN ('wx-archive-goes16', 'wx-archive-goes18') AND starts_with(path, 'ABI-L1b-RadC/')
)"""

LATEST_BAND_FILE_SQL = (
    _GOES_SQL
    + """
SELECT satellite, hour_start::TIMESTAMPTZ AS hour_start, regexp_extract(name, '-M6C(\\d{2})', 1)::INTEGER AS band, max(path) AS file
FROM g WHERE regexp_extract(name, '-M6C(\\d{2})', 1) <> '' GROUP BY 1, 2, 3"""
)

LATEST_SCAN_TIME_SQL = (
    _GOES_SQL
    + """, l AS (SELECT satellite, day, max(path) AS path FROM g GROUP BY 1, 2)
SELECT satellite, day, try_strptime(regexp_extract(string_split(path, '/')[-1], '_e(\\d{13})', 1), '%Y%j%H%M%S')::TIMESTAMPTZ AS scan_end
FROM l"""
)

LATEST_RADAR_VOLUMES_SQL = """
WITH f AS (
  SELECT DISTINCT split_part(path, '/', 4) AS site,
         try_strptime(split_part(path, '/', 1) || '-' || split_part(path, '/', 2) || '-' || split_part(path, '/', 3), '%Y-%m-%d')::DATE AS day,
         split_part(path, '/', 5) AS name, path
  FROM object_listing WHERE bucket = 'wx-archive-nexrad' AND len(string_split(path, '/')) = 5
)
SELECT site, day, arg_max(path, name) AS path FROM f WHERE name LIKE '%\\_V06' ESCAPE '\\' OR name LIKE '%\\_V03' ESCAPE '\\'
GROUP BY site, day"""

FILENAME_FIELDS_SQL = """
WITH f AS (SELECT DISTINCT bucket, path, string_split(path, '/')[-1] AS name FROM object_listing)
SELECT bucket, path,
  CASE WHEN bucket = 'wx-archive-asos' THEN CASE WHEN contains(name, '_') THEN split_part(name, '_', 1) ELSE 'UNKNOWN' END END AS station,
  CASE WHEN starts_with(bucket, 'wx-archive-goes') THEN coalesce(nullif(regexp_extract(name, 'C(\\d{2})', 1), '')::INTEGER, 0) END AS band
FROM f"""

RETENTION_PLAN_SQL = """
WITH p AS (
  SELECT DISTINCT split_part(path, '/', 1) AS source,
    CASE WHEN list_position(list_transform(string_split(path, '/'), lambda s: s LIKE '%.zarr'), true) > 0
         THEN array_to_string(string_split(path, '/')[1:list_position(list_transform(string_split(path, '/'), lambda s: s LIKE '%.zarr'), true)], '/')
         ELSE array_to_string(string_split(path, '/')[1:5], '/') END AS cycle_key,
    path
  FROM object_listing WHERE bucket = 'wx-store'
), k AS (
  SELECT source, cycle_key, row_number() OVER (PARTITION BY source ORDER BY cycle_key DESC) AS rk
  FROM (SELECT DISTINCT source, cycle_key FROM p)
)
SELECT p.source, p.cycle_key, p.path FROM p JOIN k USING (source, cycle_key) WHERE k.rk > 3"""

STATION_CATALOG_SQL = """
WITH s AS (
  SELECT *, CASE WHEN network = 'ASOS' THEN
      CASE WHEN upper(trim(station)) LIKE 'K%' OR upper(trim(station)) LIKE 'P%' THEN upper(trim(station))
           ELSE 'K' || upper(trim(station)) END
    ELSE upper(trim(station)) END AS id
  FROM stations
)
SELECT id, count(*)::BIGINT AS listings, list_sort(list(DISTINCT network)) AS networks,
  coalesce(regexp_full_match(id, '[A-Z0-9]{4}'), false) AS valid,
  arg_max(name, (NOT (lat = 0 AND lon = 0), name, lat, lon)) FILTER (WHERE lat IS NOT NULL) AS name,
  arg_max(lat, (NOT (lat = 0 AND lon = 0), name, lat, lon)) FILTER (WHERE lat IS NOT NULL) AS lat,
  arg_max(lon, (NOT (lat = 0 AND lon = 0), name, lat, lon)) FILTER (WHERE lat IS NOT NULL) AS lon
FROM s GROUP BY id"""

BACKFILL_PLAN_SQL = """
WITH c AS (
  SELECT 'gfs' AS source, unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:00:00+00', INTERVAL 6 HOUR)) AS cycle_time
  UNION ALL
  SELECT 'hrrr', unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:00:00+00', INTERVAL 1 HOUR))
), r AS (SELECT DISTINCT ON (seq) * FROM ingest_events WHERE stage = 'run'),
t AS (
  SELECT source, cycle_time, count(*) AS attempts, arg_max({'error': error}, (ts, seq)).error AS last_error, bool_or(success) AS ingested
  FROM r GROUP BY ALL
), open_cycles AS (
  SELECT c.*, coalesce(attempts, 0)::BIGINT AS attempts, last_error
  FROM c LEFT JOIN t USING (source, cycle_time) WHERE NOT coalesce(ingested, false)
), listed AS (
  SELECT DISTINCT source, cycle_time, hour FROM (
    SELECT 'gfs' AS source, strptime(regexp_extract(path, '^gfs\\.(\\d{8})/', 1) || regexp_extract(path, '/gfs\\.t(\\d\\d)z[^/]*$', 1) || '+00', '%Y%m%d%H%z') AS cycle_time,
           regexp_extract(path, '\\.f(\\d{3})$', 1)::INTEGER AS hour
    FROM object_listing WHERE bucket = 'wx-archive-gfs' AND regexp_matches(path, '^gfs\\.\\d{8}/(.*/)?gfs\\.t\\d\\dz\\.pgrb2\\.0p25\\.f\\d{3}$')
    UNION ALL
    SELECT 'hrrr', strptime(regexp_extract(path, '^hrrr\\.(\\d{8})/', 1) || regexp_extract(path, '/hrrr\\.t(\\d\\d)z[^/]*$', 1) || '+00', '%Y%m%d%H%z'),
           regexp_extract(path, 'wrfsfcf(\\d\\d)\\.grib2$', 1)::INTEGER
    FROM object_listing WHERE bucket = 'wx-archive-hrrr' AND regexp_matches(path, '^hrrr\\.\\d{8}/(.*/)?hrrr\\.t\\d\\dz\\.wrfsfcf\\d\\d\\.grib2$')
  ) WHERE hour <= CASE source WHEN 'gfs' THEN 384 ELSE 18 END
)
SELECT o.source, o.cycle_time, any_value(attempts) AS attempts, any_value(last_error) AS last_error,
       coalesce(bool_or(hour = 0), false) AS recoverable, count(hour)::BIGINT AS files_listed
FROM open_cycles o LEFT JOIN listed l ON l.source = o.source AND l.cycle_time = o.cycle_time GROUP BY o.source, o.cycle_time"""

SCAN_FETCH_PLAN_SQL = """
WITH sites AS (
  SELECT DISTINCT CASE WHEN upper(trim(station)) LIKE 'K%' OR upper(trim(station)) LIKE 'P%' THEN upper(trim(station))
                       ELSE 'K' || upper(trim(station)) END AS target
  FROM stations WHERE network = 'NEXRAD'
), days AS (
  SELECT target, unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 00:00:00+00', INTERVAL 1 DAY)) AS period FROM sites
), hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:00:00+00', INTERVAL 1 HOUR)) AS period
), plan AS (
  SELECT 'nexrad' AS source, target, NULL::INTEGER AS band, period, 'wx-archive-nexrad/' || strftime(period, '%Y/%m/%d') || '/' || target AS prefix FROM days
  UNION ALL
  SELECT 'goes', satellite, band::INTEGER, period, 'wx-archive-' || satellite || '/ABI-L1b-RadC/' || strftime(period, '%Y/%j/%H')
  FROM hours, (VALUES ('goes16'), ('goes18')) AS s(satellite), range(1, 17) AS b(band)
), files AS (
  SELECT regexp_replace(bucket || '/' || path, '/[^/]*$', '') AS prefix, string_split(path, '/')[-1] AS name, path FROM object_listing
)
SELECT source, target, band, period, p.prefix, max(path) AS file
FROM plan p LEFT JOIN files f ON f.prefix = p.prefix AND
  CASE source WHEN 'nexrad' THEN suffix(name, '_V06') OR suffix(name, '_V03') ELSE contains(name, '-M6C' || lpad(band::VARCHAR, 2, '0')) END
GROUP BY ALL"""
