"""Jobs over decoded forecast grids: subsets, display units, daily summaries and cycle ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators import grids as G
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table

# The subset request: a box around the prime meridian (W, E, S, N), variables and lead hours.
SUBSET_BOX = (-3.0, 1.0, 48.0, 51.0)
SUBSET_VARIABLES = ("TMP", "UGRD")
SUBSET_HOURS = (0, 48)

# Hour-0 file whose presence in the archive listing makes a cycle available.
GFS_HOUR0 = r"^gfs\.(\d{8})/(\d{2})/atmos/gfs\.t(\d{2})z\.pgrb2\.0p25\.f000$"
HRRR_HOUR0 = r"^hrrr\.(\d{8})/conus/hrrr\.t(\d{2})z\.wrfsfcf00\.grib2$"


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_cells")


def grid_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A box crossing longitude 0, two variables and the first two days of GFS lead hours."""
    cells = G.subset(grid_cells(spark, tables_dir), "gfs", SUBSET_VARIABLES, SUBSET_HOURS, SUBSET_BOX)
    return cells.select(
        "cycle_time", "forecast_hour", "variable", "level", "row", "col", "lat", G.lon_180(F.col("lon")).alias("lon_180"), "value"
    )


def grid_display_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast temperatures in C and F, wind components in knots and mph."""
    return G.display_units(G.distinct_cells(grid_cells(spark, tables_dir)))


def grid_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast cell and valid day: 2 m high and low and the share of wet hours."""
    return G.daily_summary(G.distinct_cells(grid_cells(spark, tables_dir)))


def available_cycles(listing: DataFrame, bucket: str, pattern: str) -> DataFrame:
    """Cycle times whose hour-0 file the archive lists (date and hour from the path must agree)."""
    p = F.col("path")
    day = F.regexp_extract(p, pattern, 1)
    hh = F.regexp_extract(p, pattern, 2)
    hh_name = F.regexp_extract(p, pattern, 3) if pattern.count("(") >= 3 else hh
    ok = listing.where((F.col("bucket") == bucket) & p.rlike(pattern)).where(hh == hh_name)
    return ok.select(F.to_timestamp(F.concat(day, hh), "yyyyMMddHH").alias("cycle_time")).distinct()


def _cycle_ingest(spark, tables_dir, model, bucket, pattern, variables, hours, box, levels, tile) -> DataFrame:
    listing = read_table(spark, tables_dir, "object_listing")
    avail = available_cycles(listing, bucket, pattern)
    cells = G.subset(grid_cells(spark, tables_dir), model, variables, hours, box, levels)
    cells = cells.join(avail, "cycle_time", "left_semi")
    return G.with_tiles(cells, tile).select(
        "cycle_time", "forecast_hour", "valid_time", "variable", "level", "row", "col", "lat", "lon", "value", "tile_row", "tile_col"
    )


def gfs_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every available GFS cycle with the configured variables, levels and hours, tiled."""
    return _cycle_ingest(
        spark, tables_dir, "gfs", "wx-archive-gfs", GFS_HOUR0, G.GFS_VARIABLES, G.GFS_HOURS, None, G.gfs_levels(), G.GFS_TILE
    )


def hrrr_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every available HRRR cycle inside the CONUS box, tiled."""
    w, e, s, n = G.CONUS_BOX
    return _cycle_ingest(
        spark, tables_dir, "hrrr", "wx-archive-hrrr", HRRR_HOUR0, G.HRRR_VARIABLES, G.HRRR_HOURS, (w, e, s, n), None, G.HRRR_TILE
    )


def cycle_outcomes(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    """One ingest outcome per cycle of ``model`` in the grids: success when its hour-0 file is listed."""
    bucket, pattern = {"gfs": ("wx-archive-gfs", GFS_HOUR0), "hrrr": ("wx-archive-hrrr", HRRR_HOUR0)}[model]
    avail = available_cycles(read_table(spark, tables_dir, "object_listing"), bucket, pattern).withColumn("_ok", F.lit(True))
    cycles = grid_cells(spark, tables_dir).where(F.col("model") == model).select("cycle_time").distinct()
    j = cycles.join(avail, "cycle_time", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    return j.select(
        F.lit(model).alias("source"),
        "cycle_time",
        ok.alias("success"),
        F.when(~ok, F.lit("cycle not available")).alias("error"),
    )


def ingest_cycles(spark: SparkSession, tables_dir: str, model: str, store: str) -> None:
    """Store every available cycle of ``model`` and an outcome row for each cycle, available or not.

    ``store`` receives the tables ``cells``, in which a cycle replaces its earlier copy, and ``outcomes``.
    """
    cells = {"gfs": gfs_cells, "hrrr": hrrr_cells}[model](spark, tables_dir)
    cycle = F.date_format("cycle_time", "yyyyMMddHH")
    publish(cells, f"{store}/cells", cycle, sort=("variable", "tile_row", "tile_col", "forecast_hour", "level"), within=("variable",))
    publish(cycle_outcomes(spark, tables_dir, model), f"{store}/outcomes", cycle)


def gfs_cycle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the available GFS cycles and read their cells back."""
    store = new_table(spark, "gfs")
    ingest_cycles(spark, tables_dir, "gfs", store)
    return published(spark, f"{store}/cells")


def hrrr_cycle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the available HRRR cycles and read their cells back."""
    store = new_table(spark, "hrrr")
    ingest_cycles(spark, tables_dir, "hrrr", store)
    return published(spark, f"{store}/cells")


# DuckDB statements of the same results, over views named like the tables.
_CELLS_SQL = """
WITH cells AS (
  SELECT DISTINCT ON (model, cycle_time, forecast_hour, variable, level, row, col)
    model, cycle_time, forecast_hour, valid_time, variable, level, row, col, lat, lon,
    CASE WHEN (value::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE value END AS value
  FROM grid_cells
)"""

GRID_SUBSET_SQL = (
    _CELLS_SQL
    + """, s AS (SELECT *, ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS lon_180 FROM cells)
SELECT cycle_time, forecast_hour, variable, level, row, col, lat, lon_180, value FROM s
WHERE model = 'gfs' AND variable IN ('TMP', 'UGRD') AND forecast_hour BETWEEN 0 AND 48
  AND lat BETWEEN 48 AND 51 AND lon_180 BETWEEN -3 AND 1"""
)

GRID_DISPLAY_UNITS_SQL = (
    _CELLS_SQL
    + """
SELECT model, cycle_time, forecast_hour, variable, level, row, col,
  CASE WHEN variable IN ('TMP', 'DPT') THEN value - 273.15 END AS value_c,
  CASE WHEN variable IN ('TMP', 'DPT') THEN (value - 273.15) * 9 / 5 + 32 END AS value_f,
  CASE WHEN variable IN ('UGRD', 'VGRD') THEN value * 1.94384 END AS knots,
  CASE WHEN variable IN ('UGRD', 'VGRD') THEN value * 2.23694 END AS mph
FROM cells"""
)

GRID_DAILY_SUMMARY_SQL = (
    _CELLS_SQL
    + """, r AS (
  SELECT *, (valid_time AT TIME ZONE 'UTC')::DATE AS day,
    variable = 'TMP' AND level = '2 m above ground' AS t2, variable = 'APCP' AND level = 'surface' AS rain
  FROM cells WHERE (variable = 'TMP' AND level = '2 m above ground') OR (variable = 'APCP' AND level = 'surface')
), g AS (
  SELECT model, cycle_time, row, col, day,
    max(value) FILTER (WHERE t2) AS high, min(value) FILTER (WHERE t2) AS low,
    count(DISTINCT forecast_hour) FILTER (WHERE rain AND value > 0) AS wet,
    count(DISTINCT forecast_hour) FILTER (WHERE rain AND value IS NOT NULL) AS rainy
  FROM r GROUP BY ALL
)
SELECT model, cycle_time, row, col, day, high, low, CASE WHEN rainy > 0 THEN wet / rainy END AS wet_share FROM g"""
)

GFS_CYCLE_INGEST_SQL = (
    _CELLS_SQL
    + """, avail AS (
  SELECT DISTINCT strptime(regexp_extract(path, '^gfs\\.(\\d{8})/', 1) || regexp_extract(path, '^gfs\\.\\d{8}/(\\d{2})/', 1), '%Y%m%d%H')::TIMESTAMPTZ AS cycle_time
  FROM object_listing WHERE bucket = 'wx-archive-gfs'
    AND regexp_full_match(path, 'gfs\\.\\d{8}/\\d{2}/atmos/gfs\\.t\\d{2}z\\.pgrb2\\.0p25\\.f000')
    AND regexp_extract(path, '^gfs\\.\\d{8}/(\\d{2})/', 1) = regexp_extract(path, 'gfs\\.t(\\d{2})z', 1)
)
SELECT cycle_time, forecast_hour, valid_time, variable, level, row, col, lat, lon, value,
       (row // 180)::INTEGER AS tile_row, (col // 360)::INTEGER AS tile_col
FROM cells WHERE model = 'gfs' AND cycle_time IN (SELECT cycle_time FROM avail)
  AND variable IN ('TMP', 'UGRD', 'VGRD', 'PRATE', 'APCP') AND forecast_hour BETWEEN 0 AND 384
  AND level IN ('1000 mb', '925 mb', '850 mb', '700 mb', '500 mb', '300 mb', '250 mb', '200 mb', '100 mb', '50 mb', '10 mb',
                'surface', '2 m above ground', '10 m above ground')"""
)

HRRR_CYCLE_INGEST_SQL = (
    _CELLS_SQL
    + """, avail AS (
  SELECT DISTINCT strptime(regexp_extract(path, '^hrrr\\.(\\d{8})/', 1) || regexp_extract(path, 'hrrr\\.t(\\d{2})z', 1), '%Y%m%d%H')::TIMESTAMPTZ AS cycle_time
  FROM object_listing WHERE bucket = 'wx-archive-hrrr'
    AND regexp_full_match(path, 'hrrr\\.\\d{8}/conus/hrrr\\.t\\d{2}z\\.wrfsfcf00\\.grib2')
)
SELECT cycle_time, forecast_hour, valid_time, variable, level, row, col, lat, lon, value,
       (row // 200)::INTEGER AS tile_row, (col // 200)::INTEGER AS tile_col
FROM cells WHERE model = 'hrrr' AND cycle_time IN (SELECT cycle_time FROM avail)
  AND variable IN ('TMP', 'DPT', 'UGRD', 'VGRD', 'REFC', 'APCP') AND forecast_hour BETWEEN 0 AND 18
  AND lon BETWEEN -130 AND -60 AND lat BETWEEN 20 AND 55"""
)
