"""Jobs over decoded radar volumes: summaries, gridding to the site plane, box queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators import radar as RD
from stratoflow.operators.requests import radar_boxes, sites_in_boxes
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table


def gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "radar_gates")


def radar_scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per volume: gates, echoes, reflectivity range, farthest gate, elevation angles."""
    return RD.scan_summary(gates(spark, tables_dir))


def radar_gridding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each volume's gates mapped onto a 1000 x 1000 plane of +/-230 km at 1000 m height."""
    return RD.grid_volumes(gates(spark, tables_dir))


def ingest_volumes(gates: DataFrame, store: str, tile: int = 250) -> None:
    """Grid every volume and store it in tiles of ``tile`` cells a side, with an outcome row for each volume.

    ``store`` receives the tables ``grids`` and ``outcomes``; a volume replaces its earlier copy in both. An outcome tells
    the extent that the volume's cells cover; a volume without any has failed.
    """
    volume = F.concat_ws("-", "station", F.date_format("scan_time", "yyyyMMdd-HHmmss"))
    tiles = {name: F.floor(F.col(side) / tile).cast("int") for name, side in (("tile_row", "row"), ("tile_col", "col"))}
    publish(RD.grid_volumes(gates).withColumns(tiles), f"{store}/grids", volume, sort=("tile_row", "tile_col", "row", "col"))
    extents = RD.volume_extents(published(gates.sparkSession, f"{store}/grids"))
    outcomes = gates.select("station", "scan_time").distinct().join(extents, ["station", "scan_time"], "left")
    outcomes = outcomes.withColumns({"source": F.lit("nexrad"), "success": F.col("cells").isNotNull(), "cells": F.coalesce("cells", F.lit(0))})
    publish(outcomes, f"{store}/outcomes", volume)


def nexrad_volume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the radar volumes' grids and read them back."""
    store = new_table(spark, "nexrad")
    ingest_volumes(gates(spark, tables_dir), store)
    return published(spark, f"{store}/grids").drop("tile_row", "tile_col")


def answer_boxes(requests: DataFrame, gates: DataFrame, stations: DataFrame) -> DataFrame:
    """Per valid radar-box request, how many sites lie in the box and the reflectivity range of their latest scans."""
    boxes = radar_boxes(requests)
    sites = stations.where((F.col("network") == "NEXRAD") & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.upper(F.trim("station")).alias("site"), "lat", "lon"
    )
    pairs = sites_in_boxes(boxes, sites)
    g = gates.withColumn("station", F.upper(F.trim("station")))
    latest = RD.latest_volume_as_of(pairs, RD.scan_summary(g))
    per = latest.groupBy("request_id").agg(
        F.count_distinct("site").alias("sites"),
        F.min(F.col("last")["min_reflectivity"]).alias("min_reflectivity"),
        F.max(F.col("last")["max_reflectivity"]).alias("max_reflectivity"),
    )
    out = boxes.select("request_id").join(per, "request_id", "left")
    return out.select("request_id", F.coalesce("sites", F.lit(0)).alias("sites"), "min_reflectivity", "max_reflectivity")


def radar_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What do the latest scans show in each requested box?"""
    requests, stations = (read_table(spark, tables_dir, name) for name in ("forecast_requests", "stations"))
    return answer_boxes(requests, gates(spark, tables_dir), stations)


def radar_mosaic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did all radar sites together see over the country, hour by hour?"""
    return RD.composite_map(gates(spark, tables_dir), read_table(spark, tables_dir, "stations"))


# DuckDB statements of the same results, over views named like the tables.
RADAR_SCAN_SUMMARY_SQL = """
SELECT station, scan_time, count(*)::BIGINT AS gates, count(reflectivity)::BIGINT AS echoes,
       min(reflectivity) AS min_reflectivity, max(reflectivity) AS max_reflectivity, max(range_m) AS max_range_m,
       list_sort(list(DISTINCT elevation_deg)) AS elevations
FROM radar_gates GROUP BY station, scan_time"""

_R = "(4.0::DOUBLE / 3.0::DOUBLE * 6371000.0::DOUBLE)"
_SP = "(460000.0::DOUBLE / 999.0::DOUBLE)"

RADAR_GRIDDING_SQL = f"""
WITH p AS (
  SELECT *, sqrt(range_m * range_m + {_R} * {_R} + 2.0 * range_m * {_R} * sin(radians(elevation_deg))) - {_R} AS z
  FROM radar_gates
), q AS (
  SELECT *, {_R} * asin(range_m * cos(radians(elevation_deg)) / ({_R} + z)) AS s FROM p
), xy AS (
  SELECT station, scan_time, reflectivity, velocity, spectrum_width, z,
         s * sin(radians(azimuth_deg)) AS x, s * cos(radians(azimuth_deg)) AS y
  FROM q WHERE abs(z - 1000.0) < 2000.0
), c AS (
  SELECT *, unnest(range(greatest(ceil((x - 2000.0 + 230000.0) / {_SP}), 0)::BIGINT,
                         least(floor((x + 2000.0 + 230000.0) / {_SP}), 999)::BIGINT + 1)) AS col FROM xy
), rc AS (
  SELECT *, unnest(range(greatest(ceil((y - 2000.0 + 230000.0) / {_SP}), 0)::BIGINT,
                         least(floor((y + 2000.0 + 230000.0) / {_SP}), 999)::BIGINT + 1)) AS row FROM c
), d AS (
  SELECT *, (x - (-230000.0 + col * {_SP})) ^ 2 + (y - (-230000.0 + row * {_SP})) ^ 2 + (z - 1000.0) ^ 2 AS d2 FROM rc
), w AS (SELECT *, exp(-4.0 * d2 / 4000000.0) AS wt FROM d WHERE d2 < 4000000.0),
agg AS (
  SELECT station, scan_time, row::INTEGER AS row, col::INTEGER AS col,
    -230000.0 + col * {_SP} AS x_m, -230000.0 + row * {_SP} AS y_m,
    sum(wt * reflectivity) FILTER (WHERE reflectivity IS NOT NULL) / sum(wt) FILTER (WHERE reflectivity IS NOT NULL) AS reflectivity,
    sum(wt * velocity) FILTER (WHERE velocity IS NOT NULL) / sum(wt) FILTER (WHERE velocity IS NOT NULL) AS radial_velocity,
    sum(wt * spectrum_width) FILTER (WHERE spectrum_width IS NOT NULL) / sum(wt) FILTER (WHERE spectrum_width IS NOT NULL) AS spectrum_width
  FROM w GROUP BY ALL
)
SELECT * FROM agg WHERE reflectivity IS NOT NULL OR radial_velocity IS NOT NULL OR spectrum_width IS NOT NULL"""

NEXRAD_VOLUME_INGEST_SQL = RADAR_GRIDDING_SQL

RADAR_REGION_SUMMARY_SQL = """
WITH b AS (
  SELECT request_id, ts, list_transform(string_split(bbox, ','), lambda p: trim(p)) AS parts
  FROM forecast_requests WHERE kind = 'radar' AND bbox IS NOT NULL
), ok AS (
  SELECT request_id, ts, parts[1]::DOUBLE AS w, parts[2]::DOUBLE AS s, parts[3]::DOUBLE AS e, parts[4]::DOUBLE AS n
  FROM b WHERE len(parts) = 4
    AND list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))
), sites AS (
  SELECT DISTINCT upper(trim(station)) AS site, lat, lon FROM stations
  WHERE network = 'NEXRAD' AND lat IS NOT NULL AND lon IS NOT NULL
), pairs AS (
  SELECT DISTINCT ok.request_id, ok.ts, sites.site FROM ok JOIN sites
    ON sites.lon BETWEEN ok.w AND ok.e AND sites.lat BETWEEN ok.s AND ok.n
), vols AS (
  SELECT upper(trim(station)) AS site, scan_time, min(reflectivity) AS mn, max(reflectivity) AS mx
  FROM radar_gates GROUP BY ALL
), latest AS (
  SELECT p.request_id, p.site, arg_max(v.mn, v.scan_time) AS mn, arg_max(v.mx, v.scan_time) AS mx
  FROM pairs p LEFT JOIN vols v ON v.site = p.site AND v.scan_time <= p.ts GROUP BY ALL
), per AS (
  SELECT request_id, count(DISTINCT site) AS sites, min(mn) AS min_reflectivity, max(mx) AS max_reflectivity
  FROM latest GROUP BY request_id
)
SELECT ok.request_id, coalesce(per.sites, 0)::BIGINT AS sites, per.min_reflectivity, per.max_reflectivity
FROM ok LEFT JOIN per USING (request_id)"""

RADAR_MOSAIC_SQL = f"""
WITH sites AS (
  SELECT upper(trim(station)) AS site, any_value(lat) AS lat, any_value(lon) AS lon FROM stations
  WHERE network = 'NEXRAD' AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
  GROUP BY 1 HAVING count(DISTINCT (lat, lon)) = 1
), p AS (
  SELECT *, sqrt(range_m * range_m + {_R} * {_R} + 2.0 * range_m * {_R} * sin(radians(elevation_deg))) - {_R} AS z FROM radar_gates
  WHERE reflectivity IS NOT NULL AND reflectivity::VARCHAR NOT IN ('nan', '-nan')
), g AS (
  SELECT s.site, scan_time, reflectivity, radians(lat) AS a, lon, radians(azimuth_deg) AS b,
         {_R} * asin(range_m * cos(radians(elevation_deg)) / ({_R} + z)) / 6371000.0 AS d
  FROM p JOIN sites s ON s.site = upper(trim(p.station))
), q AS (
  SELECT *, asin(sin(a) * cos(d) + cos(a) * sin(d) * cos(b)) AS lat2 FROM g
), e AS (
  SELECT *, lon + degrees(atan2(sin(b) * sin(d) * cos(a), cos(d) - sin(a) * sin(lat2))) AS lon2 FROM q
)
SELECT date_trunc('hour', scan_time) AS hour, floor(20 * degrees(lat2))::INTEGER AS lat_cell,
       floor(20 * (lon2 - 360 * floor((lon2 + 180) / 360)))::INTEGER AS lon_cell,
       max(reflectivity) AS reflectivity, count(DISTINCT site)::BIGINT AS sites
FROM e GROUP BY ALL"""
