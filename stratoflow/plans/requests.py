"""Jobs over point-forecast and radar-box requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators.requests import validate_locations
from stratoflow.plans.forecasts import answer_points
from stratoflow.plans.radar import answer_boxes
from stratoflow.tables import read_table


def location_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's coordinates and radar box: valid, or the reason for rejection."""
    v = validate_locations(read_table(spark, tables_dir, "forecast_requests"))
    return v.select("request_id", "reason", "lat_value", "lon_value", "bbox_reason")


def serve_requests(requests: DataFrame, cells: DataFrame, gates: DataFrame, stations: DataFrame) -> DataFrame:
    """An answer to every request, whatever it asks for: one row each.

    ``status`` is ``rejected`` with the ``reason``, ``no_data`` where nothing stored covers the place and time, or ``ok``. A point
    request has a ``forecast``: an array by hour, whose first item stands for current conditions. A radar box has a
    ``radar`` struct with its sites and the reflectivity range of their latest scans. A request of another kind is rejected.
    """
    kind = F.col("kind")
    refused = F.when(kind == "forecast", F.col("reason")).when(kind == "radar", F.col("bbox_reason")).otherwise("unknown_kind")
    asked = validate_locations(requests).select("request_id", "ts", "kind", "location", refused.alias("reason"))
    hours = answer_points(requests, cells)
    told = [c for c in hours.columns if c not in ("request_id", "location", "lat", "lon")]
    forecasts = hours.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(*told))).alias("forecast"), F.bool_or(F.col("temperature_f").isNotNull()).alias("forecast_known")
    )
    regions = answer_boxes(requests, gates, stations)
    regions = regions.select("request_id", F.struct(*(c for c in regions.columns if c != "request_id")).alias("radar"))
    known = F.coalesce("forecast_known", F.col("radar.max_reflectivity").isNotNull(), F.lit(False))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(known, "ok").otherwise("no_data")
    answered = asked.join(forecasts, "request_id", "left").join(regions, "request_id", "left")
    return answered.select("request_id", "ts", "kind", "location", status.alias("status"), "reason", "forecast", "radar")


def forecast_request_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would the weather service answer to each point and radar-box request?"""
    return serve_requests(*(read_table(spark, tables_dir, name) for name in ("served_requests", "served_cells", "radar_gates", "stations")))


# DuckDB statement of the same result, over views named like the tables.
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

LOCATION_VALIDATE_SQL = f"""
WITH r AS (
  SELECT *, trim(lat) AS la, trim(lon) AS lo,
         list_transform(string_split(bbox, ','), lambda p: trim(p)) AS parts
  FROM forecast_requests
), c AS (
  SELECT *,
    CASE WHEN la IS NULL OR lo IS NULL OR la = '' OR lo = '' THEN 'missing'
         WHEN NOT (regexp_full_match(la, {_DEC}) AND regexp_full_match(lo, {_DEC})) THEN 'non_numeric'
         WHEN la::DOUBLE < -90 OR la::DOUBLE > 90 OR lo::DOUBLE < -180 OR lo::DOUBLE > 180 THEN 'out_of_range' END AS reason
  FROM r
)
SELECT request_id, reason,
  CASE WHEN reason IS NULL THEN la::DOUBLE END AS lat_value,
  CASE WHEN reason IS NULL THEN lo::DOUBLE END AS lon_value,
  CASE WHEN kind = 'radar' THEN
    CASE WHEN bbox IS NULL OR trim(bbox) = '' THEN 'missing'
         WHEN NOT (len(parts) = 4 AND list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, {_DEC})))) THEN 'bad_box' END
  END AS bbox_reason
FROM c"""
