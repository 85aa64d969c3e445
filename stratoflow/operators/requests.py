"""Forecast and radar-box requests: coordinate validation and box membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.functions.values import DECIMAL_PATTERN


def _is_decimal(t: Column) -> Column:
    return t.rlike(DECIMAL_PATTERN)


def validate_locations(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` (missing, non_numeric, out_of_range, or NULL when valid), the parsed
    ``lat_value`` / ``lon_value`` of valid rows, and ``bbox_reason`` for radar requests."""
    lat = F.trim(F.col("lat"))
    lon = F.trim(F.col("lon"))
    latv = lat.try_cast("double")
    lonv = lon.try_cast("double")
    missing = lat.isNull() | lon.isNull() | (lat == "") | (lon == "")
    non_numeric = ~(_is_decimal(lat) & _is_decimal(lon))
    out_of_range = (latv < -90) | (latv > 90) | (lonv < -180) | (lonv > 180)
    reason = F.when(missing, "missing").when(non_numeric, "non_numeric").when(out_of_range, "out_of_range")
    parts = F.transform(F.split(F.col("bbox"), ","), lambda p: F.trim(p))
    box_ok = (F.size(parts) == 4) & F.forall(parts, lambda p: _is_decimal(p))
    bbox_reason = F.when(
        F.col("kind") == "radar",
        F.when(F.col("bbox").isNull() | (F.trim(F.col("bbox")) == ""), "missing").when(~box_ok, "bad_box"),
    )
    return requests.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), latv).alias("lat_value"),
        F.when(reason.isNull(), lonv).alias("lon_value"),
        bbox_reason.alias("bbox_reason"),
    )


def radar_boxes(requests: DataFrame) -> DataFrame:
    """Radar requests whose box is four decimal numbers, as (request_id, ts, W, S, E, N)."""
    parts = F.transform(F.split(F.col("bbox"), ","), lambda p: F.trim(p))
    ok = (F.col("kind") == "radar") & (F.size(parts) == 4) & F.forall(parts, lambda p: _is_decimal(p))
    r = requests.where(ok.isNotNull() & ok).withColumn("_p", parts)
    return r.select(
        "request_id",
        "ts",
        F.col("_p")[0].cast("double").alias("w"),
        F.col("_p")[1].cast("double").alias("s"),
        F.col("_p")[2].cast("double").alias("e"),
        F.col("_p")[3].cast("double").alias("n"),
    )


def sites_in_boxes(boxes: DataFrame, sites: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Pairs (request, site) with the site inside the request's box (bounds inclusive).

    A range join without an all-pairs product: boxes are cut down to valid coordinates
    and into whole-degree cells (the whole globe has 64,800), sites are keyed by their cell, and the equi join on
    cell is followed by the exact test.
    """
    on_globe = {c: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col(c))) for c, limit in (("w", 180.0), ("e", 180.0), ("s", 90.0), ("n", 90.0))}
    cells = boxes.where((F.col("w") <= F.col("e")) & (F.col("s") <= F.col("n"))).withColumns(on_globe).select(
        "request_id",
        "ts",
        "w",
        "s",
        "e",
        "n",
        F.explode(F.sequence(F.floor(F.col("s") / cell_deg).cast("long"), F.floor(F.col("n") / cell_deg).cast("long"))).alias("ci"),
    )
    cells = cells.withColumn(
        "cj", F.explode(F.sequence(F.floor(F.col("w") / cell_deg).cast("long"), F.floor(F.col("e") / cell_deg).cast("long")))
    )
    keyed = sites.withColumn("ci", F.floor(F.col("lat") / cell_deg).cast("long")).withColumn(
        "cj", F.floor(F.col("lon") / cell_deg).cast("long")
    )
    j = cells.join(keyed, ["ci", "cj"])
    inside = F.col("lon").between(F.col("w"), F.col("e")) & F.col("lat").between(F.col("s"), F.col("n"))
    return j.where(inside).select("request_id", "ts", "site").distinct()
