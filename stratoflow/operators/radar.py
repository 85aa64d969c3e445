"""Radar volumes: per-volume summaries, polar-to-Cartesian gridding and box queries.

Gridding is a distance join without a cross product: each gate is sent only to the plane cells
within the radius of influence around it (a bounded fan-out), and one ``groupBy`` per cell sums the
weighted values. Partial aggregation combines gates of a task that land in the same cell before the
shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.operators.series import series_scan

EARTH_RADIUS_M = 6371000.0
EFFECTIVE_RADIUS_M = 4.0 / 3.0 * EARTH_RADIUS_M

# Output plane: height, half extent and cells per side; radius of influence for the weights.
PLANE_HEIGHT_M = 1000.0
PLANE_EXTENT_M = 230000.0
PLANE_CELLS = 1000
ROI_M = 2000.0

FIELDS = (("reflectivity", "reflectivity"), ("velocity", "radial_velocity"), ("spectrum_width", "spectrum_width"))


def gate_positions(gates: DataFrame) -> DataFrame:
    """Adds gate height ``z`` and plane coordinates ``x``, ``y`` (metres) by the 4/3-earth beam model."""
    r = F.col("range_m")
    el = F.radians("elevation_deg")
    az = F.radians("azimuth_deg")
    R = F.lit(EFFECTIVE_RADIUS_M)
    z = F.sqrt(r * r + R * R + F.lit(2.0) * r * R * F.sin(el)) - R
    s = R * F.asin(r * F.cos(el) / (R + z))
    return gates.withColumn("z", z).withColumn("x", s * F.sin(az)).withColumn("y", s * F.cos(az))


def grid_volumes(
    gates: DataFrame,
    height: float = PLANE_HEIGHT_M,
    extent: float = PLANE_EXTENT_M,
    cells: int = PLANE_CELLS,
    roi: float = ROI_M,
) -> DataFrame:
    """Barnes-weighted mean of each field per plane cell, one row per volume and cell with a value.

    Cell ``i`` lies at ``-extent + i * 2 extent / (cells - 1)``; columns run along x, rows along y.
    A gate contributes to a cell when its 3-D distance is below ``roi``, with weight
    ``exp(-4 d^2 / roi^2)``. Gates farther than ``roi`` from the plane height are dropped first.
    """
    spacing = 2.0 * extent / (cells - 1)
    g = gate_positions(gates)
    dz = F.col("z") - F.lit(height)
    g = g.where(F.abs(dz) < roi).withColumn("_rh", F.sqrt(F.lit(roi * roi) - dz * dz))

    def idx_range(coord: str) -> tuple[Column, Column]:
        lo = F.greatest(F.ceil((F.col(coord) - F.col("_rh") + F.lit(extent)) / F.lit(spacing)), F.lit(0))
        hi = F.least(F.floor((F.col(coord) + F.col("_rh") + F.lit(extent)) / F.lit(spacing)), F.lit(cells - 1))
        return lo.cast("int"), hi.cast("int")

    clo, chi = idx_range("x")
    rlo, rhi = idx_range("y")
    g = g.where((clo <= chi) & (rlo <= rhi))
    g = g.withColumn("col", F.explode(F.sequence(clo, chi))).withColumn("row", F.explode(F.sequence(rlo, rhi)))
    xc = F.lit(-extent) + F.col("col") * F.lit(spacing)
    yc = F.lit(-extent) + F.col("row") * F.lit(spacing)
    d2 = (F.col("x") - xc) ** 2 + (F.col("y") - yc) ** 2 + dz * dz
    g = g.where(d2 < F.lit(roi * roi)).withColumn("_w", F.exp(F.lit(-4.0) * d2 / F.lit(roi * roi)))
    aggs = []
    for src, _ in FIELDS:
        v = F.col(src)
        aggs.append(F.sum(F.when(v.isNotNull(), F.col("_w") * v)).alias(f"_sw_{src}"))
        aggs.append(F.sum(F.when(v.isNotNull(), F.col("_w"))).alias(f"_w_{src}"))
    acc = g.groupBy("station", "scan_time", "row", "col").agg(*aggs)
    out = acc.select(
        "station",
        "scan_time",
        "row",
        "col",
        (F.lit(-extent) + F.col("col") * F.lit(spacing)).alias("x_m"),
        (F.lit(-extent) + F.col("row") * F.lit(spacing)).alias("y_m"),
        *[(F.col(f"_sw_{src}") / F.col(f"_w_{src}")).alias(dst) for src, dst in FIELDS],
    )
    any_value = F.col(FIELDS[0][1]).isNotNull()
    for _, dst in FIELDS[1:]:
        any_value = any_value | F.col(dst).isNotNull()
    return out.where(any_value)


def max_fanout(extent: float = PLANE_EXTENT_M, cells: int = PLANE_CELLS, roi: float = ROI_M) -> int:
    """Upper bound on the cells one gate is sent to."""
    spacing = 2.0 * extent / (cells - 1)
    side = int(math.floor(2.0 * roi / spacing)) + 1
    return side * side


def scan_summary(gates: DataFrame) -> DataFrame:
    """Per volume: gates, echoes, reflectivity range, farthest gate and elevation angles."""
    refl = F.col("reflectivity")
    return gates.groupBy("station", "scan_time").agg(
        F.count(F.lit(1)).alias("gates"),
        F.count(refl).alias("echoes"),
        F.min(refl).alias("min_reflectivity"),
        F.max(refl).alias("max_reflectivity"),
        F.max("range_m").alias("max_range_m"),
        F.sort_array(F.collect_set("elevation_deg")).alias("elevations"),
    )


def site_positions(stations: DataFrame) -> DataFrame:
    """Radar sites (``site``, ``lat``, ``lon``) that the catalog places at one position. Rows without a position or at 0, 0 are ignored."""
    placed = stations.where("network = 'NEXRAD' and not isnan(lat) and not isnan(lon) and not (lat = 0 and lon = 0)")
    sites = placed.groupBy(F.upper(F.trim("station")).alias("site")).agg(*(f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (("min", F.min), ("max", F.max))))
    return sites.where("min_lat = max_lat and min_lon = max_lon").selectExpr("site", "min_lat as lat", "min_lon as lon")


def composite_map(gates: DataFrame, stations: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """The greatest reflectivity of all sites and sweeps per hour and latitude-longitude cell, and how many sites see the cell.

    A cell's number is its south or west edge in degrees times ``cells_per_degree``. Gates are reduced to one row per site, hour
    and cell before the sites meet, so a site with very many volumes is spread over its cells.
    """
    echoes = gates.where("reflectivity is not null and not isnan(reflectivity)").withColumn("site", F.upper(F.trim("station")))
    away = EFFECTIVE_RADIUS_M * F.asin(F.col("range_m") * F.cos(F.radians("elevation_deg")) / (EFFECTIVE_RADIUS_M + F.col("z"))) / EARTH_RADIUS_M
    seen = gate_positions(echoes).join(site_positions(stations), "site").withColumns({"away": away, "bearing": F.radians("azimuth_deg"), "north": F.radians("lat")})
    sine = F.sin("north") * F.cos("away") + F.cos("north") * F.sin("away") * F.cos("bearing")
    seen = seen.withColumn("sine", F.greatest(F.least(sine, F.lit(1.0)), F.lit(-1.0)))
    east = F.atan2(F.sin("bearing") * F.sin("away") * F.cos("north"), F.cos("away") - F.sin("north") * F.col("sine"))
    lon = F.pmod(F.col("lon") + F.degrees(east) + 180.0, F.lit(360.0)) - 180.0
    cells = {name: F.floor(cells_per_degree * at).cast("int").alias(name) for name, at in (("lat_cell", F.degrees(F.asin("sine"))), ("lon_cell", lon))}
    per_site = seen.groupBy(F.date_trunc("hour", "scan_time").alias("hour"), *cells.values(), "site").agg(F.max("reflectivity").alias("reflectivity"))
    return per_site.groupBy("hour", *cells).agg(F.max("reflectivity").alias("reflectivity"), F.count("*").alias("sites"))


def volume_extents(gridded: DataFrame) -> DataFrame:
    """Per gridded volume: cells with data and the extent they cover (site and extent record)."""
    return gridded.groupBy("station", "scan_time").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("x_m").alias("min_x_m"),
        F.max("x_m").alias("max_x_m"),
        F.min("y_m").alias("min_y_m"),
        F.max("y_m").alias("max_y_m"),
    )


def latest_volume_as_of(pairs: DataFrame, volumes: DataFrame) -> DataFrame:
    """For each (request_id, site, ts) the latest volume of the site at or before ts.

    An as-of join by union and scan: volumes and requests of a site are ordered by time, and each
    request takes the last volume seen before it. Days are scanned apart and the last volume is carried
    from one to the next, so a site that most requests ask for is spread over tasks.
    """
    v = volumes.select(
        F.col("station").alias("site"),
        F.col("scan_time").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("request_id"),
        F.struct("scan_time", "min_reflectivity", "max_reflectivity").alias("vol"),
    )
    r = pairs.select(
        "site",
        F.col("ts").alias("t"),
        F.lit(1).alias("kind"),
        "request_id",
        F.lit(None).cast("struct<scan_time:timestamp,min_reflectivity:double,max_reflectivity:double>").alias("vol"),
    )
    both = v.unionByName(r).where("t is not null").withColumn("day", F.to_date("t"))
    both = series_scan(both, ["site"], ["t", "kind", "request_id"], "day", last_nonnull={"last": F.col("vol")})
    return both.where(F.col("kind") == 1).select("request_id", "site", F.col("last.v").alias("last"))
