"""The grid place nearest to each point, found exactly by descending through nested boxes.

Places lie on the unit sphere, so poles and the date line need no care. Cubes of falling size hold them; each cube
keeps the tight box around its places. A point keeps the boxes that may hold its nearest place, those no farther than
the farthest corner of the best one, and goes on with what they contain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0
#: Cubes along one unit of length, level by level.
LEVELS = (2, 8, 32, 128)
AXES = ("x", "y", "z")
#: Boxes or fields that may be sent to every task, at about 80 bytes each; a grid has at most 125 outermost boxes.
SENT_ROWS = 50_000
#: Room for rounding when squared distances are compared.
SLACK = 1e-12


def sent(rows: DataFrame) -> DataFrame:
    """Rows worked out before, with the advice to send them to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def on_sphere(rows: DataFrame) -> DataFrame:
    """The rows with ``x``, ``y`` and ``z`` on the unit sphere, from ``lat`` and ``lon`` in degrees."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """One number for the cube of a level that holds the place."""
    along = [F.floor(F.col(a) * LEVELS[level]) + LEVELS[level] for a in AXES]
    return reduce(lambda left, right: left * 1024 + right, along)


def _boxes(places: DataFrame, level: int) -> DataFrame:
    parent = _cube(level - 1) if level else F.lit(0).cast("long")
    ends = [end(a).alias(f"{name}_{a}") for a in AXES for end, name in ((F.min, "low"), (F.max, "high"))]
    return places.groupBy("grid", parent.alias("parent"), _cube(level).alias("cube")).agg(*ends)


def _squared(parts: list[Column]) -> Column:
    return reduce(Column.__add__, (p * p for p in parts))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """(point, grid, row, col, distance_km): for each point its nearest place in every grid, by great-circle distance.

    ``points`` has point, lat and lon; ``places`` has grid, row, col, lat and lon, in any longitude convention. Of places
    at one distance that with the least row, then column, is taken. Points and places with a null or NaN coordinate take
    no part, repeated ones count once, and a grid answers however far away it is.
    """
    checkpoint_root(points.sparkSession)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    places = on_sphere(places.where(located).select("grid", "row", "col", "lat", "lon").distinct()).checkpoint()
    found = on_sphere(points.where(located).select("point", "lat", "lon").distinct()).select("point", *AXES)
    outer = _boxes(places, 0).checkpoint()
    found = found.withColumn("parent", F.lit(0).cast("long")).join(sent(outer), "parent")
    for level in range(len(LEVELS)):
        if level:
            found = found.withColumnRenamed("cube", "parent").join(_boxes(places, level), ["grid", "parent"])
        near = _squared([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        far = _squared([F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(a) - F.col(f"high_{a}"))) for a in AXES])
        limit = F.min(far).over(Window.partitionBy("point", "grid"))
        found = found.withColumns({"near": near, "limit": limit}).where(F.col("near") <= F.col("limit") + SLACK).select("point", "grid", "cube", *AXES)
    inside = places.select("grid", _cube(len(LEVELS) - 1).alias("cube"), "row", "col", *(F.col(a).alias(f"to_{a}") for a in AXES))
    apart = _squared([F.col(a) - F.col(f"to_{a}") for a in AXES])
    best = found.join(inside, ["grid", "cube"]).groupBy("point", "grid").agg(F.min(F.struct(apart.alias("apart"), "row", "col")).alias("best"))
    distance = F.asin(F.least(F.sqrt("best.apart") / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
    return best.select("point", "grid", "best.row", "best.col", distance.alias("distance_km"))


def field_grids(cells: DataFrame, field: list[str]) -> tuple[DataFrame, DataFrame]:
    """The grid that each field's cells lie on: (field, grid), and the places (grid, row, col, lat, lon).

    Fields with the same rows, columns and coordinates share a grid, so its places are searched only once. The fields are
    worked out at once, as it takes a shuffle of all cells to compare them.
    """
    place = ["row", "col", "lat", "lon"]
    cells = cells.select(*field, *place)
    shape = F.struct(F.count("*").alias("places"), F.bit_xor(F.xxhash64(*place)).alias("hash"))
    checkpoint_root(cells.sparkSession)
    fields = cells.distinct().groupBy(*field).agg(shape.alias("grid")).checkpoint()
    one = fields.groupBy("grid").agg(F.min(F.struct(*field)).alias("field")).select("grid", "field.*")
    # One field for each grid: few rows, unless hardly any fields share one.
    return sent(fields), cells.join(sent(one.checkpoint()), field).select("grid", *place).distinct()
