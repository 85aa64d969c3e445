"""Forecast grids in long form (one row per cell, variable, level and lead hour).

Subsetting is expressed as column predicates so that Parquet scans skip row groups; the only
reshaping is a group-by per cell. Tiles are integer divisions of row and column, used to cluster
written files for regional reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.functions.units import kelvin_to_celsius, kelvin_to_fahrenheit, mps_to_knots, mps_to_mph
from stratoflow.functions.values import nan_to_null

CELL_KEY = ("model", "cycle_time", "forecast_hour", "variable", "level", "row", "col")

# GFS defaults: variables, pressure levels (hPa) and the levels always included.
GFS_VARIABLES = ("TMP", "UGRD", "VGRD", "PRATE", "APCP")
GFS_PRESSURE_LEVELS = (1000, 925, 850, 700, 500, 300, 250, 200, 100, 50, 10)
FIXED_LEVELS = ("surface", "2 m above ground", "10 m above ground")
GFS_HOURS = (0, 384)
GFS_TILE = (180, 360)

# HRRR defaults: variables, hours, and the CONUS box (W, E, S, N).
HRRR_VARIABLES = ("TMP", "DPT", "UGRD", "VGRD", "REFC", "APCP")
HRRR_HOURS = (0, 18)
CONUS_BOX = (-130.0, -60.0, 20.0, 55.0)
HRRR_TILE = (200, 200)

TEMPERATURE_VARIABLES = ("TMP", "DPT")
WIND_VARIABLES = ("UGRD", "VGRD")


def distinct_cells(grid: DataFrame) -> DataFrame:
    """Copies of a cell (same model, cycle, lead hour, variable, level, row, col) collapsed; NaN as NULL."""
    return grid.dropDuplicates(list(CELL_KEY)).withColumn("value", nan_to_null("value"))


def lon_180(lon: Column) -> Column:
    """Longitude moved into [-180, 180)."""
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def subset(
    grid: DataFrame,
    model: str,
    variables: Sequence[str],
    hours: tuple[int, int],
    box: tuple[float, float, float, float] | None = None,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """Cells of one model within variables, lead hours, optional levels and an optional box
    (W, E, S, N in degrees, any longitude convention; a box may cross longitude 0 or 180)."""
    cond = (F.col("model") == model) & F.col("variable").isin(list(variables)) & F.col("forecast_hour").between(*hours)
    if levels is not None:
        cond = cond & F.col("level").isin(list(levels))
    if box is not None:
        w, e, s, n = box
        cond = cond & F.col("lat").between(s, n)
        lon = lon_180(F.col("lon"))
        w180, e180 = ((w + 180.0) % 360.0) - 180.0, ((e + 180.0) % 360.0) - 180.0
        if e - w >= 360.0:
            pass
        elif w180 <= e180:
            cond = cond & lon.between(w180, e180)
        else:
            cond = cond & ((lon >= w180) | (lon <= e180))
    return distinct_cells(grid.where(cond))


def gfs_levels(pressure_levels: Sequence[int] = GFS_PRESSURE_LEVELS) -> list[str]:
    return [f"{p} mb" for p in pressure_levels] + list(FIXED_LEVELS)


def with_tiles(cells: DataFrame, tile: tuple[int, int]) -> DataFrame:
    return cells.withColumn("tile_row", F.floor(F.col("row") / tile[0]).cast("int")).withColumn(
        "tile_col", F.floor(F.col("col") / tile[1]).cast("int")
    )


def display_units(cells: DataFrame) -> DataFrame:
    """Temperatures in Celsius and Fahrenheit, wind components in knots and mph; NULL elsewhere."""
    v = F.col("value")
    temp = F.col("variable").isin(list(TEMPERATURE_VARIABLES))
    wind = F.col("variable").isin(list(WIND_VARIABLES))
    return cells.select(
        *CELL_KEY,
        F.when(temp, kelvin_to_celsius(v)).alias("value_c"),
        F.when(temp, kelvin_to_fahrenheit(v)).alias("value_f"),
        F.when(wind, mps_to_knots(v)).alias("knots"),
        F.when(wind, mps_to_mph(v)).alias("mph"),
    )


def daily_summary(cells: DataFrame) -> DataFrame:
    """Per cell and valid day: 2 m high and low temperature and the share of wet lead hours."""
    t2 = (F.col("variable") == "TMP") & (F.col("level") == "2 m above ground")
    rain = (F.col("variable") == "APCP") & (F.col("level") == "surface")
    rel = cells.where(t2 | rain).withColumn("day", F.to_date("valid_time"))
    wet_hours = F.count_distinct(F.when(rain & (F.col("value") > 0), F.col("forecast_hour")))
    rain_hours = F.count_distinct(F.when(rain & F.col("value").isNotNull(), F.col("forecast_hour")))
    g = rel.groupBy("model", "cycle_time", "row", "col", "day").agg(
        F.max(F.when(t2, F.col("value"))).alias("high"),
        F.min(F.when(t2, F.col("value"))).alias("low"),
        wet_hours.alias("_wet"),
        rain_hours.alias("_rain"),
    )
    return g.withColumn("wet_share", F.when(F.col("_rain") > 0, F.col("_wet") / F.col("_rain"))).drop("_wet", "_rain")
