"""Jobs over elevation models: slope, aspect, curvature and the combined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators import terrain as T
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table

CELL_SIZE_M = 30.0


def dem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dem_cells")


def terrain_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope in degrees for every elevation cell."""
    s = T.stencils(dem(spark, tables_dir), diagonals=False)
    return s.select("grid_id", "row", "col", T.slope(CELL_SIZE_M).alias("slope"))


def terrain_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bearing of the gradient for every elevation cell."""
    s = T.stencils(dem(spark, tables_dir), diagonals=False)
    return s.select("grid_id", "row", "col", T.aspect().alias("aspect"))


def terrain_curvature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second differences along each axis and the mixed term."""
    s = T.stencils(dem(spark, tables_dir), diagonals=True)
    return s.select("grid_id", "row", "col", T.d2x().alias("d2x"), T.d2y().alias("d2y"), T.dxy().alias("dxy"))


def terrain_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store slope, aspect and curvature beside the elevation, grid by grid, and read them back."""
    table = new_table(spark, "terrain")
    publish(T.terrain_features(dem(spark, tables_dir), CELL_SIZE_M), table, F.col("grid_id"), sort=("row", "col"))
    return published(spark, table)


# DuckDB statements of the same results, over views named like the tables.
_STENCIL_SQL = """
WITH cells AS (SELECT DISTINCT ON (grid_id, row, col) grid_id, row, col, elevation::DOUBLE AS z FROM dem_cells),
shape AS (SELECT grid_id, max(row) AS mr, max(col) AS mc FROM cells GROUP BY grid_id),
st AS (
  SELECT c.grid_id, c.row, c.col, c.z AS C,
    n.z AS N, s.z AS S, w.z AS W, e.z AS E, nw.z AS NW, ne.z AS NE, sw.z AS SW, se.z AS SE,
    c.row = 0 OR c.col = 0 OR c.row = sh.mr OR c.col = sh.mc AS border
  FROM cells c JOIN shape sh USING (grid_id)
  LEFT JOIN cells n ON n.grid_id = c.grid_id AND n.row = c.row - 1 AND n.col = c.col
  LEFT JOIN cells s ON s.grid_id = c.grid_id AND s.row = c.row + 1 AND s.col = c.col
  LEFT JOIN cells w ON w.grid_id = c.grid_id AND w.row = c.row AND w.col = c.col - 1
  LEFT JOIN cells e ON e.grid_id = c.grid_id AND e.row = c.row AND e.col = c.col + 1
  LEFT JOIN cells nw ON nw.grid_id = c.grid_id AND nw.row = c.row - 1 AND nw.col = c.col - 1
  LEFT JOIN cells ne ON ne.grid_id = c.grid_id AND ne.row = c.row - 1 AND ne.col = c.col + 1
  LEFT JOIN cells sw ON sw.grid_id = c.grid_id AND sw.row = c.row + 1 AND sw.col = c.col - 1
  LEFT JOIN cells se ON se.grid_id = c.grid_id AND se.row = c.row + 1 AND se.col = c.col + 1
)"""

_SLOPE = """CASE WHEN border THEN 0.0 WHEN C IS NOT NULL AND E IS NOT NULL AND W IS NOT NULL AND N IS NOT NULL AND S IS NOT NULL
  THEN degrees(atan(sqrt(((E - W) / 60.0) * ((E - W) / 60.0) + ((S - N) / 60.0) * ((S - N) / 60.0)))) END"""
_ASPECT = """CASE WHEN border THEN 0.0 WHEN C IS NOT NULL AND E IS NOT NULL AND W IS NOT NULL AND N IS NOT NULL AND S IS NOT NULL
  THEN CASE WHEN degrees(atan2(E - W, N - S)) < 0 THEN degrees(atan2(E - W, N - S)) + 360.0 ELSE degrees(atan2(E - W, N - S)) END END"""
_D2X = "CASE WHEN border THEN 0.0 WHEN C IS NOT NULL AND E IS NOT NULL AND W IS NOT NULL THEN E - 2.0 * C + W END"
_D2Y = "CASE WHEN border THEN 0.0 WHEN C IS NOT NULL AND S IS NOT NULL AND N IS NOT NULL THEN S - 2.0 * C + N END"
_DXY = """CASE WHEN border THEN 0.0 WHEN C IS NOT NULL AND SE IS NOT NULL AND SW IS NOT NULL AND NE IS NOT NULL AND NW IS NOT NULL
  THEN (SE - SW - NE + NW) / 4.0 END"""

TERRAIN_SLOPE_SQL = _STENCIL_SQL + f"\nSELECT grid_id, row, col, {_SLOPE} AS slope FROM st"
TERRAIN_ASPECT_SQL = _STENCIL_SQL + f"\nSELECT grid_id, row, col, {_ASPECT} AS aspect FROM st"
TERRAIN_CURVATURE_SQL = _STENCIL_SQL + f"\nSELECT grid_id, row, col, {_D2X} AS d2x, {_D2Y} AS d2y, {_DXY} AS dxy FROM st"
TERRAIN_FEATURES_SQL = (
    _STENCIL_SQL
    + f"\nSELECT grid_id, row, col, C AS elevation, {_SLOPE} AS slope, {_ASPECT} AS aspect, {_D2X} AS d2x, {_D2Y} AS d2y, {_DXY} AS dxy FROM st"
)
