"""Jobs over decoded satellite imagery: primary variables and multi-band stacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators import imagery as I
from stratoflow.sources.published import new_table, publish, published
from stratoflow.tables import read_table


def pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "imagery_pixels")


def imagery_primary_variable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the pixels of each file's primary variable."""
    p = I.primary_pixels(pixels(spark, tables_dir))
    return p.select("satellite", "scan_time", "path", "band", "variable", "row", "col", "value")


def band_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-band images of each scan aligned pixel by pixel into one multi-band row per cell."""
    return I.band_stack(I.primary_pixels(pixels(spark, tables_dir)))


def ingest_scans(pixels: DataFrame, store: str, tile: int = 500) -> None:
    """Store every scan's stack, in tiles of ``tile`` pixels a side, and the file that each of its bands came from.

    ``store`` receives the tables ``stacks`` and ``band_files``; a scan replaces its earlier copy in both.
    """
    primary = I.primary_pixels(pixels)
    scan = F.concat_ws("-", "satellite", F.date_format("scan_time", "yyyyMMdd-HHmmss"))
    tiles = {name: F.floor(F.col(side) / tile).cast("int") for name, side in (("tile_row", "row"), ("tile_col", "col"))}
    publish(I.band_stack(primary).withColumns(tiles), f"{store}/stacks", scan, sort=("tile_row", "tile_col", "row", "col"))
    publish(I.band_files(primary), f"{store}/band_files", scan)


def goes_scan_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the satellite scans and read their stacks back."""
    store = new_table(spark, "goes")
    ingest_scans(pixels(spark, tables_dir), store)
    return published(spark, f"{store}/stacks").drop("tile_row", "tile_col")


# DuckDB statements of the same results, over views named like the tables.
PRIMARY_PIXELS_SQL = """
WITH pv AS (
  SELECT path, arg_min(variable, (NOT regexp_matches(variable, 'Rad|CMI'), variable_pos)) AS variable
  FROM imagery_pixels GROUP BY path
), prim AS (
  SELECT i.satellite, i.scan_time, i.path, i.band, i.variable, i.row, i.col,
         CASE WHEN i.value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE i.value END AS value
  FROM imagery_pixels i JOIN pv USING (path, variable)
)"""

IMAGERY_PRIMARY_VARIABLE_SQL = PRIMARY_PIXELS_SQL + "\nSELECT * FROM prim"

BAND_STACK_SQL = (
    PRIMARY_PIXELS_SQL
    + """,
pf AS (SELECT satellite, scan_time, band, path, greatest(max(row), max(col)) + 1 AS side FROM prim GROUP BY ALL),
bf AS (SELECT satellite, scan_time, band, max(path) AS path, arg_max(side, path) AS side FROM pf GROUP BY ALL),
sc AS (SELECT satellite, scan_time, min(side) AS coarse, list_sort(list(band)) AS bands FROM bf GROUP BY ALL),
f AS (SELECT bf.path, bf.side // sc.coarse AS f FROM bf JOIN sc USING (satellite, scan_time)),
red AS (
  SELECT satellite, scan_time, band, (row // f)::INTEGER AS row, (col // f)::INTEGER AS col, avg(value) AS v
  FROM prim JOIN f USING (path) GROUP BY ALL
), st AS (
  SELECT satellite, scan_time, row, col, """
    + ", ".join(f"max(v) FILTER (WHERE band = {b}) AS b{b:02d}" for b in range(1, 17))
    + """
  FROM red GROUP BY ALL
)
SELECT st.*, sc.bands FROM st JOIN sc USING (satellite, scan_time)"""
)

GOES_SCAN_INGEST_SQL = BAND_STACK_SQL
