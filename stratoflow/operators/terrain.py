"""Terrain derivatives of elevation grids: slope, aspect and curvature by central differences.

A 3 x 3 stencil needs each cell's neighbours. Instead of one self-join per neighbour (eight
shuffles) every cell sends its elevation to the cells it neighbours, and one ``groupBy`` per target
cell gathers the stencil: one shuffle, with each cell sent to at most nine targets.

Conventions: row 0 is north. A grid's shape is (max row + 1) x (max col + 1); cells on its first or
last row or column give 0. Inside, a result is NULL when the cell or a value it needs is absent or
NULL, so holes are never bridged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets (dr, dc) from a cell to the neighbour it plays for the target, named by compass point.
STENCIL = {
    "C": (0, 0),
    "N": (-1, 0),
    "S": (1, 0),
    "W": (0, -1),
    "E": (0, 1),
    "NW": (-1, -1),
    "NE": (-1, 1),
    "SW": (1, -1),
    "SE": (1, 1),
}
AXES = ("C", "N", "S", "W", "E")

DEFAULT_CELL_SIZE = 30.0


def distinct_cells(dem: DataFrame) -> DataFrame:
    """One row per (grid_id, row, col); copies of a cell are equal."""
    return dem.select("grid_id", "row", "col", F.col("elevation").cast("double").alias("elevation")).dropDuplicates(
        ["grid_id", "row", "col"]
    )


def stencils(dem: DataFrame, diagonals: bool = True) -> DataFrame:
    """One row per present cell with its 3 x 3 neighbourhood as columns C, N, S, W, E (and the four
    diagonals) plus ``border``. A neighbour that is absent is NULL like a NULL elevation."""
    # Copies of a cell carry the same value, and max() over copies is that value, so copies need no
    # separate collapse (and no shuffle of their own).
    cells = dem.select("grid_id", "row", "col", F.col("elevation").cast("double").alias("elevation"))
    names = list(STENCIL) if diagonals else list(AXES)
    # The cell at (r, c) is neighbour `name` of the target (r - dr, c - dc).
    sends = F.explode(
        F.array(*[F.struct(F.lit(n).alias("k"), F.lit(STENCIL[n][0]).alias("dr"), F.lit(STENCIL[n][1]).alias("dc")) for n in names])
    )
    sent = cells.select("grid_id", "row", "col", "elevation", sends.alias("s")).select(
        "grid_id",
        (F.col("row") - F.col("s.dr")).alias("row"),
        (F.col("col") - F.col("s.dc")).alias("col"),
        F.col("s.k").alias("k"),
        "elevation",
    )
    sent = sent.where((F.col("row") >= 0) & (F.col("col") >= 0))
    gathered = sent.groupBy("grid_id", "row", "col").agg(
        F.count_if(F.col("k") == "C").alias("_present"),
        *[F.max(F.when(F.col("k") == n, F.col("elevation"))).alias(n) for n in names],
    )
    shape = cells.groupBy("grid_id").agg(F.max("row").alias("_max_row"), F.max("col").alias("_max_col"))
    out = gathered.where(F.col("_present") > 0).join(shape, "grid_id")
    border = (F.col("row") == 0) | (F.col("col") == 0) | (F.col("row") == F.col("_max_row")) | (F.col("col") == F.col("_max_col"))
    return out.withColumn("border", border).drop("_present", "_max_row", "_max_col")


def _need(expr: Column, *names: str) -> Column:
    ok = F.col("C").isNotNull()
    for n in names:
        ok = ok & F.col(n).isNotNull()
    return F.when(F.col("border"), F.lit(0.0)).when(ok, expr)


def slope(cell_size: float = DEFAULT_CELL_SIZE) -> Column:
    h2 = 2.0 * cell_size
    dx = (F.col("E") - F.col("W")) / F.lit(h2)
    dy = (F.col("S") - F.col("N")) / F.lit(h2)
    return _need(F.degrees(F.atan(F.sqrt(dx * dx + dy * dy))), "E", "W", "N", "S")


def aspect() -> Column:
    """Bearing of the gradient in [0, 360); with row 0 north it points uphill. Flat gives 0."""
    a = F.degrees(F.atan2(F.col("E") - F.col("W"), F.col("N") - F.col("S")))
    return _need(F.when(a < 0, a + F.lit(360.0)).otherwise(a), "E", "W", "N", "S")


def d2x() -> Column:
    return _need(F.col("E") - F.lit(2.0) * F.col("C") + F.col("W"), "E", "W")


def d2y() -> Column:
    return _need(F.col("S") - F.lit(2.0) * F.col("C") + F.col("N"), "S", "N")


def dxy() -> Column:
    return _need((F.col("SE") - F.col("SW") - F.col("NE") + F.col("NW")) / F.lit(4.0), "SE", "SW", "NE", "NW")


def terrain_features(dem: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Elevation with slope, aspect and the three curvature terms, one row per present cell."""
    s = stencils(dem, diagonals=True)
    return s.select(
        "grid_id",
        "row",
        "col",
        F.col("C").alias("elevation"),
        slope(cell_size).alias("slope"),
        aspect().alias("aspect"),
        d2x().alias("d2x"),
        d2y().alias("d2y"),
        dxy().alias("dxy"),
    )
