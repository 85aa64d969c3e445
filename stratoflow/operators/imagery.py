"""Satellite imagery in long form (one row per pixel of a variable of a file).

Per-file and per-scan decisions (primary variable, chosen file per band, tile sizes) are small
aggregates joined back to the pixels; the pixels themselves are only filtered and aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.functions.values import nan_to_null

BANDS = tuple(range(1, 17))
PRIMARY_PATTERN = "Rad|CMI"


def primary_variables(pixels: DataFrame) -> DataFrame:
    """Per file: the first variable (by position) whose name contains Rad or CMI, else the first."""
    not_match = ~F.col("variable").rlike(PRIMARY_PATTERN)
    per_file = pixels.groupBy("path").agg(F.min(F.struct(not_match.alias("nm"), F.col("variable_pos").alias("pos"), F.col("variable").alias("v"))).alias("_p"))
    return per_file.select("path", F.col("_p")["v"].alias("variable"))


def primary_pixels(pixels: DataFrame) -> DataFrame:
    """Pixels of each file's primary variable, NaN as NULL."""
    keep = primary_variables(pixels)
    return pixels.join(keep, ["path", "variable"], "left_semi").withColumn("value", nan_to_null("value"))


def band_files(primary: DataFrame) -> DataFrame:
    """Per scan and band, the file used (the greatest path) and its image side in pixels."""
    per_file = primary.groupBy("satellite", "scan_time", "band", "path").agg(
        (F.greatest(F.max("row"), F.max("col")) + 1).alias("side")
    )
    return per_file.groupBy("satellite", "scan_time", "band").agg(F.max_by(F.struct("path", "side"), F.col("path")).alias("_f")).select(
        "satellite", "scan_time", "band", F.col("_f")["path"].alias("path"), F.col("_f")["side"].alias("side")
    )


def band_stack(primary: DataFrame, bands=BANDS) -> DataFrame:
    """One row per scan and cell of the scan's coarsest band: columns b01..b16 hold each band's
    block means (NULL where a band is absent) and ``bands`` lists the present bands."""
    files = band_files(primary)
    scans = files.groupBy("satellite", "scan_time").agg(F.min("side").alias("coarse"), F.sort_array(F.collect_list("band")).alias("bands"))
    files = files.join(scans.select("satellite", "scan_time", "coarse"), ["satellite", "scan_time"]).withColumn(
        "f", (F.col("side") / F.col("coarse")).cast("int")
    )
    pix = primary.join(files.select("path", "f"), "path")
    reduced = pix.groupBy(
        "satellite",
        "scan_time",
        "band",
        F.floor(F.col("row") / F.col("f")).cast("int").alias("row"),
        F.floor(F.col("col") / F.col("f")).cast("int").alias("col"),
    ).agg(F.avg("value").alias("v"))
    stacked = reduced.groupBy("satellite", "scan_time", "row", "col").agg(
        *[F.max(F.when(F.col("band") == b, F.col("v"))).alias(f"b{b:02d}") for b in bands]
    )
    return stacked.join(scans.select("satellite", "scan_time", "bands"), ["satellite", "scan_time"])
