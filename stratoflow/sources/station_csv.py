"""Station report CSV files read as text lines, with each file's header bound by name.

Spark's CSV reader binds columns by position across files and its malformed-row modes drop long rows
as well as short ones, so files are read as lines (``file_path, line_no, line``): line 1 of a file
is its header, which is joined to the file's data lines, and every field is looked up by name.

Strict mode drops lines shorter than the header and lines whose time is not ``yyyy-M-d H:m``;
lenient mode pads short lines with NULLs and keeps an unparsable time as NULL. Values count only when
they are plain decimal numbers (M, T, empty, NaN, 1d become NULL); ``is_trace`` marks a ``T``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.functions.values import decimal_or_null, normalize_station

# File column names and the observation columns they fill, in file order.
CSV_COLUMNS = (
    ("tmpf", "temperature"),
    ("dwpf", "dewpoint"),
    ("sknt", "wind_speed"),
    ("drct", "wind_direction"),
    ("p01i", "precipitation"),
    ("mslp", "pressure"),
    ("vsby", "visibility"),
)
TIME_FORMAT = "yyyy-M-d H:m"
OUTPUT = ("station", "ts", *[c for _, c in CSV_COLUMNS], "is_trace", "source_file")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Station CSV files from storage as (file_path, line_no, line); unreadable files are skipped.

    Each file is read whole (station files hold a day or two of hourly reports) and split into
    numbered lines, so line numbers are exact whatever the file splits would have been.
    """
    files = spark.read.option("ignoreCorruptFiles", "true").text(paths, wholetext=True)
    files = files.select(F.input_file_name().alias("file_path"), F.split(F.col("value"), "\n").alias("_lines"))
    lines = files.select("file_path", F.posexplode("_lines").alias("_pos", "line"))
    return lines.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def file_station(path: Column) -> Column:
    """Station from a file name: the text before the first underscore, normalised."""
    name = F.element_at(F.split(path, "/"), -1)
    return normalize_station(F.substring_index(name, "_", 1))


def parse(lines: DataFrame) -> DataFrame:
    """Data lines with their header fields bound by name. Adds ``fields``, ``header``, the raw
    ``valid`` text, the parsed ``ts`` and the observation columns."""
    lines = lines.dropDuplicates(["file_path", "line_no"])
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.transform(F.split(_strip_cr(F.col("line")), ","), lambda h: F.trim(h)).alias("header")
    )
    data = lines.where(F.col("line_no") > 1).withColumn("text", _strip_cr(F.col("line"))).where(F.trim("text") != "")
    j = data.join(headers, "file_path").withColumn("fields", F.split("text", ","))

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), name)
        return F.when((idx > 0) & (idx <= F.size("fields")), F.element_at(F.col("fields"), idx.cast("int")))

    valid = F.trim(field("valid"))
    out = j.select(
        "file_path",
        "line_no",
        "header",
        "fields",
        file_station(F.col("file_path")).alias("station"),
        valid.alias("valid"),
        F.try_to_timestamp(valid, F.lit(TIME_FORMAT)).alias("ts"),
        *[decimal_or_null(field(src)).alias(dst) for src, dst in CSV_COLUMNS],
        (F.trim(field("p01i")) == "T").alias("is_trace"),
        F.col("file_path").alias("source_file"),
    )
    return out


def with_drop_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason`` for strict mode: short_line, bad_time, or NULL for a kept line."""
    short = F.size("fields") < F.size("header")
    return parsed.withColumn("reason", F.when(short, "short_line").when(F.col("ts").isNull(), "bad_time"))


def read_strict(lines: DataFrame) -> DataFrame:
    """Observations from lines kept in strict mode."""
    return with_drop_reason(parse(lines)).where(F.col("reason").isNull()).select(*OUTPUT)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines strict mode drops, with file, line number and reason."""
    return with_drop_reason(parse(lines)).where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def read_lenient(lines: DataFrame) -> DataFrame:
    """Observations from every data line; among rows with the same station and time only those from
    the greatest file path remain (a later file replaces an earlier one), rows without a time all stay."""
    p = parse(lines).select(*OUTPUT)
    w = Window.partitionBy("station", "ts")
    p = p.withColumn("_latest", F.max("source_file").over(w))
    return p.where(F.col("ts").isNull() | (F.col("source_file") == F.col("_latest"))).drop("_latest")


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Files that cannot be read as station reports: no header line, or a header without ``valid``."""
    files = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.transform(F.split(_strip_cr(F.col("line")), ","), lambda h: F.trim(h)))).alias("header")
    )
    bad = F.col("header").isNull() | ~F.array_contains(F.col("header"), "valid")
    return files.where(bad).select("file_path", F.when(F.col("header").isNull(), "no_header").otherwise("no_time_column").alias("reason"))
