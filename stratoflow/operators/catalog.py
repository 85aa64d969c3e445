"""Archive and store listings: download manifests, availability, latest files and retention plans.

File names encode time, band, station and lead hour; everything here is parsed with built-in string
and date expressions. Manifests are generated per row with ``explode(sequence(...))``, never by
joining two unbounded tables without a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.functions.values import normalize_station

# Lead hours each model's cycle publishes.
LEAD_HOURS = {"gfs": (0, 384), "hrrr": (0, 18)}
# Hours between a model's cycles.
CYCLE_HOURS = {"gfs": 6, "hrrr": 1}
ARCHIVE_BUCKETS = {"gfs": "wx-archive-gfs", "hrrr": "wx-archive-hrrr"}
GOES_BUCKETS = {"wx-archive-goes16": "goes16", "wx-archive-goes18": "goes18"}
GOES_BANDS = 16
CONUS_RADIANCE_PRODUCT = "ABI-L1b-RadC/"
STORE_BUCKET = "wx-store"
RADAR_BUCKET = "wx-archive-nexrad"
ASOS_BUCKET = "wx-archive-asos"


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def cycle_files(cycles: DataFrame) -> DataFrame:
    """Cycles ``(model, cycle_time)`` expanded to one row per lead hour with directory and file name."""
    c = F.col("cycle_time")
    ymd = F.date_format(c, "yyyyMMdd")
    cc = F.date_format(c, "HH")
    last = F.when(F.col("model") == "gfs", F.lit(LEAD_HOURS["gfs"][1])).when(F.col("model") == "hrrr", F.lit(LEAD_HOURS["hrrr"][1]))
    h = F.col("forecast_hour")
    directory = (
        F.when(F.col("model") == "gfs", F.format_string("/gfs.%s/%s/atmos", ymd, cc))
        .when(F.col("model") == "hrrr", F.format_string("/hrrr.%s/%s/", ymd, cc))
    )
    name = (
        F.when(F.col("model") == "gfs", F.format_string("gfs.t%sz.pgrb2.0p25.f%03d", cc, h))
        .when(F.col("model") == "hrrr", F.format_string("hrrr.t%sz.wrfsfcf%02d.grib2", cc, h))
    )
    return (
        cycles.where(last.isNotNull())
        .select("model", "cycle_time", F.explode(F.sequence(F.lit(0), last)).alias("forecast_hour"))
        .select("model", "cycle_time", "forecast_hour", directory.alias("directory"), name.alias("file_name"))
    )


def listed_archive_files(listing: DataFrame) -> DataFrame:
    """Forecast archive listing as (model, first path segment, file name), repeats collapsed."""
    bucket_model = None
    for model, bucket in ARCHIVE_BUCKETS.items():
        cond = F.col("bucket") == bucket
        bucket_model = F.when(cond, model) if bucket_model is None else bucket_model.when(cond, model)
    return (
        listing.where(F.col("bucket").isin(list(ARCHIVE_BUCKETS.values())))
        .select(
            bucket_model.alias("model"),
            F.split(F.col("path"), "/")[0].alias("first"),
            last_segment(F.col("path")).alias("file_name"),
        )
        .distinct()
        .withColumn("present", F.lit(True))
    )


def cycle_availability(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Per cycle: whether lead hour 0 is listed, how many expected files are absent and which hours."""
    listed = listed_archive_files(listing)
    expect = files.withColumn("first", F.concat_ws(".", F.col("model"), F.date_format("cycle_time", "yyyyMMdd")))
    j = expect.join(listed, ["model", "first", "file_name"], "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    return j.groupBy("model", "cycle_time").agg(
        F.coalesce(F.bool_or((F.col("forecast_hour") == 0) & present), F.lit(False)).alias("available"),
        F.count_if(~present).alias("missing"),
        F.sort_array(F.collect_list(F.when(~present, F.col("forecast_hour")))).alias("missing_hours"),
    )


def station_days(stations: DataFrame, start: str, end: str) -> DataFrame:
    """ASOS stations (normalised, distinct) times each day of [start, end], with archive names."""
    ids = stations.where(F.col("network") == "ASOS").select(normalize_station("station").alias("station")).distinct()
    days = ids.select("station", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    d = F.col("day")
    name = F.format_string("%s_%s_%s.csv", F.col("station"), F.date_format(d, "yyyyMMdd"), F.date_format(F.date_add(d, 1), "yyyyMMdd"))
    prefix = F.format_string("%s/%s", F.date_format(d, "yyyy/MM/dd"), F.col("station"))
    return days.select("station", "day", name.alias("file_name"), prefix.alias("prefix"))


def goes_conus_files(listing: DataFrame) -> DataFrame:
    """CONUS radiance files of the satellite buckets, with satellite, band and directory hour."""
    sat = None
    for bucket, name in GOES_BUCKETS.items():
        cond = F.col("bucket") == bucket
        sat = F.when(cond, name) if sat is None else sat.when(cond, name)
    parts = F.split(F.col("path"), "/")
    day_text = F.concat(parts[1], parts[2])
    return listing.where(F.col("bucket").isin(list(GOES_BUCKETS)) & F.col("path").startswith(CONUS_RADIANCE_PRODUCT)).select(
        sat.alias("satellite"),
        "path",
        last_segment(F.col("path")).alias("name"),
        F.try_to_timestamp(F.concat(day_text, parts[3]), F.lit("yyyyDDDHH")).alias("hour_start"),
        F.try_to_date(day_text, "yyyyDDD").alias("day"),
    )


def latest_band_file(listing: DataFrame) -> DataFrame:
    """Per satellite, hour and band, the lexically greatest CONUS radiance path."""
    f = goes_conus_files(listing).withColumn("band", F.regexp_extract("name", r"-M6C(\d{2})", 1))
    f = f.where(F.col("band") != "").withColumn("band", F.col("band").cast("int"))
    return f.groupBy("satellite", "hour_start", "band").agg(F.max("path").alias("file"))


def latest_scan_time(listing: DataFrame) -> DataFrame:
    """Per satellite and day, the scan end time of the day's last CONUS radiance file."""
    f = goes_conus_files(listing)
    last = f.groupBy("satellite", "day").agg(F.max("path").alias("path"))
    e = F.regexp_extract(last_segment(F.col("path")), r"_e(\d{13})", 1)
    return last.select("satellite", "day", F.try_to_timestamp(e, F.lit("yyyyDDDHHmmss")).alias("scan_end"))


def latest_radar_volumes(listing: DataFrame, max_files: int = 1) -> DataFrame:
    """Per site and day, the ``max_files`` greatest complete volume names (``_V06`` or ``_V03``)."""
    parts = F.split(F.col("path"), "/")
    f = listing.where((F.col("bucket") == RADAR_BUCKET) & (F.size(parts) == 5)).select(
        parts[3].alias("site"),
        F.try_to_date(F.concat_ws("-", parts[0], parts[1], parts[2]), "yyyy-MM-dd").alias("day"),
        parts[4].alias("name"),
        "path",
    )
    f = f.where(F.col("name").endswith("_V06") | F.col("name").endswith("_V03")).dropDuplicates(["path"])
    if max_files == 1:
        return f.groupBy("site", "day").agg(F.max_by("path", "name").alias("path"))
    w = Window.partitionBy("site", "day").orderBy(F.col("name").desc())
    return f.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_files).select("site", "day", "path")


def filename_fields(listing: DataFrame) -> DataFrame:
    """Station from station file names, band from satellite file names."""
    f = listing.select("bucket", "path").distinct()
    name = last_segment(F.col("path"))
    station = F.when(
        F.col("bucket") == ASOS_BUCKET, F.when(name.contains("_"), F.substring_index(name, "_", 1)).otherwise(F.lit("UNKNOWN"))
    )
    band_text = F.regexp_extract(name, r"C(\d{2})", 1)
    band = F.when(F.col("bucket").startswith("wx-archive-goes"), F.when(band_text != "", band_text.cast("int")).otherwise(F.lit(0)))
    return f.select("bucket", "path", station.alias("station"), band.alias("band"))


def retention_plan(listing: DataFrame, keep_cycles: int = 3, bucket: str = STORE_BUCKET) -> DataFrame:
    """Store paths to delete so that each source keeps its newest ``keep_cycles`` cycles.

    A cycle key is the path up to the ``.zarr`` segment, or its first five segments. Keys are ranked
    per source on the distinct keys only, then the expired keys are joined back to the paths. This
    returns a plan; deleting is a separate, explicit step.
    """
    if keep_cycles < 1:
        raise ValueError("keep_cycles must be at least 1")
    segs = F.split(F.col("path"), "/")
    zarr_at = F.array_position(F.transform(segs, lambda s: s.endswith(".zarr")), True)
    key = F.when(zarr_at > 0, F.array_join(F.slice(segs, 1, zarr_at.cast("int")), "/")).otherwise(
        F.array_join(F.slice(segs, 1, 5), "/")
    )
    paths = listing.where(F.col("bucket") == bucket).select(segs[0].alias("source"), key.alias("cycle_key"), "path").distinct()
    keys = paths.select("source", "cycle_key").distinct()
    w = Window.partitionBy("source").orderBy(F.col("cycle_key").desc())
    expired = keys.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > keep_cycles).drop("_rank")
    return paths.join(expired, ["source", "cycle_key"], "left_semi")


def station_catalog(stations: DataFrame) -> DataFrame:
    """One row per normalised id: listing count, networks, validity and a position.

    ASOS ids get the K prefix; radar ids are only trimmed and upper-cased. The position comes from a
    row with a latitude, preferring rows not at (0, 0), then the greatest name.
    """
    asos = F.col("network") == "ASOS"
    sid = F.when(asos, normalize_station("station")).otherwise(F.upper(F.trim("station")))
    s = stations.withColumn("id", sid)
    has_lat = F.col("lat").isNotNull()
    not_null_island = ~((F.col("lat") == 0) & (F.col("lon") == 0))
    pick_order = F.when(has_lat, F.struct(not_null_island.alias("a"), F.col("name").alias("b"), F.col("lat").alias("c"), F.col("lon").alias("d")))
    picked = F.max_by(F.struct("name", "lat", "lon"), pick_order)
    g = s.groupBy("id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_set("network")).alias("networks"),
        picked.alias("_p"),
    )
    return g.select(
        "id",
        "listings",
        "networks",
        F.coalesce(F.col("id").rlike("^[A-Z0-9]{4}$"), F.lit(False)).alias("valid"),
        F.col("_p")["name"].alias("name"),
        F.col("_p")["lat"].alias("lat"),
        F.col("_p")["lon"].alias("lon"),
    )


def scheduled_cycles(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every ``(model, cycle_time)`` that the models run between two UTC times, both included."""
    hours = spark.createDataFrame(list(CYCLE_HOURS.items()), "model string, every int")
    times = F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.make_interval(hours=F.col("every")))
    return hours.select("model", F.explode(times).alias("cycle_time"))


def backfill_plan(cycles: DataFrame, run_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The cycles that no run has ingested, with their attempts, last error and what the archive lists of them.

    A cycle can be recovered when its lead hour 0 is listed. Runs are reduced to one row per cycle before they meet the plan.
    """
    tried = run_rows.where(F.col("source").isin(list(LEAD_HOURS))).groupBy("source", "cycle_time").agg(
        F.count("*").alias("attempts"), F.max_by("error", F.struct("ts", "seq")).alias("last_error"), F.bool_or("success").alias("ingested")
    )
    files = cycle_availability(cycle_files(cycles), listing).withColumnRenamed("model", "source")
    expected = F.create_map(*(F.lit(x) for model, (first, last) in LEAD_HOURS.items() for x in (model, last - first + 1)))
    return files.join(tried, ["source", "cycle_time"], "left").where("ingested is not true").select(
        "source",
        "cycle_time",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        "last_error",
        F.col("available").alias("recoverable"),
        (expected[F.col("source")] - F.col("missing")).alias("files_listed"),
    )


def scan_fetch_plan(stations: DataFrame, listing: DataFrame, start: str, end: str) -> DataFrame:
    """Radar and satellite downloads between two UTC times: a row per site and day, and per satellite, hour and band.

    ``prefix`` is the archive folder to look in and ``file`` the newest complete file that the listing has there, or null.
    """
    sites = stations.where("network = 'NEXRAD'").select(normalize_station("station").alias("target")).distinct()
    start, end = (F.lit(t).cast("timestamp") for t in (start, end))
    period = F.col("period")
    radar = sites.withColumn("period", F.explode(F.sequence(F.date_trunc("day", start), end, F.expr("interval 1 day")))).select(
        F.lit("nexrad").alias("source"),
        "target",
        F.lit(None).cast("int").alias("band"),
        "period",
        F.concat_ws("/", F.lit(RADAR_BUCKET), F.date_format(period, "yyyy/MM/dd"), "target").alias("prefix"),
    )
    satellites = listing.sparkSession.createDataFrame(list(GOES_BUCKETS.items()), "bucket string, target string")
    scans = satellites.withColumn("period", F.explode(F.sequence(F.date_trunc("hour", start), end, F.expr("interval 1 hour")))).select(
        F.lit("goes").alias("source"),
        "target",
        F.explode(F.sequence(F.lit(1), F.lit(GOES_BANDS))).alias("band"),
        "period",
        F.concat("bucket", F.lit("/" + CONUS_RADIANCE_PRODUCT), F.date_format(period, "yyyy/DDD/HH")).alias("prefix"),
    )
    # Radar files count as band 0, so that one join by prefix and band serves both.
    name, band = last_segment(F.col("path")), F.regexp_extract("path", r"-M6C(\d{2})[^/]*$", 1)
    complete = (F.col("bucket") == RADAR_BUCKET) & (name.endswith("_V06") | name.endswith("_V03"))
    kind = F.when(complete, 0).when(F.col("bucket").isin(list(GOES_BUCKETS)) & (band != ""), band.cast("int"))
    found = listing.select(F.regexp_replace(F.concat_ws("/", "bucket", "path"), "/[^/]*$", "").alias("prefix"), kind.alias("kind"), "path")
    newest = found.where("kind is not null").groupBy("prefix", "kind").agg(F.max("path").alias("file"))
    plan = radar.unionByName(scans).withColumn("kind", F.coalesce("band", F.lit(0)))
    return plan.join(newest, ["prefix", "kind"], "left").select("source", "target", "band", "period", "prefix", "file")
