"""Fetching planned files from an archive into a store, with a ledger of every attempt."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.session import checkpoint_root
from stratoflow.sources.published import publish, published

FILE = ["bucket", "path"]
#: Bytes of files that one task fetches; a larger file is a task of its own.
LOT_BYTES = 64 << 20
#: Files that are dealt out together. Each such group leaves one lot part-filled.
GROUP_FILES = 100_000


def in_lots(files: DataFrame) -> DataFrame:
    """The files with a ``lot``: files of one lot have about LOT_BYTES together, going by ``size_bytes``."""
    groups = files.count() // GROUP_FILES + 1
    group = F.pmod(F.xxhash64(*FILE), F.lit(groups))
    before = Window.partitionBy("group").orderBy(F.desc("size_bytes"), *FILE).rowsBetween(Window.unboundedPreceding, -1)
    lot = F.floor(F.coalesce(F.sum("size_bytes").over(before), F.lit(0)) / LOT_BYTES)
    return files.withColumn("group", group).withColumn("lot", F.struct("group", lot.alias("number"))).drop("group")


def fetch_files(plan: DataFrame, archive: DataFrame, store: str) -> DataFrame:
    """Fetch the planned files (bucket, path) that the store lacks, and tell the last outcome for each planned file.

    ``archive`` has bucket, path and content. The outcome is fetched, absent (no such file), refused (null content) or
    empty; only fetched files are stored, with their SHA-256, and only those are left out of later runs. A file planned
    twice is fetched once, and one failure keeps no other file from coming. Tables in ``store``: ``files`` and ``ledger``.
    A run that breaks off leaves both as they were, save that files which came may lack their ledger row; they are then
    fetched again and replaced.
    """
    spark = plan.sparkSession
    checkpoint_root(spark)
    planned = plan.select(*FILE).distinct()
    ledger = published(spark, f"{store}/ledger")
    wanted = planned if ledger is None else planned.join(ledger.where("outcome = 'fetched'"), FILE, "left_anti")
    sizes = archive.groupBy(*FILE).agg(F.max(F.octet_length("content")).cast("long").alias("size_bytes"), F.lit(True).alias("there"))
    outcome = F.when(F.col("there").isNull(), "absent").when(F.col("size_bytes").isNull(), "refused").when(F.col("size_bytes") == 0, "empty")
    tried = wanted.join(sizes, FILE, "left").select(*FILE, "size_bytes", outcome.otherwise("fetched").alias("outcome")).checkpoint()

    lots = in_lots(tried.where("outcome = 'fetched'").select(*FILE, "size_bytes")).checkpoint()
    count = lots.select("lot").distinct().count()
    contents = archive.select(*FILE, "content").where("octet_length(content) > 0").join(lots, FILE).dropDuplicates(FILE)
    dealt = contents.repartition(max(count, 1), "lot").select(*FILE, "size_bytes", F.sha2("content", 256).alias("sha256"), "content")
    publish(dealt, f"{store}/files")
    attempt = F.lit(time.time_ns()).alias("attempt")
    publish(tried.select(*FILE, "outcome", "size_bytes", attempt), f"{store}/ledger")

    newest = F.max_by(F.struct("outcome", "size_bytes"), "attempt").alias("last")
    last = published(spark, f"{store}/ledger").groupBy(*FILE).agg(newest, F.count("*").alias("attempts"))
    return planned.join(last, FILE).select(*FILE, "last.*", "attempts")


def fetched_files(plan: DataFrame, store: str) -> DataFrame:
    """The stored contents of the planned files: bucket, path, size_bytes, sha256 and content, each file once."""
    return published(plan.sparkSession, f"{store}/files").join(plan.select(*FILE).distinct(), FILE, "left_semi").dropDuplicates(FILE)
