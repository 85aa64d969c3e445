"""Exact near-duplicate groups by the Jaccard distance between sets of word n-grams.

The distance 1 - J is a metric, and the join works in its regions. Fixed pivots would not do for a whole
corpus: nearly all texts are at distance 1 from any of them, and every region would hold every text. So
regions are first cut by parts of the n-gram space, such that close sets agree wholly in at least one part;
in each region the join then goes on from pivots, with windows by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratoflow.llm.arrays import BYTE_CODES, Rolling, byte_blocks, mix
from stratoflow.llm.components import components
from stratoflow.llm.scratch import checkpointed, counted, written
from stratoflow.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
#: Byte codes with A-Z as a-z.
LOWER_CODES = BYTE_CODES[np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))]
WEIGHTS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
#: Sets whose regions a task remembers having sent, so that it sends copies only once.
REMEMBERED = 500_000
#: Members of a region that one task compares with all others of it.
REGION_BLOCK = 2000
#: Rows of two or three numbers that may be sent to every task, so that texts and sets stay where they are.
SENT_ROWS = 500_000


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of ``words`` words; a shorter text is one run."""
    blank = BLANK[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[1:]
    edge[offsets] = True
    ends = np.flatnonzero(~blank & edge[1:]) + 1
    hashes = Rolling(LOWER_CODES[data])(starts, ends)
    runs = max(len(hashes) - words + 1, 0)
    joined = np.zeros(runs, np.uint64)
    for i in range(words):
        joined += hashes[i : i + runs] * WEIGHTS[i]
    joined = mix(joined)
    bounds = np.searchsorted(starts, offsets).tolist()
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - first >= words:
            yield np.unique(joined[first : end - words + 1])
        elif end > first:
            own = hashes[first:end]
            yield mix((own * WEIGHTS[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))
        else:
            yield hashes[:0]


@cache
def size_classes(percent: int, largest: int) -> list[int]:
    """Smallest set sizes of the classes: similar sets are in one class or in two that follow each other."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, 100 * (bounds[-1] - 1) // percent + 1))
    return [*bounds, max(bounds[-1] + 1, 100 * (bounds[-1] - 1) // percent + 1)]


def regions(own: np.ndarray, percent: int) -> np.ndarray:
    """The regions of a set, at least one of which it shares with every other set that is similar enough.

    Similar sets of sizes m and n differ in at most (m + n) * (100 - percent) / (100 + percent) members. With
    one part of the hash space more than that, they agree in some part. To agree in an empty part says nothing,
    and would bring a share of all sets together. So there are some parts more, and a set names its empty parts
    only in the rare case that the others are too few for one of them to be sure to agree.
    """
    bounds = size_classes(percent, 1 << max(10, len(own).bit_length() + 1))
    at = int(np.searchsorted(bounds, len(own), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own + np.uint64(1)))])
    found = []
    for lower in (at - 1, at) if at else (at,):
        differing = (bounds[lower + 1] + bounds[lower + 2] - 2) * (100 - percent) // (100 + percent)
        if differing:
            empty = (differing + 1) * np.exp(-(bounds[lower + 1] - 1) / (differing + 1))
            parts = differing + 1 + int(np.ceil(empty + 2 * np.sqrt(empty)))
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            cut = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
            names = np.arange(parts, dtype=np.uint64) + np.uint64((lower + 1) << 32)
            named = mix((sums[cut[1:]] - sums[cut[:-1]]) ^ mix(names))
            largest = bounds[lower + 1] - 1 if lower < at else min(bounds[lower + 2] - 1, 100 * len(own) // percent)
            filled = cut[1:] > cut[:-1]
            enough = filled.sum() > (len(own) + largest) * (100 - percent) // (100 + percent)
            found.append(named[filled] if enough else named)
    return np.concatenate(found) if found else own[:0]


def _name(own: np.ndarray) -> int:
    """A set's own 64-bit name."""
    return int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own)))[0].view(np.int64))


def _described(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Key, size and name of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for _, _, offsets, data in byte_blocks(batch.column(1)):
                for own in shingle_sets(offsets, data, words):
                    sizes.append(len(own))
                    names.append(_name(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["key", "n_shingles", "name"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"key {kind}, n_shingles long, name long")


def _placed(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(name, region) of every set, once per task.

    Of a region's number 40 bits are kept, and it comes last, as that makes the shuffled rows a good deal smaller. Regions
    that fall together by chance only add a few comparisons.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, _, offsets, data in byte_blocks(batch.column(0)):
                names, found = [], []
                for own in shingle_sets(offsets, data, words):
                    if len(own) and (name := _name(own)) not in sent:
                        sent.add(name)
                        found.append(regions(own, percent))
                        names.append(name)
                if len(sent) > REMEMBERED:
                    sent.clear()
                if found:
                    names = np.repeat(np.array(names, np.int64), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array((np.concatenate(found) >> np.uint64(24)).view(np.int64))], ["name", "region"])

    return docs.select(text).mapInArrow(place, "name long, region long")


def _parities(own: np.ndarray) -> np.ndarray:
    """For each of 512 parts of the hash space, whether the set's members there are odd in number.

    Two sets whose parities differ in d parts differ in d members at least.
    """
    odd = np.bincount((own & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """(name, size, shingles, parities) of the documents' sets."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, offsets, data in byte_blocks(batch.column(0)):
                own = list(shingle_sets(offsets, data, words))
                columns = [pa.array([_name(o) for o in own], pa.int64()), pa.array([len(o) for o in own], pa.int64())]
                for arrays in (own, [_parities(o) for o in own]):
                    bounds = pa.array(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(arrays).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["name", "size", "shingles", "parities"])

    return docs.select(text).mapInArrow(build, "name long, size long, shingles array<long>, parities array<long>")


def _sent(rows: DataFrame) -> DataFrame:
    """The rows, worked out now, with the advice to send them to every task if they are few."""
    rows, count = counted(rows)
    return F.broadcast(rows) if count <= SENT_ROWS else rows


def _may_link(percent: int) -> Column:
    """Whether ``parities`` and ``other_parities`` differ in no more parts than similar sets have different members."""
    differing = reduce(add, (F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("other_parities")[i])) for i in range(8)))
    return differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _measured(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (name, pivot) that may link, with the sizes of their sets' intersection and union.

    Parities and sizes rule most other pairs out, so only sets that are needed for the rest are moved.
    """
    marks = sets.select("name", "size", "parities")
    marked = pairs.join(marks, "name").join(marks.toDF("pivot", "other_size", "other_parities"), "pivot")
    close = _sent(marked.where(_may_link(percent)).select("name", "pivot"))
    own = sets.select("name", F.col("shingles").alias("own")).join(close, "name")
    other = sets.select(F.col("name").alias("pivot"), F.col("shingles").alias("other")).join(close, "pivot", "left_semi")
    common = F.size(F.array_intersect("own", "other")).alias("common")
    both = own.join(other, "pivot").select("name", "pivot", common, (F.size("own") + F.size("other")).alias("total"))
    return checkpointed(both.select("name", "pivot", "common", (F.col("total") - F.col("common")).alias("united")))


def _joined(labels: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The labels after the similar ones among the measured pairs have been linked."""
    links = measured.where(100 * F.col("common") >= percent * F.col("united"))
    edges = links.join(labels.toDF("name", "a"), "name").join(labels.toDF("pivot", "b"), "pivot").select("a", "b")
    joined = components(edges)
    return checkpointed(labels.join(joined, labels.label == joined.node, "left").select("name", F.coalesce("component", "label").alias("label")))


def _open(members: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """The members, with labels, of the regions that hold more than one label yet, and their number."""
    region = Window.partitionBy("region")
    labelled = members.join(labels, "name").withColumn("least", F.min("label").over(region)).withColumn("most", F.max("label").over(region))
    return counted(labelled.where("least < most").drop("least", "most"))


def _pairs(facing: DataFrame) -> DataFrame:
    return facing.select(F.least("name", "pivot").alias("name"), F.greatest("name", "pivot").alias("pivot")).distinct()


def _turns(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The labels after turns of new pivots in the regions that hold more than one label.

    In each turn a region's members are measured against one of them, drawn anew, if their labels differ. A member with
    many links finds one of them in a few turns, at the cost of one pair a turn, while comparing all with all would find
    every one. It ends when a turn settles less than a tenth of what was open.
    """
    (unsettled, before), turn = _open(members, labels), 0
    while before:
        turn += 1
        drawn = unsettled.groupBy("region").agg(F.min(F.struct(F.xxhash64("name", F.lit(turn)), "name", "label")).alias("drawn"))
        facing = unsettled.join(drawn, "region").where("label != drawn.label").select("name", F.col("drawn.name").alias("pivot"))
        labels = _joined(labels, _measured(_pairs(facing), sets, percent), percent)
        unsettled, after = _open(unsettled.select("region", "name"), labels)
        if after > 0.9 * before:
            break
        before = after
    return labels


def _labels(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(name, label) with one label for all sets that links connect.

    Every region's smallest name is its pivot. First each set is measured against one pivot only, the nearest,
    which is the one that it shares most regions with; that connects most of what belongs together. Regions
    whose members are then all connected are done. In the others every member is measured against the pivot, and then against others in turn.
    Where that leaves members apart, they are compared with each other, but only if their distances from the
    pivot differ by no more than the radius, as the triangle inequality demands of a link, and if their
    parities differ in no more parts than similar sets have different members.
    """
    labels = checkpointed(members.select("name", F.col("name").alias("label")).distinct())
    first = F.min("name").over(Window.partitionBy("region")).alias("pivot")

    shared = members.select("name", first).where("name != pivot").groupBy("name", "pivot").count()
    nearest = shared.groupBy("name").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    labels = _joined(labels, _measured(_pairs(nearest), sets, percent), percent)

    left = _open(members, labels)[0].select("region", "name", first)
    measured = _measured(_pairs(left.where("name != pivot")), sets, percent)
    labels = _joined(labels, measured, percent)

    labels = _turns(left.select("region", "name"), labels, sets, percent)

    distance = (1 - F.col("common") / F.col("united")).alias("distance")
    known = measured.select("name", "pivot", distance).unionByName(measured.select(F.col("pivot").alias("name"), F.col("name").alias("pivot"), distance))
    # Of members too far from the pivot to link with it, the distance may be unknown.
    left, _ = _open(left.where("name != pivot").join(known, ["name", "pivot"], "left").select("region", "name", "distance"), labels)
    region = Window.partitionBy("region")
    left = left.join(sets.select("name", "size", "parities"), "name")
    left = left.withColumn("block", F.floor((F.row_number().over(region.orderBy("name")) - 1) / REGION_BLOCK)).withColumn("last", F.count("*").over(region))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("last") - 1) / REGION_BLOCK))).alias("block")
    left = checkpointed(left)
    other = left.select("region", blocks, *(F.col(c).alias(f"other_{c}") for c in ("name", "label", "distance", "size", "parities")))
    near = (
        (F.col("name") < F.col("other_name"))
        & (F.col("label") != F.col("other_label"))
        & F.coalesce(F.abs(F.col("distance") - F.col("other_distance")) <= (100 - percent) / 100 + 1e-9, F.lit(True))
        & _may_link(percent)
    )
    same = (left.region == other.region) & (left.block == other.block)
    facing = left.join(other, same & near).select("name", F.col("other_name").alias("pivot"))
    return _joined(labels, _measured(facing.distinct(), sets, percent), percent)


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two documents link when the sets of their distinct runs of ``words`` words, with A-Z in lower case, have a
    Jaccard similarity of ``percent`` or more; no link is missed. A text with fewer words is one run; one
    without words, or null, has none and is alone. Repeated rows get a row each and share their component; other
    columns are ignored; an empty table gives no rows. N-grams and sets are compared by 64-bit hashes.
    """
    described = written(_described(docs, key, text, words), "sets")
    region = Window.partitionBy("region")
    placed = _placed(docs, text, words, percent)
    shared = placed.withColumn("least", F.min("name").over(region)).withColumn("most", F.max("name").over(region)).where("least < most")
    members = written(shared.select("region", "name").distinct(), "regions")

    wanted = members.select("name").distinct()
    owners = _sent(described.join(wanted, "name").groupBy("name").agg(F.min("key").alias("owner")))
    sets = written(_sets(docs.join(owners, docs[key] == owners.owner).select(docs[text]), text, words).dropDuplicates(["name"]), "shingles")
    labels = _labels(members, sets, percent)

    named = described.join(labels, "name", "left").withColumn("label", F.coalesce("label", "name"))
    least = named.where("label is not null").groupBy(F.col("label").alias("of")).agg(F.min("key").alias("least"))
    found = named.join(least, named.label == least.of, "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.coalesce("least", "key").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least nine tenths of their three-word runs, directly or through others?"""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)
