"""Exact top-k search by inner product with a KD-tree on every shard of the vectors."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.llm.scratch import written
from stratoflow.tables import read_table

TOP_K = 5
SCALE = 256
#: Vectors in a shard, whose tree is built and searched in one task, and queries that a task takes at a time.
SHARD_VECTORS = 16384
SLICE_QUERIES = 2048
LEAF_VECTORS = 128
EXACT = 2**53
NEIGHBOURS = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree in arrays: each node has a tight box, its smallest id, and two children or a range of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.low, self.high, self.least, self.children, self.ranges = [], [], [], [], []
        order = np.arange(len(ids))
        stack = [(0, len(ids), -1)]
        while stack:
            start, end, parent = stack.pop()
            node, own = len(self.low), vectors[order[start:end]]
            if parent >= 0:
                self.children[parent].append(node)
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.least.append(int(ids[order[start:end]].min()))
            self.children.append([])
            self.ranges.append((start, end))
            spread = self.high[-1] - self.low[-1]
            if end - start > LEAF_VECTORS and spread.max() > 0:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argsort(own[:, spread.argmax()], kind="stable")]
                stack += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, query: np.ndarray, own: int, k: int, score: int | None, vec_id: int | None) -> list[tuple[int, int]]:
        """The (-score, id) pairs that beat the given kth best, at most k of them, best first.

        Nodes are visited by the largest score their box allows. The search ends when not even that
        box could hold a pair better than the kth best so far.
        """
        positive = query > 0
        bounds = -np.where(positive, self.high * query, self.low * query).sum(1)
        worst = (-score, vec_id) if score is not None else None
        best: list[tuple[int, int]] = []
        heap = [(bounds[0], self.least[0], 0)]
        while heap:
            bound, least, node = heapq.heappop(heap)
            if worst is not None and (bound, least) > worst:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (bounds[child], self.least[child], child))
                continue
            start, end = self.ranges[node]
            scores, ids = -(self.vectors[start:end] @ query), self.ids[start:end]
            near = np.flatnonzero((scores <= worst[0]) & (ids != own) if worst else ids != own)
            if len(near) > k:
                near = near[np.lexsort((ids[near], scores[near]))[:k]]
            found = [(int(s), int(i)) for s, i in zip(scores[near].tolist(), ids[near].tolist(), strict=True)]
            best = heapq.nsmallest(k, best + [f for f in found if worst is None or f < worst])
            if len(best) == k:
                worst = best[-1]
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors, as floats where those are exact and as Python's integers beyond that."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    largest = float(np.abs(flat.astype(np.float64)).max())
    dims = len(flat) // len(table)
    return flat.reshape(len(table), dims).astype(np.float64 if largest * largest * dims < EXACT else object)


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's best k in each shard it comes with, if they beat the kth pair it knows."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = ([], [], [])
        if len(vectors) and len(queries):
            tree, matrix = Tree(vectors.column("vec_id").to_numpy(), _matrix(vectors)), _matrix(queries)
            if matrix.dtype == object or tree.vectors.dtype == object:
                matrix, tree.vectors = matrix.astype(object), tree.vectors.astype(object)
            known = zip(*(queries.column(c).to_pylist() for c in ("vec_id", "kth_score", "kth_id")), strict=True)
            for query, (own, score, vec_id) in zip(matrix, known, strict=True):
                for negative, found in tree.search(query, own, k, score, vec_id):
                    for column, value in zip(out, (own, found, max(-(2**63), min(2**63 - 1, -negative))), strict=True):
                        column.append(value)
        return pa.table([pa.array(c, pa.int64()) for c in out], names=["query_id", "vec_id", "score"])

    keys = ["dims", "shard", "slice"]
    queries = queries.toDF(*queries.columns)
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, NEIGHBOURS)


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP_K, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row: query_id, rank from 1, vec_id, score.

    Components are scaled by 256 and rounded down, so scores are whole numbers and exact; those beyond the
    range of long stop at its ends. A row never finds itself, ties go to the smaller id, and a query has
    fewer results only where there are fewer candidates. Null keys, and vectors that are null, empty or hold
    nulls or non-finite numbers, take no part; vectors of different length don't meet; of rows that repeat a
    key the largest vector counts.

    Vectors are dealt over shards by a hash of their key, so equal ones spread as well. A query first
    searches its own shard; the kth score found there goes with it to all others, whose trees then drop
    whatever can't beat it.
    """
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(bad, F.lit(True)))
    scaled = usable.select(
        F.col(key).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector"), is_query.alias("is_query")
    )
    scaled = written(scaled.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    shards = -(-max(scaled.count(), 1) // SHARD_VECTORS)
    slices = -(-max(scaled.where("is_query").count(), 1) // SLICE_QUERIES)
    hashed = F.xxhash64("vec_id")
    scaled = scaled.select("*", F.size("vector").alias("dims"), F.pmod(hashed, F.lit(shards)).alias("home"))

    stored = scaled.select("dims", F.col("home").alias("shard"), "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    asked = scaled.where("is_query").select("dims", "home", "vec_id", "vector", F.pmod(F.shiftright(hashed, 20), F.lit(slices)).cast("int").alias("slice"))
    nothing = F.lit(None).cast("long")
    near = written(_search_shards(stored, asked.select("*", F.col("home").alias("shard"), nothing.alias("kth_score"), nothing.alias("kth_id")), k), "near")

    best = F.struct((-F.col("score")).alias("negative"), "vec_id")
    kth = near.groupBy(F.col("query_id").alias("asked")).agg(F.count("*").alias("n"), F.max(best).alias("kth"))
    kth = kth.where(F.col("n") == k).select("asked", (-F.col("kth.negative")).alias("kth_score"), F.col("kth.vec_id").alias("kth_id"))
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home")))
    far = asked.join(kth, asked.vec_id == kth.asked, "left").select("dims", "vec_id", "vector", "slice", "kth_score", "kth_id", others.alias("shard"))
    found = near.unionByName(_search_shards(stored, far, k)) if shards > 1 else near
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
