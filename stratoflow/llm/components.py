"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.scratch import checkpointed, counted

#: Edges that one task connects by itself; only what lies in several such lots needs rounds over the whole graph.
LOT_EDGES = 200_000


def _least(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and for each the smallest node that these edges lead to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[least]


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node of a task's edges to the smallest that they lead to."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = _least(np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()]))
    yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node, all of them or the larger ones, to the smallest among them and it."""
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("least"))
    near = edges.join(least, edges.a == least.node)
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    both = near.select("b", "least").unionByName(least.select(F.col("node").alias("b"), "least"))
    return both.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) that can reach a smaller one: the smallest. Nodes are longs.

    Each task first connects a lot of edges by itself. If there are several lots, neighbours are then tied to the
    smallest one in turns until nothing changes, which takes a number of rounds that grows with the logarithm of the
    longest path. Groups are only ever reduced to a minimum, so a node with very many edges does no harm.
    """
    edges, count = counted(edges.where("a != b").select("a", "b"))
    lots = count // LOT_EDGES + 1
    edges = edges.coalesce(lots).mapInArrow(_connected, "a long, b long")
    if lots > 1:
        edges, last = checkpointed(edges.distinct()), None
        while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != last:
            edges, last = checkpointed(_stars(_stars(edges, larger_only=True), larger_only=False)), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
