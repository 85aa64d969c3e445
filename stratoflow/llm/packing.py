"""Packing of tokenized documents into training sequences of one length with balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm.arrays import text_blocks
from stratoflow.llm.pretokens import piece_table, tokenizer_file
from stratoflow.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Text bytes whose documents are packed together in one task; each such group leaves at most one sequence part-filled.
GROUP_BYTES = 16 << 20
#: Cost of a piece of n tokens: n + n * n / LINEAR_TOKENS, so attention costs as much as the rest at that length.
LINEAR_TOKENS = 4096


def piece_cost(tokens: int) -> float:
    return tokens + tokens * tokens / LINEAR_TOKENS


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, skip, length, sequence, offset) for pieces given in descending length.

    There are just as many sequences as the tokens need. Each piece goes to the sequence of lowest cost
    that has room; what doesn't fit there goes on to the next one.
    """
    sequences = -(-sum(lengths) // capacity)
    heap = [(0.0, s) for s in range(sequences)]
    used = [0] * sequences
    placed = []
    for piece, length in enumerate(lengths):
        skip = 0
        while skip < length:
            cost, sequence = heapq.heappop(heap)
            part = min(length - skip, capacity - used[sequence])
            placed.append((piece, skip, part, sequence, used[sequence]))
            used[sequence] += part
            skip += part
            if used[sequence] < capacity:
                heapq.heappush(heap, (cost + piece_cost(part), sequence))
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of the documents' token ids, laid into sequences of at most ``capacity`` tokens.

    Every document is its ids and then ``end_id``; a null or empty text is that one id. Whole runs of
    ``capacity`` ids make sequences of their own. The rest of each document is packed with the rests of
    its group, which a hash of key and text size deals out, so a hot source spreads over all groups.
    One row per piece: the key, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``, gapless from 0 in each sequence.
    Repeated rows are packed each; other columns are ignored; no rows give no pieces.
    """
    kind = docs.schema[key].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = total // GROUP_BYTES + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(tokenizer, with_ids=True)
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                row, start, sizes, ids = [], [], [], []
                for i, own in enumerate(pieces.encode(texts)):
                    own = np.append(own, np.uint32(end_id))
                    for at in range(0, len(own), capacity):
                        row.append(first + i)
                        start.append(at)
                        sizes.append(len(own))
                        ids.append(own[at : at + capacity].tobytes())
                take = pa.array(row, pa.int64())
                columns = [batch.column(0).take(take), batch.column(1).take(take), pa.array(start, pa.int64())]
                columns += [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [key, "pack", "start", "doc_tokens", "ids"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        group = table.column("pack")[0].as_py()
        ids = table.column("ids").to_pylist()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        keys = pc.rank(table.column(key), "ascending", tiebreaker="dense").to_numpy()
        order = np.lexsort((table.column("start").to_numpy(), keys, -lengths))
        placed = np.array(assign(lengths[order].tolist(), capacity), np.int64).reshape(-1, 5)
        take, skip, length, sequence, offset = placed.T
        take = order[take]
        parts = [ids[i][4 * s : 4 * (s + n)] for i, s, n in zip(take.tolist(), skip.tolist(), length.tolist(), strict=True)]
        return pa.table(
            {
                key: table.column(key).take(take),
                "start": table.column("start").to_numpy()[take] + skip,
                "length": length,
                "ids": pa.array(parts, pa.binary()),
                "doc_tokens": table.column("doc_tokens").take(take),
                "sequence_id": sequence * groups + group,
                "offset": offset,
            }
        )

    group = F.pmod(F.xxhash64(F.col(key), F.octet_length(text)), F.lit(groups)).alias("pack")
    cut = docs.select(F.col(key), group, F.col(text)).mapInArrow(
        encode, f"`{key}` {kind}, pack long, start long, doc_tokens long, ids binary"
    )
    return cut.groupBy("pack").applyInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of the corpus lie in the training sequences? Ids are given by their CRC-32."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
