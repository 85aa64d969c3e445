"""Removal of long substrings that start earlier in the corpus, from the order of sampled suffixes.

A suffix array over every byte would need many times the corpus on disk. Here, as in induced sorting, only
chosen suffixes are brought in order and the rest follows from them: each string of ``length`` bytes chooses
one suffix inside it by its content alone, so equal strings choose alike wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from stratoflow.llm.arrays import BYTE_CODES, Rolling, byte_blocks, mix
from stratoflow.llm.scratch import written
from stratoflow.tables import read_table

REPEATED_BYTES = 100
#: Bytes by which a suffix is chosen and first told apart.
SEED_BYTES = 32
#: Start positions of one text that are worked on at a time.
SPAN = 4 << 20
#: Columns that are joined to the documents for a while.
OWNER, MARKS, MORE = "_repeat_owner", "_repeat_marks", "_repeat_more"


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value in every window of ``width`` values."""
    at = np.arange(len(values))
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        right = least[step:]
        left = least[: len(right)]
        first = left <= right
        least, at = np.where(first, left, right), np.where(first, at[: len(right)], at[step:])
        reach += step
    return at


def _stretches(mask: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches inside the mask over which the value doesn't change."""
    places = np.flatnonzero(mask)
    if not len(places):
        return places, places
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) > 1) | (value[places[1:]] != value[places[:-1]])
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places)))


def chosen_suffixes(offsets: np.ndarray, data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, count, suffix, content): the strings at ``count`` starts from ``start`` on choose one suffix.

    ``suffix`` is the hash of the suffix's first bytes, ``content`` that of all bytes under those strings.
    """
    for base in range(0, len(data), SPAN) if len(offsets) == 2 else (0,):
        own = data[base : base + SPAN + length - 1] if len(offsets) == 2 else data
        if len(own) < length:
            continue
        hashes = Rolling(BYTE_CODES[own])
        places = np.arange(len(own) - SEED_BYTES + 1)
        seeds = hashes(places, places + SEED_BYTES)
        chosen = _first_least(seeds, length - SEED_BYTES + 1)
        text = np.searchsorted(offsets, np.arange(len(chosen)) + base, "right") - 1
        whole = np.arange(len(chosen)) + base + length <= offsets[text + 1]
        start, count = _stretches(whole, chosen)
        yield text[start], start + base - offsets[text[start]], count, seeds[chosen[start]], hashes(start, start + count + length - 1)


def _runs(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The chosen suffixes of all texts. Of equal texts in a batch only the first key's are worked out; the others are copies."""
    kind = docs.schema[key].dataType
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, codes = batch.column(0), batch.column(1).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            order = np.lexsort((pc.rank(keys, "ascending", tiebreaker="dense").to_numpy(), codes))
            leader = np.ones(len(order), bool)
            leader[1:] = codes[order[1:]] != codes[order[:-1]]
            group = np.cumsum(leader) - 1
            first = order[np.flatnonzero(leader)][group]
            copy = np.zeros(len(order), bool)
            copy[order] = pc.greater(keys.take(pa.array(order)), keys.take(pa.array(first))).to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.binary_length(batch.column(1).cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False)
            copies = np.flatnonzero(copy & (sizes >= length))
            names = mix(copies.astype(np.uint64) + np.uint64(sizes.sum())).view(np.int64)
            parts = [(copies, np.zeros(len(copies), np.int64), sizes[copies] - length + 1, names, names, np.ones(len(copies), bool))]
            rows = np.flatnonzero(~copy)
            for at, _, offsets, data in byte_blocks(batch.column(1).take(pa.array(rows))):
                for owner, start, count, suffix, content in chosen_suffixes(offsets, data, length):
                    parts.append((rows[at + owner], start, count, suffix.view(np.int64), content.view(np.int64), np.zeros(len(owner), bool)))
                if sum(len(p[0]) for p in parts) > 200_000:
                    yield _record(keys, parts)
                    parts = []
            if parts:
                yield _record(keys, parts)

    def _record(keys: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        owner, *columns = (np.concatenate(c) for c in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(owner)).cast(arrow), *map(pa.array, columns)], ["owner", "start", "count", "suffix", "content", "copied"]
        )

    rows = docs.where(F.col(key).isNotNull()).select(key, text)
    return rows.mapInArrow(run, f"owner {kind.simpleString()}, start long, count long, suffix long, content long, copied boolean")


def _excerpts(marked: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The bytes under the stretches that are still open."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, marks = (batch.column(batch.schema.get_field_index(c)) for c in (key, text, MARKS))
            rows, starts, suffixes, parts = [], [], [], []
            for row in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)).tolist():
                still_open = [m for m in marks[row].as_py() if m["suffix"] is not None]
                data = texts[row].as_py().encode() if still_open else b""
                for mark in still_open:
                    rows.append(row)
                    starts.append(mark["start"])
                    suffixes.append(mark["suffix"])
                    parts.append(data[mark["start"] : mark["start"] + mark["count"] + length - 1])
            columns = [pa.array(suffixes, pa.int64()), keys.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["suffix", "owner", "start", "part"])

    return marked.mapInArrow(cut, f"suffix long, owner {marked.schema[key].dataType.simpleString()}, start long, part binary")


def _induced(excerpts: DataFrame, length: int) -> DataFrame:
    """Stretches of starts whose strings an earlier excerpt of the same suffix has; excerpts come in that order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            suffixes, starts = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            columns = []
            for at, _, offsets, data in byte_blocks(batch.column(3)):
                places = np.arange(len(data) - length + 1)
                row = np.searchsorted(offsets, places, "right") - 1
                inside = places + length <= offsets[row + 1]
                places, row = places[inside], row[inside]
                if not len(places):
                    continue
                hashes = Rolling(BYTE_CODES[data])(places, places + length)
                again = np.ones(len(hashes), bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                own = suffixes[at + row]
                again |= (own == last) & np.isin(hashes, seen)
                tail = np.unique(hashes[own == own[-1]])
                last, seen = own[-1], np.union1d(seen, tail) if own[-1] == last else tail
                mask, rows = np.zeros(len(data), bool), np.zeros(len(data), np.int64)
                mask[places[again]] = True
                rows[places] = row
                first, count = _stretches(mask, rows)
                columns.append((at + rows[first], starts[at + rows[first]] + first - offsets[rows[first]], count))
            if not columns:
                continue
            owner, start, count = (np.concatenate(c) for c in zip(*columns, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(owner)), pa.array(start), pa.array(count)], ["owner", "start", "count"])

    ordered = excerpts.repartition("suffix").sortWithinPartitions("suffix", "owner", "start")
    return ordered.mapInArrow(compare, f"owner {excerpts.schema['owner'].dataType.simpleString()}, start long, count long")


def _without(data: bytes, marks: list[dict], length: int) -> tuple[bytes, int]:
    """The bytes that no repeated string covers, and the number of stretches taken out."""
    kept, at, spans = [], 0, 0
    reached = -1
    for start, end in sorted((m["start"], m["start"] + m["count"] + length - 1) for m in marks):
        start, end = min(start, len(data)), min(end, len(data))
        if start > reached and start < end:
            spans += 1
        if start > at:
            kept.append(data[at:start])
        at = reached = max(at, end)
    kept.append(data[at:])
    return b"".join(kept), spans


def drop_repeated_substrings(docs: DataFrame, length: int = REPEATED_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with ``kept_bytes``, their UTF-8 text without repeats, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a text with a smaller key, or
    further to the front of its own. Strings are judged on the texts as given and never cross them. A null text
    has no bytes; a row with a null key is neither compared nor cut; rows that repeat a key lose the same places.
    Columns of these four names are replaced, all others are kept. ``length`` is over 32. Strings are compared
    by 64-bit hashes.

    Stretches whose suffix is found nowhere else are done at once. Of the rest, those whose whole content came
    earlier go, and only where one suffix has different surroundings are the bytes themselves compared, in the
    order of suffix and place.
    """
    added = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    docs = docs.select(*(c for c in docs.columns if c not in added))
    runs = _runs(docs, key, text, length).repartition("suffix")
    place, suffix = F.struct("owner", "start"), Window.partitionBy("suffix")
    runs = runs.withColumn("first", F.min(place).over(Window.partitionBy("suffix", "content")))
    runs = runs.withColumn("least", F.min("content").over(suffix)).withColumn("most", F.max("content").over(suffix))
    gone = F.col("copied") | (place > F.col("first"))
    runs = runs.where(gone | (F.col("least") < F.col("most")))
    runs = written(runs.select("owner", "start", "count", F.when(~gone, F.col("suffix")).alias("suffix")), "repeats")

    marks = runs.groupBy(F.col("owner").alias(OWNER)).agg(F.collect_list(F.struct("start", "count", "suffix")).alias(MARKS))
    marked = docs.join(marks, docs[key] == marks[OWNER], "left").drop(OWNER)
    induced = _induced(_excerpts(marked, key, text, length), length)
    more = induced.groupBy(F.col("owner").alias(OWNER)).agg(F.collect_list(F.struct("start", "count")).alias(MORE))
    marked = marked.join(more, marked[key] == more[OWNER], "left").drop(OWNER)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks, more = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (text, MARKS, MORE))
            found = []
            for own, covered, others in zip(texts, marks, more, strict=True):
                data = (own or "").encode()
                kept, spans = _without(data, [m for m in covered or [] if m["suffix"] is None] + (others or []), length)
                found.append((kept, len(data), len(data) - len(kept), spans))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.binary(), *[pa.int64()] * 3), strict=True)] if found else []
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], [*batch.schema.names[:-2], *added])

    schema = StructType([*docs.schema, StructField("kept_bytes", BinaryType()), *(StructField(c, LongType()) for c in added[1:])])
    return marked.mapInArrow(cut, schema)


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document came before, in strings of 100 bytes, and what is the rest's SHA-256?"""
    cut = drop_repeated_substrings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
