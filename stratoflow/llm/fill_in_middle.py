"""Fill-in-the-middle training texts: documents cut at line ends and laid out for infilling."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm.arrays import byte_blocks
from stratoflow.tables import read_table

#: Bytes of text that one leaf of the tree covers.
LEAF_BYTES = 1024
#: What stands before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
NEWLINE = 10


class LineIndex:
    """A Fenwick tree over fixed blocks of a text's UTF-8 bytes, holding the lines and characters of each.

    Where the n-th line ends is found by descending the tree to one block and looking only there.
    """

    def __init__(self, data: np.ndarray):
        self.data = data
        leaves = np.arange(0, len(data), LEAF_BYTES)
        counts = [np.add.reduceat(found, leaves, dtype=np.int64) for found in (data == NEWLINE, data & 0xC0 != 0x80)]
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack(counts, axis=1), axis=0)])
        nodes = np.arange(len(sums))
        self.tree = (sums - sums[nodes - (nodes & -nodes)]).tolist()
        ended, self.characters = sums[-1].tolist()
        self.lines = ended + int(data[-1] != NEWLINE)

    def characters_before(self, line: int) -> int:
        """Characters in the first ``line`` lines."""
        if line in (0, self.lines):
            return self.characters if line else 0
        leaf, characters = 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if leaf + step < len(self.tree) and self.tree[leaf + step][0] < line:
                leaf += step
                line -= self.tree[leaf][0]
                characters += self.tree[leaf][1]
        block = self.data[leaf * LEAF_BYTES : (leaf + 1) * LEAF_BYTES]
        end = np.flatnonzero(block == NEWLINE)[line - 1] + 1
        return characters + int(np.count_nonzero(block[:end] & 0xC0 != 0x80))


def line_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the characters before and between two cuts drawn from one number each."""
    found = np.zeros((len(text), 3), np.int64)
    draws = np.stack([one.to_numpy(), other.to_numpy()], axis=1).tolist()
    for first, _, offsets, data in byte_blocks(text):
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
            if start < end:
                index = LineIndex(data[start:end])
                begin, stop = (index.characters_before(line) for line in sorted(d % (index.lines + 1) for d in draws[i]))
                found[i] = index.lines, begin, stop - begin
    return pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    plain_percent: int = 0,
    suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut each text into prefix, middle and suffix at two line ends and lay it out with the middle last.

    One row per document: its key, ``n`` lines, ``form``, ``prefix_chars`` and ``middle_chars`` (code points)
    and the new text as ``output``. ``psm`` puts the prefix first, ``spm`` the suffix. A text stays as it is,
    ``plain``, when it is empty or null, holds a marker itself, or is among ``plain_percent`` of all; then both
    sizes are null. All choices follow from the seed and the key, so a rerun repeats them, and repeated rows come
    out alike; a null key counts as an empty string. Other columns are ignored.

    Only texts go to Python and only sizes come back; the texts are put together by Spark, row by row.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), *(d.alias(f"draw{i}") for i, d in enumerate(draws)))
    marked = reduce(Column.__or__, (F.contains("text", F.lit(m)) for m in markers))
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = F.arrow_udf(line_cuts, "n long, prefix_chars long, middle_chars long")
    rows = rows.select("key", "text", form.alias("form"), cuts("text", "draw0", "draw1").alias("cut"))
    begin, size = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    before, between, after = (F.lit(m) for m in markers)
    prefix, middle = F.substring("text", F.lit(1), begin), F.substring("text", begin + 1, size)
    suffix = F.substring("text", begin + size + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(before, prefix, between, suffix, after, middle))
        .otherwise(F.concat(between, suffix, before, prefix, after, middle))
    )
    sizes = [F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")]
    return rows.select(F.col("key").alias(key), F.col("cut.n").alias("n"), "form", *sizes, output.alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output was made from."""
    before, between, after = markers
    start, end = F.substring_index(output, after, 1), F.substring_index(output, after, -1)
    first = F.when(form == "psm", F.substring_index(start, between, 1)).otherwise(F.substring_index(start, before, -1))
    last = F.when(form == "psm", F.substring_index(start, between, -1)).otherwise(F.substring_index(start, before, 1))
    bare = [F.replace(part, F.lit(m), F.lit("")) for part, m in ((first, before), (last, between))]
    return F.when(form == "plain", output).otherwise(F.concat(bare[0], end, bare[1]))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How is every document laid out for infilling, and does its text come back? Texts are given by their SHA-256."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
