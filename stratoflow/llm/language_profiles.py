"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stratoflow.llm.arrays import CharTable, code_points, mix, text_blocks
from stratoflow.tables import read_table

DIMENSIONS = 512
UNDETERMINED = "und"
BLOCK = 1 << 19
#: Cells in a task's table of trigram counts, texts times trigrams, and trigram vectors made at once.
CELLS, VECTORS = 1 << 21, 1 << 12


class Letters:
    """Random vectors of +1 and -1 for letters, the same in every process, and the profiles of texts.

    A trigram's vector is the product of its letters' vectors, turned by two, one and no places; a
    text's profile is the sum over its trigrams. Everything that isn't a letter is one word boundary.
    """

    def __init__(self) -> None:
        self.vectors = [self._vector(0)]
        self.numbers = CharTable(self._number, np.int64)
        self.number_of: dict[str, int] = {}

    @staticmethod
    def _vector(point: int) -> np.ndarray:
        words = mix(np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64((point + 1) << 16))
        return np.unpackbits(words.view(np.uint8)).astype(np.int8) * 2 - 1

    def _number(self, char: str) -> int:
        if not char.isalpha():
            return 0
        char = char.lower()[0]
        if char not in self.number_of:
            self.number_of[char] = len(self.vectors)
            self.vectors.append(self._vector(ord(char)))
        return self.number_of[char]

    def profiles(self, texts: list[str]) -> np.ndarray:
        """A row of length one per text, or of zeros where it has no letter. Texts with many different trigrams are counted in smaller lots."""
        letters = self.numbers[code_points("  ".join(["", *texts, ""]))]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        at = np.flatnonzero((b > 0) | ((a > 0) & (c > 0)))
        text = np.searchsorted(ends, at, "right")
        codes, grams = pd.factorize((a[at] << 42) | (b[at] << 21) | c[at])
        if len(texts) > 1 and len(texts) * len(grams) > CELLS:
            half = len(texts) // 2
            return np.concatenate([self.profiles(texts[:half]), self.profiles(texts[half:])])
        counts = np.bincount(text * len(grams) + codes, minlength=len(texts) * len(grams)).reshape(len(texts), len(grams))
        own, last = np.stack(self.vectors), (1 << 21) - 1
        bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
        for first in range(0, len(grams), VECTORS):
            some = grams[first : first + VECTORS]
            bound = np.roll(own[some >> 42], 2, 1) * np.roll(own[(some >> 21) & last], 1, 1) * own[some & last]
            bundled += counts[:, first : first + VECTORS].astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(bundled, axis=1, keepdims=True)
        return np.divide(bundled, length, out=np.zeros_like(bundled), where=length > 0)


def language_prototypes(docs: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages of the labelled rows and the mean profile of each, scaled to length one.

    Every row with a language counts. Tasks add up profiles by language, so one short vector per task and
    language is shuffled, and only one per language comes to the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for first, texts in text_blocks(batch.column(1), BLOCK):
                profiles, own = letters.profiles(texts), languages[first : first + len(texts)]
                for name in set(own):
                    sums[name] = sums.get(name, 0) + profiles[own == name].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {lang: pa.array(list(sums), pa.string()), "profile": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        )

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    sums = labelled.mapInArrow(add_up, f"`{lang}` string, profile array<double>")
    totals = sums.select(lang, F.posexplode("profile")).groupBy(lang, "pos").agg(F.sum("col").alias("total"))
    rows = totals.groupBy(lang).agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("profile")).orderBy(lang).collect()
    rows = [(r[0], np.array([p.total for p in r.profile])) for r in rows]
    rows = [(name, v / np.linalg.norm(v)) for name, v in rows if v.any()]
    return [name for name, _ in rows], np.array([v for _, v in rows]).reshape(-1, DIMENSIONS)


def identify_language(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text: str = "text") -> DataFrame:
    """The rows with ``lang_pred``, the language whose prototype has the largest cosine, and that cosine as ``score``.

    ``und`` with score 0 if the text is null or has no letter, or if there are no prototypes; a cosine below
    0 scores 0, and ties go to the language that sorts first. Columns of these two names are replaced, all
    others stay as they are.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, names = Letters(), np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            for first, texts in text_blocks(batch.column(batch.schema.get_field_index(text)), BLOCK):
                profiles = letters.profiles(texts)
                if languages:
                    cosines = profiles @ prototypes.T
                    lettered = profiles.any(1)
                    rows = slice(first, first + len(texts))
                    best[rows] = np.where(lettered, cosines.argmax(1), len(languages))
                    score[rows] = np.where(lettered, cosines.max(1).clip(0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), pa.array(names[best], pa.string()), pa.array(score)], [*kept, "lang_pred", "score"]
            )

    rows = docs.select(*kept)
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(predict, schema)


def held_out(key: str = "doc_id"):
    """A stable quarter of the rows, by the CRC-32 of the key as text, that prototypes never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What language is each document in, by prototypes that know nothing of the held-out quarter?"""
    docs = read_table(spark, tables_dir, "documents")
    languages, prototypes = language_prototypes(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), languages, prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")
