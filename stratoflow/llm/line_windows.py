"""Removal of passages of three lines that an earlier document, or an earlier place of the same one, already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.tables import read_table

WINDOW_LINES = 3
BLANK = r"[\x20\x09-\x0D]"


def _windows(text: Column, lines: int) -> Column:
    """For each run of ``lines`` lines with a word: its hash and the positions of its first and last line."""
    numbered = F.transform(F.split(text, "\n"), lambda line, at: F.struct(F.regexp_replace(line, f"^{BLANK}+|{BLANK}+$", "").alias("line"), at.alias("at")))
    hashed = F.transform(F.filter(numbered, lambda x: x.line != ""), lambda x: F.struct(F.xxhash64(x.line).alias("hash"), x["at"].alias("at")))

    def runs(own: Column) -> Column:
        n = F.greatest(F.size(own) - (lines - 1), F.lit(0))
        zipped = F.arrays_zip(*(F.slice(own, i + 1, n).alias(f"l{i}") for i in range(lines)))
        return F.transform(
            zipped,
            lambda z: F.struct(
                F.xxhash64(*(z[f"l{i}"]["hash"] for i in range(lines))).alias("window"),
                z["l0"]["at"].alias("first"),
                z[f"l{lines - 1}"]["at"].alias("last"),
            ),
        )

    return F.transform(F.array(hashed), runs)[0]


def drop_repeated_windows(docs: DataFrame, lines: int = WINDOW_LINES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with every repeated run of ``lines`` lines taken out of ``text``, and ``n_lines_removed``.

    Lines are compared without the blanks around them, and lines without a word are passed over. Of equal runs
    the one in the smallest key, and there at the first place, stays; all lines that later ones cover go,
    overlapping runs as one. A text of which nothing is left is empty; shorter ones than ``lines`` lines, null
    texts and rows with a null key stay as they are, and rows that repeat a key lose the same lines. A column
    named ``n_lines_removed`` is replaced, all others are kept.
    """
    columns = [c for c in docs.columns if c != "n_lines_removed"]
    runs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("owner"), F.explode(_windows(F.col(text), lines)).alias("run"))
    runs = runs.select("run.window", F.struct("owner", "run.first").alias("place"), "run.last")
    kept = runs.groupBy("window").agg(F.min("place").alias("kept"), F.max("place").alias("latest")).where("kept < latest").drop("latest")
    later = runs.join(kept, "window").where("place > kept")
    covered = later.select("place.owner", F.explode(F.sequence("place.first", "last")).alias("line"))
    covered = covered.groupBy("owner").agg(F.collect_set("line").alias("lines"))

    def rest(own: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), covered.lines)
        return F.array_join(F.transform(left, lambda at: own[at]), "\n")

    cut = F.transform(F.array(F.split(docs[text], "\n")), rest)[0]
    changed = {text: F.when(covered.lines.isNull(), docs[text]).otherwise(cut).alias(text)}
    joined = docs.join(covered, docs[key] == covered.owner, "left")
    removed = F.when(covered.lines.isNull(), 0).otherwise(F.size(covered.lines))
    return joined.select(*(changed.get(c, docs[c]) for c in columns), removed.alias("n_lines_removed"))


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the three-line passages that came before?"""
    return drop_repeated_windows(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
