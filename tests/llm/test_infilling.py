"""Infilling layouts against a plain version of the same cuts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from stratoflow.llm.fill_in_middle import fill_in_middle, restored

SCHEMA = "doc_id long, text string, n string, output string, draw0 int"


def plain_version(key, text, seed=7, plain=0, suffix_first=50):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice("ab é中😀\n\n\r<>PSM") for _ in range(draw.choice([1, 3, 40, 1023, 1024, 5000]))) for _ in range(300)]
    return [None, "", "\n", "\n\n\n", "one line", "a\nb", "a <M> b\nc", "é" * 3000 + "\n" + "x" * 9, "line\n" * 20000, *made]


@pytest.mark.parametrize("choices", [{}, {"seed": 3, "plain_percent": 40, "suffix_first_percent": 10}])
def test_cuts_and_layout_equal_the_plain_version(spark, texts, choices):
    rows = [(None if i == 5 else i, t, "old", "old", 1) for i, t in enumerate(texts)] + [(8, texts[8], "twice", None, 2)]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3), **choices)
    found = found.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    own = (choices.get("seed", 7), choices.get("plain_percent", 0), choices.get("suffix_first_percent", 50))
    wanted = [(key, *plain_version(key, text, *own), text or "") for key, text, *_ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
