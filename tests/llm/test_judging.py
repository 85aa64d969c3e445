"""Languages, quality, vector search and archives over small tables made up here."""

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratoflow.llm import language_profiles, vector_search, web_archives
from stratoflow.llm.language_profiles import Letters, identify_language, language_prototypes
from stratoflow.llm.quality_outliers import judge_quality
from stratoflow.llm.scratch import new_folder


def test_languages_of_unseen_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    languages, prototypes = language_prototypes(docs.where("doc_id % 2 = 0"))
    found = identify_language(docs.where("doc_id % 2 = 1 and n_chars > 200").withColumn("score", F.lit("old")), languages, prototypes)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "id long, text string")
    assert [r.lang_pred == "und" for r in identify_language(odd, languages, prototypes).orderBy("id").collect()] == [True, True, True, False]
    assert {r.lang_pred for r in identify_language(odd, *language_prototypes(docs.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("cells", [1, 1 << 21])
def test_profiles_are_sums_over_trigrams(monkeypatch, cells):
    monkeypatch.setattr(language_profiles, "CELLS", cells)
    monkeypatch.setattr(language_profiles, "VECTORS", 3)
    texts = ["Abc ab", "", "a-b  c", "été là", "12", "x" * 40]
    for text, found in zip(texts, Letters().profiles(texts), strict=True):
        points = [ord(c.lower()) if c.isalpha() else 0 for c in f"  {text}  "]
        wanted = np.zeros(language_profiles.DIMENSIONS)
        for a, b, c in zip(points, points[1:], points[2:]):
            if b or (a and c):
                turned = [np.roll(Letters._vector(p), by).astype(int) for p, by in ((a, 2), (b, 1), (c, 0))]
                wanted += turned[0] * turned[1] * turned[2]
        length = np.linalg.norm(wanted)
        assert np.allclose(found, wanted / length if length else 0, atol=1e-6)


def test_short_texts_of_many_letters_take_little_memory():
    rng = random.Random(3)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(17)) for _ in range(10_000)]
    tracemalloc.start()
    Letters().profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_a_repeated_page_is_revisited_once(spark, tmp_path):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (2, "u", "other")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted((r.page_id, r.record_type, r.payload_bytes) for r in web_archives.archived_pages(spark, str(tmp_path)).collect())
    assert found == [(1, "revisit", 4), (2, "response", 4), (2, "response", 4), (2, "response", 5)]


def test_quality_counts_and_outliers(spark):
    """Made-up prose, with texts full of symbols among it."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", "web") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###" for w in rng.choices(words, k=80)), "en", "web") for i in range(10)]
    rows += [(2000, None, None, None), (2001, "a b c d e " * 4, "en", None), (2002, "x\ny\nx\n \n \nx", "en", "web")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(400)) and not any(found[1000 + i].kept for i in range(10))
    assert (found[2000].n_words, found[2000].base_failed) == (0, True)
    assert (found[2001].n_repeat_words, found[2001].base_failed) == (20, True)
    assert (found[2002].n_dup_lines, found[2002].n_words, found[1000].n_symbols) == (2, 4, 240)


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 60)
    rng = random.Random(1)
    vectors = {i: [rng.choice([0.0, 0.5, -0.25, 0.1]) for _ in range(4)] for i in range(300)}
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (None, [1.0] * 4), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    scaled = {i: [int(256 * x // 1) if x != 0.1 else 25 for x in v] for i, v in vectors.items()}
    wanted = set()
    for q in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect()} == wanted


@pytest.mark.parametrize("segment", [300, 1 << 20])
def test_archives_come_back_whole(spark, monkeypatch, segment):
    monkeypatch.setattr(web_archives, "SEGMENT_BYTES", segment)
    pages = {1: "é" * 2000, 2: "same", 3: None, 4: "same", 5: "a\r\n\r\nWARC/1.1\r\n", 6: ""}
    table = spark.createDataFrame([(i, f"http://x/{i}\r\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    web_archives.write_archives(table, folder)
    found = {r.page_id: r for r in web_archives.read_archives(spark, folder).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 4, 3: 6, 4: None, 5: None, 6: None}
    for i in (1, 4, 5, 6):
        payload = (pages[i] or "").encode()
        assert bytes(found[i].payload) == payload
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_broken_framing_has_no_payload():
    assert web_archives.dechunked(web_archives.chunked(b"abc")) == b"abc"
    assert web_archives.dechunked(b"5\r\nabc") is None
