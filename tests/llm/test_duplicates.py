"""Near copies, repeated lines and repeated substrings against plain versions over rows made up here."""

import random
import re

import numpy as np
import pytest

from stratoflow.llm import components, near_duplicates
from stratoflow.llm.line_windows import drop_repeated_windows
from stratoflow.llm.near_duplicates import near_duplicate_groups, regions
from stratoflow.llm.repeated_substrings import drop_repeated_substrings

SCHEMA = "doc_id long, text string, owner string, label long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", -1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def near_copies():
    """Made-up texts: families of copies with some words changed, next to odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "One", "one", "one two", "x" * 5000, "a b c d e f", "A b  c\td e F"]
    for _ in range(6):
        base = [str(rng.randrange(10**6)) for _ in range(rng.randrange(20, 120))]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    return texts


def groups(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    texts = near_copies()
    found = near_duplicate_groups(table(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, words, percent)


def test_groups_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


EDGES = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 7), (3, 9), (5, 5), (60, 9), (61, 62)]
COMPONENTS = {i: 100 for i in range(101, 141)} | {7: 3, 9: 3, 60: 3, 62: 61}


def test_few_edges_are_connected_in_few_stages(spark):
    edges = spark.createDataFrame(EDGES, "a long, b long").repartition(9)
    spark.sparkContext.setJobGroup("few edges", "")
    found = {r.node: r.component for r in components.components(edges).collect()}
    jobs = spark.sparkContext.statusTracker()
    assert found == COMPONENTS
    assert sum(len(jobs.getJobInfo(j).stageIds) for j in jobs.getJobIdsForGroup("few edges")) < 8
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_components_reach_over_lots_of_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "LOT_EDGES", 6)
    found = components.components(spark.createDataFrame(EDGES, "a long, b long").repartition(9))
    assert {r.node: r.component for r in found.collect()} == COMPONENTS


def test_later_windows_go_with_what_they_cover(spark):
    texts = ["a\nb\nc\nd", "x\n a \nb\n\nc\nd\ny", None, "a\nb", "p\nq\nr\np\nq\nr"]
    rows = {r.doc_id: r for r in drop_repeated_windows(table(spark, texts)).collect()}
    assert [rows[i].text for i in range(5)] == ["a\nb\nc\nd", "x\ny", None, "a\nb", "p\nq\nr"]
    assert [rows[i].n_lines_removed for i in range(5)] == [0, 5, 0, 0, 3]
    assert rows[0].owner == "own"


def without_repeats(texts, length):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            own = data[at : at + length]
            if own in seen:
                covered[at : at + length] = True
            seen.add(own)
        spans = int((np.diff(np.concatenate([[False], covered]).astype(int)) == 1).sum())
        found[i] = (bytes(b for b, c in zip(data, covered) if not c), len(data), int(covered.sum()), spans)
    return found


def test_substrings_equal_a_scan_of_all_places(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choices(["a", "é", "b c", "\n"], k=60)) for _ in range(6)] + ["".join(rng.choices("abcdefgh ", k=150)) for _ in range(6)]
    texts = ["".join(rng.choice(parts)[rng.randrange(40) : rng.randrange(60, 150)] for _ in range(rng.randrange(8))) for _ in range(80)]
    texts += [None, "", "x" * 99, "x" * 400, "x" * 100, "ab" * 300, texts[3], texts[3]]
    rows = drop_repeated_substrings(table(spark, texts).withColumnRenamed("label", "start")).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == without_repeats(texts, 100)


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_similar_sets_share_a_region(percent):
    rng = np.random.default_rng(percent)
    similar = 0
    for size in np.exp(rng.uniform(0, 6.5, 4000)).astype(int) + 1:
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        lost = int(rng.integers(0, size * (100 - percent) // 100 + 2))
        new = rng.integers(0, 2**63, int(rng.integers(0, lost + 1)), dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(one)[lost - len(new) :], new]))
        common = len(np.intersect1d(one, other))
        united = len(one) + len(other) - common
        if common < united and 100 * common >= percent * united:
            similar += 1
            assert len(np.intersect1d(regions(one, percent), regions(other, percent)))
    assert similar > 500


def test_unlike_sets_of_one_size_share_no_region():
    rng = np.random.default_rng(5)
    named = [regions(np.unique(rng.integers(0, 2**64 - 1, 300, dtype=np.uint64)), 80) for _ in range(500)]
    assert len(np.unique(np.concatenate(named))) == sum(map(len, named))


def test_only_pairs_that_may_link_are_measured(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:59], "x"]), " ".join(f"v{i}" for i in range(60))]
    sets = near_duplicates._sets(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "text", 3).cache()
    first, near, far = (r.name for r in sets.collect())
    pairs = spark.createDataFrame([(first, near), (first, far)], "name long, pivot long")
    assert [tuple(r) for r in near_duplicates._measured(pairs, sets, 90).collect()] == [(first, near, 57, 59)]
