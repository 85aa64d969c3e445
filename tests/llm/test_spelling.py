"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from stratoflow.llm.spelling_variants import document_words, spelling_variants


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_version(words, letters, least, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= letters and c >= least}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    best = {w: min(others, key=lambda o: (-n[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if n[o] >= ratio * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("letters, least, ratio, alphabet", [(4, 1, 2, "ab"), (4, 1, 3, "abcé"), (7, 2, 10, "abcdefgh")])
def test_variants_equal_the_plain_version(spark, letters, least, ratio, alphabet):
    draw = random.Random(letters + ratio)
    bases = ["".join(draw.choice(alphabet) for _ in range(draw.randint(3, 10))) for _ in range(40)] + ["aaaaaaaa", "z" * 500]
    words = [None, "", "a"] + [b for i, b in enumerate(bases) for _ in range(3 ** (i % 6))]
    for base in bases * 8:
        word = list(base)
        for _ in range(draw.randint(1, 2)):
            at = draw.randrange(len(word))
            word[at : at + draw.randint(0, 1)] = draw.choice(["", *alphabet])
        words += ["".join(word)] * draw.randint(1, 3)
    rows = spark.createDataFrame([(w, 1, "old") for w in words], "word string, n int, other string")
    assert set(map(tuple, spelling_variants(rows, letters, least, ratio).collect())) == plain_version(words, letters, least, ratio)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaaaa", "baaaaaaa", "bbaaaaaa", "bbbaaaaa", "bbbbaaaa", "bbbbbaaa"]
    rows = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(2**i)], "word string")
    assert {r.root for r in spelling_variants(rows, 7, 1, 2).collect()} == {chain[-1]}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Café ÉTÉ don't\nX1y", "old"), (2, None, "old"), (3, "", "old")], "doc_id long, text string, word string")
    assert [tuple(r) for r in document_words(docs).collect()] == [(1, w) for w in ("café", "ÉtÉ", "don", "t", "x", "y")]
    assert spelling_variants(document_words(docs.where("doc_id > 1"))).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(document_words(docs), least_letters=3)
