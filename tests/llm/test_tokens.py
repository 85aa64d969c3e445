"""Token counts, packing and sampled segmentations against the tokenizer libraries."""

import math
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratoflow.llm import sampled_segmentations
from stratoflow.llm.packing import pack_documents
from stratoflow.llm.pretokens import tokenizer_file
from stratoflow.llm.sampled_segmentations import Lattice, decode_ids, sample_segmentations
from stratoflow.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "It's  they'll\n\n we've 12³ 'd", "a<|endoftext|> b <|endoftext|>", "naïve 中文 😀 x", "word " * 3000, "same", "same", "don''t 'quote's"]
SCHEMA = "doc_id long, text string, ids long"


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], SCHEMA).repartition(2)


@pytest.fixture
def wanted():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_tokenizer(docs, wanted):
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(w), len(w) > 512) for i, (t, w) in enumerate(zip(TEXTS, wanted))}


def test_packed_pieces_make_up_every_document(docs, wanted):
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r.length
        texts[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in texts.items()} == {i: [*w, 0] for i, w in enumerate(wanted)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == math.ceil(sum(len(w) + 1 for w in wanted) / 64) or len(sequences) <= sum(len(w) // 64 + 1 for w in wanted)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, tokenizer_file("byte_bpe_50k.json")).collect() == []
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_segmentations_differ_and_decode_to_the_text(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    found = defaultdict(list)
    for r in sample_segmentations(docs, model, ["doc_id"], k=3).collect():
        found[r.doc_id].append(tuple(r["ids"]))
    for i, text in enumerate(TEXTS):
        assert len(set(found[i])) == len(found[i]) >= 1
        assert {pieces.decode(list(ids)) for ids in found[i]} == {text or ""}


def test_ids_become_the_text_again(spark, docs):
    model = tokenizer_file("piece_bpe_32k.model")
    found = decode_ids(sample_segmentations(docs, model, ["doc_id"]), model)
    assert {(r.doc_id, r.text) for r in found.collect()} == {(i, t or "") for i, t in enumerate(TEXTS)}
    odd = spark.createDataFrame([(1, None, "old"), (2, [], "old"), (3, [5, None], "old")], "doc_id long, ids array<int>, text string")
    assert {(r.doc_id, r.text) for r in decode_ids(odd, model).collect()} == {(1, None), (2, ""), (3, None)}


def test_draws_follow_the_probabilities():
    lattice = Lattice(tokenizer_file("piece_bpe_32k.model"))
    shares = {tuple(ids): math.exp(logp) for logp, _, ids in lattice.sample("cat", 10**6, "all")}
    assert math.isclose(sum(shares.values()), 1)
    likely = max(shares, key=shares.get)
    first = sum(tuple(lattice.sample("cat", 1, str(i))[0][2]) == likely for i in range(4000)) / 4000
    assert abs(first - shares[likely]) < 0.02


def test_known_words_stay_in_place_when_others_are_learned():
    lattice = Lattice(tokenizer_file("piece_bpe_32k.model"))
    lattice.samples(["some words to begin with"], 1, ["a"])
    memory, known = lattice.share.base, lattice.share.copy()
    lattice.samples(["one"], 1, ["b"])
    assert lattice.share.base is memory is not None
    assert len(lattice.share) > len(known) and (lattice.share[: len(known)] == known).all()


def test_known_words_are_not_learned_again_beside_other_marks():
    lattice = Lattice(tokenizer_file("piece_bpe_32k.model"))
    lattice.samples(["One cat, one dog.\nOne dog"], 1, ["a"])
    known = len(lattice.share)
    lattice.samples(["One dog, one cat.\nOne dog.\nOne"], 1, ["b"])
    assert len(lattice.share) == known


@pytest.mark.parametrize("k", [1, 3, 40])
def test_late_branches_are_left_out_only_where_they_cannot_win(monkeypatch, k):
    lattice = Lattice(tokenizer_file("piece_bpe_32k.model"))
    texts = [t or "" for t in TEXTS] + ["\n" * 500 + "several words behind certain steps " * 20]
    seeds = [str(i) for i in range(len(texts))]

    def drawn(likely):
        monkeypatch.setattr(sampled_segmentations, "LIKELY", likely)
        found, limits = lattice.samples(texts, k, seeds)
        return [[(logp, value, choices.tolist()) for logp, value, choices in some] for some in found], limits

    everything = drawn(math.inf)
    assert all(drawn(likely) == everything for likely in (0.0, 5.0, sampled_segmentations.LIKELY))


def test_segmentations_do_not_depend_on_the_texts_beside_them():
    model = tokenizer_file("piece_bpe_32k.model")
    texts = [t or "" for t in TEXTS] + ["中文" * 2000]
    seeds = [str(i) for i in range(len(texts))]
    lattice = Lattice(model)
    together, _ = lattice.samples(texts, 3, seeds)
    together = [lattice.listed([f[2] for f in found]).to_pylist() for found in together]
    alone = Lattice(model)
    for i in reversed(range(len(texts))):
        assert [ids for _, _, ids in alone.sample(texts[i], 3, seeds[i])] == together[i]
