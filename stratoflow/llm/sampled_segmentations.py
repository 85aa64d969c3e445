"""Sampled segmentations of texts into SentencePiece pieces, without replacement.

A text has very many segmentations. Adding Gumbel noise to their log-probabilities and taking the k largest
draws k different ones, each as likely as its share of what is left. The noise is drawn from the top of the
lattice down: a branch's value is the largest inside it, so a best-first search finds the k largest while it
looks at little more than the paths it returns.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stratoflow.llm.arrays import Rolling, code_points, mix, ragged, text_blocks
from stratoflow.llm.pretokens import tokenizer_file
from stratoflow.tables import read_table

SAMPLES = 3
SPACE = "▁"
#: Branches are looked at first where a way has lost less than this of its log-probability. No noise is above the second
#: number, so the branches after that are looked at only where one of them could still be among the best.
LIKELY, HIGHEST = 42.0, 37.0
#: Choices of known words that a task keeps between blocks of texts.
REMEMBERED = 4_000_000


def _uniform(seeds: np.ndarray, turn: int, at: np.ndarray | int = 0) -> np.ndarray:
    """A number between 0 and 1 for each seed, turn and place, the same wherever the text is handled."""
    counters = np.atleast_1d(at).astype(np.uint64) + np.uint64((turn << 40) + 1)
    return ((mix(seeds + mix(counters)) >> np.uint64(12)) + 0.5) * 2.0**-52


def _below(centre: np.ndarray, limit: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel values around ``centre``, given that they are less than ``limit``."""
    return centre - np.log(np.exp(np.minimum(centre - limit, 700)) - np.log(uniform))


def _hashes(codes: np.ndarray) -> Rolling:
    return Rolling(mix(codes.astype(np.uint64) + np.uint64(1)))


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A 20-bit number for each two neighbouring characters."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(12)


def _added(known: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``known`` with ``more`` behind it, which is copied only when its memory has no room left."""
    size, room = len(known) + len(more), known if known.base is None else known.base
    if len(room) < size:
        room = np.empty(2 * size, known.dtype)
        room[: len(known)] = known
    room[len(known) : size] = more
    return room[:size]


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Whether a space follows something else, for each two neighbouring characters."""
    space = codes == ord(SPACE)
    return space[1:] & ~space[:-1]


class Lattice:
    """The pieces that may start at each place of a word, with their share of all ways to go on from there.

    A word here is a stretch of text that no piece reaches into or out of. Words are numbered as they come. Their
    places, the choices at each place and the ids of each choice lie in one array each, so that all words of a
    block of texts are walked through together.
    """

    def __init__(self, model: str):
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))]
        self.bytes = {int(pieces.id_to_piece(i)[3:5], 16): i for i in usable if pieces.is_byte(i)}
        self.pieces = np.array([i for i in usable if not pieces.is_byte(i)])
        texts = [pieces.id_to_piece(i) for i in self.pieces.tolist()]
        codes, ends = code_points("".join(texts)), np.cumsum([0, *map(len, texts)])
        hashes = _hashes(codes)(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.hashes, self.pieces, self.longest = hashes[order], self.pieces[order], max(map(len, texts))
        #: Whether any piece's hash begins with these bits; most strings are no piece, and this tells it at once.
        self.begun = np.zeros(1 << 20, bool)
        self.begun[self.hashes >> np.uint64(44)] = True
        #: Where a search for a hash begins, and a last hash at which each search ends.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.hashes = np.append(self.hashes, np.iinfo(np.uint64).max)
        #: Neighbours inside a piece. Others that share their number are only left together for nothing.
        inside = np.ones(len(codes) - 1, bool)
        inside[ends[1:-1] - 1] = False
        self.joined = np.zeros(1 << 20, bool)
        self.joined[_pairs(codes)[inside & ~_word_starts(codes)]] = True
        #: Merges are ranked, not weighed; frequencies fall about as one over the rank.
        self.weights = -np.log(self.pieces + 1.0)
        self.fallback = -math.log(pieces.get_piece_size())
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known words in rising order, behind them a last one, and their numbers.
        self.known, self.numbers = np.full(1, np.iinfo(np.uint64).max, np.uint64), np.full(1, -1)
        #: First place of each word, first choice of each place, first id of each choice; each with a last end.
        self.word_places, self.place_choices, self.choice_ids = (np.zeros(1, np.int64) for _ in range(3))
        #: Of each choice: its place, the place it leads to, its share and that of all others.
        self.place, self.next = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.share, self.others = np.zeros(0), np.zeros(0)
        self.ids = np.zeros(0, np.int32)

    def _words(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first character, number) of each word of the texts that end at ``ends``; new words are learned."""
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = ~self.joined[_pairs(codes)] | _word_starts(codes)
        cut[ends[(ends > 0) & (ends < len(codes))] - 1] = True
        first = np.concatenate([[0], np.flatnonzero(cut) + 1])
        end = np.append(first[1:], len(codes))
        hashes = _hashes(codes)
        distinct, which = np.unique(own := hashes(first, end), return_inverse=True)
        near = np.searchsorted(self.known, distinct)
        numbers = self.numbers[near]
        new = np.flatnonzero(self.known[near] != distinct)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[which] = np.arange(len(own))
            at = example[new]
            order = np.argsort(first[at] - end[at], kind="stable")
            numbers[new[order]] = len(self.word_places) - 1 + np.arange(len(new))
            self._learn(codes, hashes, first[at[order]], (end - first)[at[order]])
            self.known = np.insert(self.known, near[new], distinct[new])
            self.numbers = np.insert(self.numbers, near[new], numbers[new])
        return first, numbers[which]

    def _learn(self, codes: np.ndarray, hashes: Rolling, first: np.ndarray, sizes: np.ndarray) -> None:
        """Add words to the arrays, all together: from the last place of each to the first.

        The longest words come first. So places that are as far from their word's end lie side by side, in the
        order of the words, and a place's number follows from that distance and the word.
        """
        far = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
        from_ = np.cumsum(far) - far
        word, left = ragged(np.zeros(len(far), np.int64), far), np.repeat(np.arange(len(far)), far)
        at = (first + sizes)[word] - left
        counts = np.zeros(len(at), np.int64)
        places, lengths, ranks, found = [], [], [], []
        for length in range(1, min(self.longest, len(far) - 1) + 1):
            own = hashes(at[from_[length] :], at[from_[length] :] + length)
            likely = np.flatnonzero(self.begun[own >> np.uint64(44)])
            own = own[likely]
            near = self.first[own >> np.uint64(44)]
            while (low := self.hashes[near] < own).any():
                near = near + low
            hit = self.hashes[near] == own
            places.append(likely[hit] + from_[length])
            lengths.append(np.full(len(places[-1]), length))
            found.append(near[hit])
            ranks.append(counts[places[-1]])
            counts[places[-1]] += 1
            if length == 1:
                spelled = np.flatnonzero(counts[far[0] :] == 0) + far[0]
                counts[spelled] = 1
        spelling = [[self.bytes[b] for b in chr(c).encode()] for c in codes[at[spelled]].tolist()]
        n_bytes = np.array([len(x) for x in spelling], np.int64)
        found = np.concatenate(found)
        ids = np.concatenate([self.pieces[found], np.array(list(chain.from_iterable(spelling)), np.int64)])
        n_ids = np.concatenate([np.ones(len(found), np.int64), n_bytes])
        weight = np.concatenate([self.weights[found], n_bytes * self.fallback])
        place, length = np.concatenate([*places, spelled]), np.concatenate([*lengths, np.ones(len(spelled), np.int64)])
        begin = np.cumsum(counts) - counts
        order = np.empty(len(place), np.int64)
        order[begin[place] + np.concatenate([*ranks, np.zeros(len(spelled), np.int64)])] = np.arange(len(place))

        place, length, score = place[order], length[order], weight[order]
        following = from_[left[place] - length] + word[place]
        mass = np.zeros(len(at))
        for p, q in zip(from_[1:].tolist(), [*from_[2:].tolist(), len(at)], strict=True):
            a, z = begin[p], begin[q] if q < len(at) else len(place)
            score[a:z] += mass[following[a:z]]
            starts = begin[p:q] - a
            top = np.maximum.reduceat(score[a:z], starts)
            mass[p:q] = top + np.log(np.add.reduceat(np.exp(score[a:z] - np.repeat(top, counts[p:q])), starts))
        share = np.exp(score - mass[place])

        ends = np.cumsum(sizes)
        own = ends[word[place]] - left[place]
        # Complex numbers sort by both of their parts in one go: by place, and the likeliest choice first.
        likely = np.argsort(own - 1j * share, kind="stable")
        own, length, share, order = own[likely], length[likely], share[likely], order[likely]
        counts = np.bincount(own, minlength=ends[-1])
        small = np.add.reduceat(np.where(share > 0.5, 0.0, share), np.cumsum(counts) - counts)
        others = np.where(share > 0.5, small[own], 1 - share)

        before = self.word_places[-1]
        self.word_places = _added(self.word_places, before + ends)
        self.place_choices = _added(self.place_choices, self.place_choices[-1] + np.cumsum(counts))
        self.choice_ids = _added(self.choice_ids, self.choice_ids[-1] + np.cumsum(n_ids[order]))
        self.ids = _added(self.ids, ids[ragged((np.cumsum(n_ids) - n_ids)[order], n_ids[order])])
        self.place, self.next = _added(self.place, before + own), _added(self.next, before + own + length)
        self.share, self.others = _added(self.share, share), _added(self.others, others)

    def _walk(self, at: np.ndarray, end: np.ndarray, seeds: np.ndarray, shift: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, choice) of a random way through each row's places from ``at`` to ``end``, row by row."""
        rows, parts = np.flatnonzero(at < end), []
        at = at[rows]
        while len(rows):
            choice, last = self.place_choices[at], self.place_choices[at + 1] - 1
            point = _uniform(seeds[rows], turn, 2 * (at + shift[rows])) - self.share[choice]
            beyond = np.flatnonzero((point >= 0) & (choice < last))
            while len(beyond):
                choice[beyond] += 1
                point[beyond] -= self.share[choice[beyond]]
                beyond = beyond[(point[beyond] >= 0) & (choice[beyond] < last[beyond])]
            parts.append((rows, choice))
            at = self.next[choice]
            on = at < end[rows]
            rows, at = rows[on], at[on]
        if not parts:
            return rows, rows
        rows, choices = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.argsort(rows, kind="stable")
        return rows[order], choices[order]

    def _branch(self, place: int, taken: tuple[int, ...], point: float) -> tuple[int, float]:
        """One of the choices at a place that are not taken yet, and the share of those then left."""
        first, end = self.place_choices[place : place + 2].tolist()
        free = [(c, share) for c, share in enumerate(self.share[first:end].tolist(), first) if c not in taken]
        point *= sum(share for _, share in free)
        for chosen, share in free:
            point -= share
            if point < 0:
                break
        return chosen, sum(share for c, share in free if c != chosen)

    def samples(self, texts: list[str], k: int, seeds: list[str]) -> tuple[list[list[tuple[float, float, np.ndarray]]], list[float]]:
        """For each text up to ``k`` different segmentations, and the perturbed value of the one that would follow.

        A segmentation is (log-probability, perturbed value, choices); they come by falling perturbed value. In
        each turn, every text's best open branch is followed to the end, all texts together, and the best
        branches that this passes are opened.
        """
        if len(self.share) > REMEMBERED:
            self._forget()
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends = np.cumsum([0, *map(len, texts)])
        first, words = self._words(code_points("".join(texts)), ends)
        bounds = np.searchsorted(first, ends)
        keys = np.array([int.from_bytes(blake2b(s.encode(), digest_size=8).digest(), "little") for s in seeds], np.uint64)
        start, end = self.word_places[words], self.word_places[words + 1]
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        shift = first - ends[text_of] - start

        found = [[] for _ in texts]
        #: Per text: (-perturbed value, serial number, path, index in it, choices taken there).
        heaps: list[list[tuple]] = [[] for _ in texts]
        nothing = np.zeros(0, np.int64)
        values = -np.log(-np.log(_uniform(keys, 0)))
        #: Branches to follow: text, value, word, place, log-probability so far, and the path up to there: its choices, and
        #: each one's word and the log-probability before it, as far as branches may be opened.
        open_ = [(t, v, w, -1, 0.0, (nothing, nothing, np.zeros(0))) for t, (v, w) in enumerate(zip(values.tolist(), bounds.tolist(), strict=False))]
        turn = 0
        while open_:
            turn += 1
            of, value, word, place, base = (np.array(c) for c in list(zip(*open_, strict=True))[:5])
            counts = bounds[of + 1] - word
            rows = ragged(word, counts)
            at = start[rows]
            inside = place >= 0
            at[(np.cumsum(counts) - counts)[inside]] = place[inside]
            row, choice = self._walk(at, end[rows], keys[text_of[rows]], shift[rows], turn)
            branch = np.repeat(np.arange(len(of)), counts)[row]
            cuts = np.searchsorted(branch, np.arange(len(of) + 1)).tolist()
            logs = np.log(self.share[choice])
            so_far = np.empty(len(logs))
            for a, z, own in zip(cuts, cuts[1:], base.tolist(), strict=False):
                so_far[a:z] = np.cumsum(logs[a:z]) + own
            passed = so_far - logs

            def rivals(i: np.ndarray) -> np.ndarray:
                """The largest value among the other choices at each of these steps."""
                with np.errstate(divide="ignore"):
                    centre = passed[i] + np.log(self.others[choice[i]])
                drawn = _uniform(keys[of[branch[i]]], turn, 2 * (self.place[choice[i]] + shift[rows[row[i]]]) + 1)
                return _below(centre, value[branch[i]], drawn)

            early = np.bincount(branch[passed > (base - LIKELY)[branch]], minlength=len(of))
            heads = np.split(rivals(ragged(np.array(cuts[:-1]), early)), np.cumsum(early)[:-1])
            for (t, v, _, _, logp, path), a, z, side in zip(open_, cuts, cuts[1:], heads, strict=False):
                if len(side) < z - a and (len(side) < k or np.partition(side, -k)[-k] <= passed[a + len(side)] + HIGHEST):
                    side = rivals(np.arange(a, z))
                best = np.argpartition(side, -k)[-k:] if z - a > k else np.arange(z - a)
                last = a + best.max(initial=-1) + 1
                offset = len(path[0]) - a
                path = tuple(np.concatenate(p) for p in zip(path, (choice[a:z], rows[row[a:last]], passed[a:last]), strict=True))
                found[t].append((float(so_far[z - 1]) if z > a else logp, v, path[0]))
                for i, own, c in zip((a + best).tolist(), side[best].tolist(), choice[a + best].tolist(), strict=True):
                    if own > -math.inf:
                        heapq.heappush(heaps[t], (-own, turn, i + offset, path, (c,)))

            points, sides = (_uniform(keys, turn, (1 << 39) + i).tolist() for i in range(2))
            open_ = []
            for t in of.tolist():
                if len(found[t]) < k and heaps[t]:
                    negative, _, index, path, taken = heapq.heappop(heaps[t])
                    logp, place = float(path[2][index]), self.place[path[0][index]]
                    chosen, left = self._branch(place, taken, points[t])
                    if left > 0:
                        own = float(_below(logp + math.log(left), -negative, sides[t]))
                        heapq.heappush(heaps[t], (-own, turn, index, path, (*taken, chosen)))
                    logp, row = logp + math.log(self.share[chosen]), path[1][index]
                    upto = (np.append(path[0][:index], chosen), path[1][: index + 1], path[2][: index + 1])
                    open_.append((t, -negative, row, self.next[chosen], logp, upto))
        return found, [-heap[0][0] if heap else -math.inf for heap in heaps]

    def listed(self, paths: list[np.ndarray]) -> pa.ListArray:
        """The piece ids of each path's choices."""
        first = self.choice_ids
        choices = np.concatenate([np.zeros(0, np.int64), *paths])
        lengths = first[choices + 1] - first[choices]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, paths)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.ids[ragged(first[choices], lengths)]))

    def sample(self, text: str, k: int, seed: str) -> list[tuple[float, float, list[int]]]:
        """(log-probability, perturbed, ids) of up to ``k`` different segmentations, by falling perturbed value."""
        found = self.samples([text], k, [seed])[0][0]
        ids = self.listed([f[2] for f in found]).to_pylist()
        return [(logp, value, own) for (logp, value, _), own in zip(found, ids, strict=True)]


_lattices: dict[str, Lattice] = {}


def sample_segmentations(docs: DataFrame, model: str, keys: list[str], text: str = "text", k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``k`` rows per row of ``docs``: its keys, ``sample`` from 1, ``log_probability``, ``inclusion`` and ``ids``.

    All segmentations of a row differ; a text that has fewer than ``k`` has a row for each. ``inclusion`` is the
    chance of a segmentation to be among the drawn ones, given the value of the first that isn't; dividing by it
    makes unbiased sums. The same keys, text and seed always give the same rows, so rows that repeat both are
    drawn alike. A null or empty text has one segmentation without ids. Other columns are ignored.
    """
    key_fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keys)
    names = [*keys, "sample", "log_probability", "inclusion", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattices.setdefault(model, None) or Lattice(model)
        _lattices[model] = lattice
        for batch in batches:
            for first, texts in text_blocks(batch.column(len(keys))):
                own = batch.slice(first, len(texts))
                own_keys = zip(*(own.column(i).to_pylist() for i in range(len(keys))), strict=True)
                found, limits = lattice.samples(texts, k, [f"{seed}:{key}" for key in own_keys])
                flat = [(row, number, *f) for row, some in enumerate(found) for number, f in enumerate(some, 1)]
                rows, numbers, logp, _, paths = zip(*flat, strict=True)
                logp = np.array(logp)
                inclusion = -np.expm1(-np.exp(np.minimum(logp - np.array(limits)[list(rows)], 700)))
                arrays = [own.column(i).take(pa.array(rows)) for i in range(len(keys))]
                arrays += [pa.array(numbers, pa.int32()), pa.array(logp), pa.array(inclusion), lattice.listed(list(paths))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    rows = docs.select(*keys, F.col(text))
    return rows.mapInArrow(run, f"{key_fields}, sample int, log_probability double, inclusion double, ids array<int>")


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with ``text``, which the piece ids in column ``ids`` spell; null where they or any of them are null.

    A column of that name is replaced, all others stay as they are. An id that the model doesn't have is an error.
    """
    kept = [c for c in rows.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            lists = batch.column(kept.index(ids)).to_pylist()
            texts = [None if own is None or None in own else pieces.decode(own) for own in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, text])

    rows = rows.select(*kept)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(text, StringType())]))


def conversation_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three segmentations of every conversation turn, to train on varied pieces of the same words."""
    turns = read_table(spark, tables_dir, "conversations")
    return sample_segmentations(turns, tokenizer_file("piece_bpe_32k.model"), ["conv_id", "turn"])


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three segmentations of every document, to train on varied pieces of the same words."""
    docs = read_table(spark, tables_dir, "documents")
    return sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
