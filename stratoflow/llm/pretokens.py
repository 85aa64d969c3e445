"""Pre-tokens of a byte-level BPE tokenizer, cut for whole blocks of texts at once.

A byte-level BPE never merges across pre-tokens, so what the tokenizer makes of a text follows from
what it makes of each distinct pre-token. ``PieceTable`` asks the tokenizer once for each of them and
remembers the number of pieces, or their ids.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from stratoflow.llm.arrays import CharTable, Rolling, code_points, mix, ragged

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Endings that stay with their apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Distinct pre-tokens remembered by a Python worker before it starts afresh.
REMEMBERED = 300_000


def _byte_of_char() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable bytes stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merger(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same merges as byte ranks, which encode single pieces several times faster.

    That needs ids that rise in the order of the merges; otherwise there is none.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocab, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [vocab[left + right] for left, right in merges]
    if ids != sorted(ids) or len(vocab) != 256 + len(merges) or (ids and ids[0] != 256):
        return None
    to_byte = _byte_of_char()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocab.items()}
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


class PieceTable:
    """Pieces of each distinct pre-token under the tokenizer file at ``path``."""

    def __init__(self, path: str, with_ids: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        state = self.tokenizer.pre_tokenizer.__getstate__()
        if b'"ByteLevel"' not in state or self.tokenizer.normalizer is not None:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.with_ids, self.merger = with_ids, _merger(self.tokenizer)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str

        def kind(char: str) -> int:
            joined = (k for k, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(like + char)) == 1)
            return next(joined, SPACE)

        self.kinds = CharTable(kind, np.uint8)
        self.codes = CharTable(lambda c: int(mix(np.array([ord(c) + 1], np.uint64))[0]), np.uint64)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(1024, np.uint32)
        self.n_ids = 0

    def _cut(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """The texts as one string, where each pre-token starts in it, and the pre-tokens of each text.

        A special token's string is a pre-token of its own, and what surrounds it is cut as if it stood alone.
        """
        parts, whole, per_text = [], [], []
        for text in texts:
            own = [text] if self.special is None or not self.special.search(text) else self.special.split(text)
            parts += own
            whole += [i % 2 == 1 for i in range(len(own))]
            per_text.append(len(own))
        joined = "".join(parts)
        points = code_points(joined)
        n = len(points)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        text_begins = begins[np.cumsum(per_text) - per_text] if texts else begins
        if not n:
            return joined, np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        first = np.zeros(n + 1, bool)
        first[begins] = True
        first[n] = True
        kinds = self.kinds[points]
        space, blank = kinds == SPACE, points == 32
        change = first[:n].copy()
        change[1:] |= kinds[1:] != kinds[:-1]
        after_blank = np.zeros(n, bool)
        after_blank[1:] = blank[:-1]
        after_blank &= ~first[:n]
        before_word = np.zeros(n, bool)
        before_word[:-1] = ~space[1:]
        before_word &= ~first[1:]
        start = np.where(space, change | before_word, change & ~after_blank)
        quotes = np.flatnonzero((points == 39) & change & ~after_blank & ~first[1:])
        for at in quotes.tolist():
            for ending in ENDINGS:
                end = at + 1 + len(ending)
                if joined.startswith(ending, at + 1) and not first[at + 1 : end].any():
                    start[at + 1] = False
                    if end < n:
                        start[end] = True
                    break
        for at in np.flatnonzero(whole).tolist():
            start[begins[at] + 1 : begins[at] + sizes[at]] = False
        starts = np.flatnonzero(start)
        edges = np.searchsorted(starts, np.append(text_begins, n))
        self._points = points
        return joined, starts, np.diff(edges)

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table's row of each pre-token in turn, and the pre-tokens of each text."""
        joined, starts, per_text = self._cut(texts)
        if not len(starts):
            return starts, per_text
        ends = np.append(starts[1:], len(joined))
        hashes, where, inverse = np.unique(Rolling(self.codes[self._points])(starts, ends), return_index=True, return_inverse=True)
        if len(self.rows) > REMEMBERED:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            at = where[new]
            self._add([keys[i] for i in new], [joined[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        return np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))[inverse], per_text

    def _pieces(self, string: str) -> list[int]:
        if self.merger is None or self.special is not None and self.special.fullmatch(string):
            return self.tokenizer.encode(string, add_special_tokens=False).ids
        return self.merger.encode_ordinary(string)

    def _add(self, keys: list[int], strings: list[str]) -> None:
        pieces = list(map(self._pieces, strings))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rows = range(len(self.rows), len(self.rows) + len(keys))
        self.rows.update(zip(keys, rows, strict=True))
        self.lengths = _put(self.lengths, rows.start, sizes)
        if self.with_ids:
            self.starts = _put(self.starts, rows.start, self.n_ids + np.cumsum(sizes) - sizes)
            ids = np.fromiter(chain.from_iterable(pieces), np.uint32, int(sizes.sum()))
            self.ids = _put(self.ids, self.n_ids, ids)
            self.n_ids += len(ids)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text: the pieces of its pre-tokens, summed."""
        rows, per_text = self._look_up(texts)
        total = np.concatenate([[0], np.cumsum(self.lengths[rows])])
        ends = np.cumsum(per_text)
        return total[ends] - total[ends - per_text]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        rows, per_text = self._look_up(texts)
        lengths = self.lengths[rows]
        ids = self.ids[ragged(self.starts[rows], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(per_text)]
        return np.split(ids, ends[:-1])


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The array with the values from ``at`` on, moved to twice the room when it is full."""
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.zeros(at + 2 * len(values), array.dtype)])
    array[at : at + len(values)] = values
    return array


_tables: dict[tuple[str, bool], PieceTable] = {}


def piece_table(path: str, with_ids: bool = False) -> PieceTable:
    """The worker's table for a tokenizer file, kept from task to task."""
    if (path, with_ids) not in _tables:
        _tables[path, with_ids] = PieceTable(path, with_ids)
    return _tables[path, with_ids]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
