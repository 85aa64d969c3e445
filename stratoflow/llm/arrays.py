"""Texts as NumPy arrays inside a task: blocks of whole texts, character tables and rolling hashes.

Everything here works on one bounded block at a time, so a task's memory follows the block size (or
its longest single text), never the partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
CODE_POINTS = 0x110000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def release_memory() -> None:
    """Hand freed memory back to the system, where the C library can; otherwise idle workers would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def byte_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, offsets, UTF-8 bytes) of runs of whole texts; a null text has no bytes."""
    raw = column.cast(pa.large_binary())
    rows = len(raw)
    if not rows:
        return
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + rows + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, offsets[first : end + 1] - offsets[first], data[offsets[first] : offsets[end]]
        first = end
    release_memory()


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of the same runs; a null text is empty."""
    for first, end, _, _ in byte_blocks(column, limit):
        yield first, [t or "" for t in column.slice(first, end - first).to_pylist()]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class CharTable:
    """A value per code point, worked out by ``rule`` when the code point is first seen."""

    def __init__(self, rule: Callable[[str], int], dtype: type):
        self.rule, self.known = rule, np.zeros(CODE_POINTS, bool)
        self.values = np.zeros(CODE_POINTS, dtype)

    def __getitem__(self, points: np.ndarray) -> np.ndarray:
        if not self.known[points].all():
            for point in np.unique(points[~self.known[points]]).tolist():
                self.values[point] = self.rule(chr(point))
                self.known[point] = True
        return self.values[points]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Rolling:
    """64-bit hashes of any ranges of one sequence: equal ranges have equal hashes wherever they lie."""

    def __init__(self, codes: np.ndarray):
        global _powers
        if len(codes) >= len(_powers[0]):
            size = max(2 * BLOCK_BYTES, len(codes) + 1)
            _powers = tuple(
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, _INVERSE)
            )
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers[0][: len(codes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers[1][start])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of the ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
