"""Gridded binary files: messages that lie back to back, each one variable on a regular grid.

A message is the mark ``WXG1``, the header's length, the header (JSON: variable, level, rows, cols, y0, dy, x0, dx,
scale), one signed 16-bit number per cell, row by row, and a CRC-32 of all that. Integers are little-endian.
"""

from __future__ import annotations

import json
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = b"WXG1"
MISSING = -32768
NUMBERS = ("y0", "dy", "x0", "dx", "scale")
#: Cells that travel together from the task that reads a file to the one that decodes them.
BLOCK_CELLS = 1 << 16

HEADER = "variable string, level string, y0 double, dy double, x0 double, dx double, scale double"
BLOCKS = f"bucket string, path string, message int, error string, {HEADER}, cols int, first_cell long, cells binary"
CELLS = "bucket string, path string, message int, variable string, level string, row int, col int, y double, x double, value double, error string"


def _header(raw: bytes) -> dict | None:
    """The header's fields, or None where one is missing or makes no sense."""
    try:
        found = json.loads(raw)
        sizes = [found[name] for name in ("rows", "cols")]
        numbers = {name: float(found[name]) for name in NUMBERS}
        names = {name: found[name] for name in ("variable", "level")}
    except (ValueError, KeyError, TypeError):
        return None
    sound = all(type(s) is int and s > 0 for s in sizes) and all(map(math.isfinite, numbers.values()))
    return {**names, **numbers, "rows": sizes[0], "cols": sizes[1]} if sound and all(isinstance(n, str) for n in names.values()) else None


def messages(content: bytes) -> Iterator[tuple[int, str | None, dict | None, memoryview]]:
    """(number, error, header, cells) of each message in a file; damaged ones have an error in place of cells.

    After a damaged message reading goes on where it says that it ends, if another starts there, and otherwise at the
    next mark. Bytes between messages that belong to none count as one damaged message.
    """
    view, at, number = memoryview(content), 0, 0

    def damaged(error: str) -> tuple[int, str, None, memoryview]:
        return number, error, None, view[:0]

    if not content:
        yield damaged("empty file")
    while at < len(content):
        following = content.find(MARK, at + 1)
        following = len(content) if following < 0 else following
        body = at + 8
        if content[at : at + 4] != MARK:
            yield damaged("no message")
        elif body > len(content) or body + (size := struct.unpack_from("<I", content, at + 4)[0]) > len(content):
            yield damaged("cut short")
        elif (header := _header(content[body : body + size])) is None:
            yield damaged("unreadable header")
        else:
            start = body + size
            end = start + 2 * header["rows"] * header["cols"]
            if end + 4 > len(content):
                yield damaged("cut short")
            elif struct.unpack_from("<I", content, end)[0] == zlib.crc32(view[at:end]):
                yield number, None, header, view[start:end]
                following = end + 4
            else:
                yield damaged("wrong checksum")
                if end + 4 == len(content) or content.startswith(MARK, end + 4):
                    following = end + 4
        at, number = following, number + 1


def _blocks(bucket: str, path: str, content: bytes | None) -> Iterator[tuple]:
    """The file's cells in blocks of bounded size, and a row for each error."""
    if content is None:
        yield bucket, path, None, "refused", *[None] * 10
        return
    for number, error, header, cells in messages(content):
        if error:
            yield bucket, path, number, error, *[None] * 10
            continue
        fields = [header[name] for name in ("variable", "level", *NUMBERS, "cols")]
        for first in range(0, len(cells) // 2, BLOCK_CELLS):
            yield bucket, path, number, None, *fields, first, bytes(cells[2 * first : 2 * (first + BLOCK_CELLS)])


def _decoded(row: dict) -> pa.RecordBatch:
    """One row per cell of a block, or the block's error."""
    same = ("bucket", "path", "message", "variable", "level", "error")
    if row["error"]:
        return pa.RecordBatch.from_pylist([{name: row[name] for name in same}], schema=_CELL_SCHEMA)
    raw = np.frombuffer(row["cells"], "<i2")
    place_row, place_col = np.divmod(row["first_cell"] + np.arange(len(raw)), row["cols"])
    values = {
        "row": place_row.astype(np.int32),
        "col": place_col.astype(np.int32),
        "y": row["y0"] + row["dy"] * place_row,
        "x": row["x0"] + row["dx"] * place_col,
        "value": pa.array(raw * row["scale"], mask=raw == MISSING),
    }
    return pa.RecordBatch.from_arrays(
        [pa.array(values[f.name], f.type) if f.name in values else pa.repeat(pa.scalar(row[f.name], f.type), len(raw)) for f in _CELL_SCHEMA],
        schema=_CELL_SCHEMA,
    )


_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
_BLOCK_SCHEMA, _CELL_SCHEMA = (pa.schema([(n, _TYPES[t]) for n, t in map(str.split, ddl.split(", "))]) for ddl in (BLOCKS, CELLS))


def read_gridded_files(files: DataFrame) -> DataFrame:
    """One row per cell of every good message in ``files`` (bucket, path, content), and one per file or message that is bad.

    Cells have their place in the grid (``row``, ``col``), coordinates ``y`` and ``x`` and a value, null where it is
    missing. Bad ones have only an ``error``: refused (null content), empty file, no message, cut short, unreadable
    header or wrong checksum. One bad message doesn't hide the others. A file is taken apart by one task, and its
    cells, still packed, are dealt to all tasks in blocks, so a very large file is decoded by many of them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, path, content in zip(*batch.columns, strict=True):
                content = None if not content.is_valid else content.as_buffer().to_pybytes()
                for block in _blocks(bucket.as_py(), path.as_py(), content):
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(block, _BLOCK_SCHEMA, strict=True)], schema=_BLOCK_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_decoded, batch.to_pylist())

    blocks = files.select("bucket", "path", "content").mapInArrow(cut, BLOCKS)
    return blocks.repartition("bucket", "path", "message", "first_cell").mapInArrow(decode, CELLS)
