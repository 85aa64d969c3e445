"""Gridded binary files built by the tests, whole and damaged."""

import json
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from stratoflow.plans.archives import binary_ingest
from stratoflow.sources import gridded_files
from stratoflow.sources.gridded_files import MISSING, messages, read_gridded_files

FIELDS = {"variable": "TMP", "level": "surface", "y0": 50.0, "dy": -0.5, "x0": 10.0, "dx": 0.25, "scale": 0.1}


def message(cells, **changes):
    cells = np.array(cells, "<i2")
    header = json.dumps(FIELDS | {"rows": cells.shape[0], "cols": cells.shape[1]} | changes).encode()
    whole = b"WXG1" + struct.pack("<I", len(header)) + header + cells.tobytes()
    return whole + struct.pack("<I", zlib.crc32(whole))


def changed(raw, at):
    return raw[:at] + bytes([raw[at] ^ 1]) + raw[at + 1 :]


GOOD = message([[1, 2, 3], [4, MISSING, 6]])
MARK_INSIDE = message(np.frombuffer(b"WXG1" * 3, "<i2").reshape(2, 3))


@pytest.mark.parametrize(
    "content, errors",
    [
        (GOOD * 3, [None] * 3),
        (b"", ["empty file"]),
        (b"<html><body>Not found</body></html>", ["no message"]),
        (GOOD + GOOD[:-3], [None, "cut short"]),
        (GOOD[:6], ["cut short"]),
        (changed(GOOD, len(GOOD) - 6) + GOOD, ["wrong checksum", None]),
        (changed(GOOD, 4) + GOOD, ["unreadable header", None]),
        (changed(GOOD, 7) + GOOD, ["cut short", None]),
        (changed(GOOD, 0) + GOOD, ["no message", None]),
        (GOOD + b"junk" + GOOD, [None, "no message", None]),
        (changed(MARK_INSIDE, len(MARK_INSIDE) - 1) + GOOD, ["wrong checksum", None]),
        (MARK_INSIDE + GOOD, [None, None]),
        (message([[1]], cols="1") + message([[1]], dx=None) + message([[1]], scale=float("nan")), ["unreadable header"] * 3),
    ],
)
def test_good_messages_are_found_beside_damaged_ones(content, errors):
    found = list(messages(content))
    assert [error for _, error, _, _ in found] == errors
    assert [number for number, *_ in found] == list(range(len(errors)))


def test_cells_and_errors_become_rows(spark):
    wide = np.arange(70_000, dtype=np.int64).reshape(7, 10_000) % 30_000
    files = [("a", "two", GOOD + changed(GOOD, len(GOOD) - 5) + GOOD, 1), ("a", "refused", None, 2), ("b", "wide", message(wide, scale=1), 3)]
    found = read_gridded_files(spark.createDataFrame(files, "bucket string, path string, content binary, error int")).collect()
    cells = [(r.message, r.row, r.col, r.y, r.x, r.value) for r in found if r.path == "two" and r.error is None]
    one = [(0, 0, 50.0, 10.0, 1), (0, 1, 50.0, 10.25, 2), (0, 2, 50.0, 10.5, 3), (1, 0, 49.5, 10.0, 4), (1, 1, 49.5, 10.25, None), (1, 2, 49.5, 10.5, 6)]
    wanted = [(n, row, col, y, x, None if v is None else v * 0.1) for n in (0, 2) for row, col, y, x, v in one]
    assert Counter(cells) == Counter(wanted)
    assert {(r.path, r.message, r.error) for r in found if r.error} == {("two", 1, "wrong checksum"), ("refused", None, "refused")}
    values = np.zeros_like(wide)
    for r in found:
        if r.path == "wide":
            values[r.row, r.col] = r.value
    assert (values == wide).all() and sum(r.path == "wide" for r in found) == wide.size > gridded_files.BLOCK_CELLS


def test_every_archived_file_gives_cells_or_an_error(spark, odd):
    found = binary_ingest(spark, odd)
    files = spark.read.parquet(f"{odd}/archive_files.parquet")
    assert found.select("bucket", "path").distinct().count() == files.select("bucket", "path").distinct().count()
    assert read_gridded_files(files.limit(0)).collect() == []
