"""Token ids in seekable Zstandard files: written in key order, read back one document at a time.

A file is a row of independent frames, each with its own checksum. The first ones hold the ids as little-endian
unsigned 32-bit numbers; a frame ends where a document does, unless the document alone is longer than a frame. Next
comes a skippable frame with the directory, an Arrow stream of each document's key and number of ids. Last comes
the seek table of the public seekable format, so any tool that knows it can jump into the file.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.llm.arrays import text_blocks
from stratoflow.llm.pretokens import piece_table, tokenizer_file
from stratoflow.llm.scratch import checkpointed, new_folder
from stratoflow.tables import read_table

END_ID = 2
FRAME_TOKENS = 16 << 10
#: Ids at which a file is full; a task holds them in compressed form while it writes or reads.
FILE_TOKENS = 8 << 20
#: Ids that a reading task hands on at once, and those of one document more.
BATCH_TOKENS = 1 << 20
#: Text bytes that one writing task takes.
TASK_BYTES = 32 << 20
#: Files whose totals may be sent to every task, at 24 bytes each.
SENT_FILES = 100_000

DIRECTORY_MAGIC, SEEK_MAGIC = 0x184D2A51, 0x184D2A5E
#: The number that ends a seekable file.
SEEKABLE_MAGIC = bytes.fromhex("b1ea928f")
#: The seek table's flag that its entries hold checksums.
WITH_CHECKSUMS = 0x80


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


class FileWriter:
    """One file's frames as they grow; ``close`` gives its bytes without the number that ends it."""

    def __init__(self, number: tuple[int, int]):
        self.number = number
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.frames, self.entries = [], []
        self.open, self.open_tokens, self.tokens = [], 0, 0
        self.keys, self.lengths = [], []

    def _end_frame(self) -> None:
        raw = np.concatenate(self.open).astype("<u4").tobytes() if self.open else b""
        for at in range(0, len(raw), 4 * FRAME_TOKENS):
            part = raw[at : at + 4 * FRAME_TOKENS]
            self.frames.append(self.compressor.compress(part))
            self.entries.append((len(self.frames[-1]), len(part), _checksum(part)))
        self.open, self.open_tokens = [], 0

    def add(self, key: pa.Scalar, ids: np.ndarray) -> None:
        if self.open_tokens + len(ids) > FRAME_TOKENS:
            self._end_frame()
        self.open.append(ids)
        self.open_tokens += len(ids)
        self.tokens += len(ids)
        self.keys.append(key)
        self.lengths.append(len(ids))

    def close(self, kind: pa.DataType) -> bytes:
        self._end_frame()
        part, serial = self.number
        schema = pa.schema([("key", kind), ("tokens", pa.int64())], {"part": str(part), "serial": str(serial)})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(pa.record_batch([pa.array(self.keys, kind), pa.array(self.lengths, pa.int64())], schema=schema))
        directory = _skippable(DIRECTORY_MAGIC, sink.getvalue())
        entries = [*self.entries, (len(directory), 0, _checksum(b""))]
        table = b"".join(struct.pack("<III", *e) for e in entries) + struct.pack("<IB", len(entries), WITH_CHECKSUMS)
        # The skippable frame's size counts the ending number too.
        return b"".join([*self.frames, directory, struct.pack("<II", SEEK_MAGIC, len(table) + len(SEEKABLE_MAGIC)), table])


@dataclass
class TokenFile:
    """A file's bytes with its seek table and directory read; ids are decompressed when asked for."""

    content: memoryview

    def __post_init__(self):
        if bytes(self.content[-4:]) != SEEKABLE_MAGIC:
            raise ValueError("not a seekable file, or cut short")
        (count,) = struct.unpack("<I", self.content[-9:-5])
        entries = np.frombuffer(self.content[-9 - 12 * count : -9], "<u4").reshape(count, 3).astype(np.int64)
        self.checksums = entries[:, 2]
        self.places = np.concatenate([[0], np.cumsum(entries[:, 0])])
        self.begins = np.concatenate([[0], np.cumsum(entries[:, 1])]) // 4
        with pa.ipc.open_stream(pa.py_buffer(self.content[self.places[-2] + 8 : self.places[-1]])) as stream:
            self.number = tuple(int(stream.schema.metadata[name]) for name in (b"part", b"serial"))
            directory = stream.read_all().combine_chunks()
        self.keys, self.lengths = directory.column("key").combine_chunks(), directory.column("tokens").to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.decompressor = zstandard.ZstdDecompressor()
        self.last = (-1, b"")

    def _frame(self, number: int) -> bytes:
        if self.last[0] != number:
            raw = self.decompressor.decompress(self.content[self.places[number] : self.places[number + 1]])
            if _checksum(raw) != self.checksums[number]:
                raise ValueError(f"frame {number} is damaged")
            self.last = number, raw
        return self.last[1]

    def ids(self, row: int) -> bytes:
        """The ids of the directory's row, from the frames that hold them alone."""
        start, end = int(self.starts[row]), int(self.starts[row] + self.lengths[row])
        parts, frame = [], int(np.searchsorted(self.begins, start, "right")) - 1
        while start < end:
            begin, stop = int(self.begins[frame]), int(self.begins[frame + 1])
            parts.append(self._frame(frame)[4 * (start - begin) : 4 * (min(end, stop) - begin)])
            start, frame = stop, frame + 1
        return b"".join(parts)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write every document's token ids and ``end_id`` into files in ``folder``, in ascending order of the key.

    A null or empty text is that one id. Null keys come first, rows with equal keys are written each, and other
    columns are ignored. The files are committed by Spark's own writer, so a task that is run again leaves no
    second copy, on any storage that Spark can write to. No documents leave a folder without files to read.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    kind = docs.schema[key].dataType
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(size // TASK_BYTES + 1, "key").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, serial = piece_table(tokenizer, with_ids=True), TaskContext.get().partitionId(), 0
        file, arrow_kind = FileWriter((part, serial)), None
        for batch in batches:
            arrow_kind = batch.schema.types[0]
            for first, texts in text_blocks(batch.column(1)):
                for row, ids in enumerate(pieces.encode(texts), first):
                    file.add(batch.column(0)[row], np.append(ids, np.uint32(end_id)))
                    if file.tokens >= file_tokens:
                        yield pa.record_batch([pa.array([file.close(arrow_kind)], pa.binary())], ["file"])
                        serial += 1
                        file = FileWriter((part, serial))
        if file.keys:
            yield pa.record_batch([pa.array([file.close(arrow_kind)], pa.binary())], ["file"])

    files = rows.mapInArrow(write, "file binary").select(F.col("file").cast("string"))
    # One row becomes one file, and what the writer puts after a row is the number that ends a seekable file.
    ending = {"lineSep": SEEKABLE_MAGIC.decode("latin-1"), "encoding": "ISO-8859-1", "maxRecordsPerFile": 1}
    files.write.options(**ending).text(folder)


def read_token_files(spark: SparkSession, folder: str, keys: Collection | None = None, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """The documents in a folder of token files: key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, over the whole folder. With ``keys`` only the frames that
    hold those documents are decompressed. A damaged frame that is asked for raises an error.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    wanted = None if keys is None else pa.array(list(keys))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFile]:
        return (TokenFile(memoryview(content.as_buffer())) for batch in batches for content in batch.column(0))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in opened(batches):
            yield pa.record_batch([[file.number[0]], [file.number[1]], [int(file.lengths.sum())]], ["part", "serial", "tokens"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in opened(batches):
            rows = np.arange(len(file.keys)) if wanted is None else np.flatnonzero(pc.is_in(file.keys, wanted.cast(file.keys.type)))
            blocks = (np.cumsum(file.lengths[rows]) - 1) // BATCH_TOKENS
            for own in np.split(rows, np.flatnonzero(np.diff(blocks)) + 1):
                numbers = [np.full(len(own), n) for n in file.number]
                ids = pa.array([file.ids(row) for row in own.tolist()], pa.binary())
                yield pa.record_batch(
                    [file.keys.take(pa.array(own)), *numbers, file.starts[own], file.lengths[own], ids],
                    [key, "part", "serial", "begin", "n_tokens", "ids"],
                )

    before = Window.orderBy("part", "serial").rowsBetween(Window.unboundedPreceding, -1)
    sums = checkpointed(files.mapInArrow(totals, "part long, serial long, tokens long"))
    sums = sums.select("part", "serial", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    sums = F.broadcast(sums) if sums.count() <= SENT_FILES else sums
    found = files.mapInArrow(documents, f"`{key}` {key_type}, part long, serial long, begin long, n_tokens long, ids binary")
    return found.join(sums, ["part", "serial"]).select(key, (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document lie in the corpus's token files? Its ids, as read back, are given by their CRC-32."""
    folder = new_folder(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
