"""WARC archives of web pages: written with revisits and segments, read back with both resolved."""

from __future__ import annotations

import base64
import gzip
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm.scratch import checkpointed, new_folder
from stratoflow.tables import read_table

#: Block bytes in a record; longer blocks go on in continuation records.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Records in an archive file, which a reading task holds as a whole.
FILE_RECORDS = 2000
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "page_id long, record_type string, payload_digest string, refers_to long, origin string, segment int, total_length long, block binary"


def _cut(data: bytes, size: int) -> list[bytes]:
    """Parts of about ``size`` bytes that never end inside a character."""
    parts, start = [], 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        parts.append(data[start:end])
        start = end
    return parts


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cut(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing, or None where the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        size, at = int(size, 16), end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def _records(page_id: int | None, serial: int, url: str | None, html: str, digest: str, response_id: int | None, date: str) -> Iterator[str]:
    """The page's records without the blank lines that end them."""
    name = f"urn:page:{'' if page_id is None else page_id}:{serial}"
    digest = base64.b32encode(bytes.fromhex(digest)).decode()
    common = f"WARC-Date: {date}\r\n" + (f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '', url)}\r\n" if url else "")
    common += f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
    if response_id is not None and response_id != page_id:
        head = f"WARC-Type: revisit\r\nWARC-Record-ID: <{name}:1>\r\nWARC-Refers-To: <urn:page:{response_id}>\r\n"
        head += "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        yield f"WARC/1.1\r\n{head}{common}Content-Length: {len(HTTP_HEAD) + 2}\r\n\r\n{HTTP_HEAD}\r\n"
        return
    block = f"{HTTP_HEAD}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(html.encode())
    segments = _cut(block, SEGMENT_BYTES)
    for number, part in enumerate(segments, 1):
        head = f"WARC-Type: {'response' if number == 1 else 'continuation'}\r\nWARC-Record-ID: <{name}:{number}>\r\n"
        if len(segments) > 1:
            head += f"WARC-Segment-Number: {number}\r\n"
        if number > 1:
            head += f"WARC-Segment-Origin-ID: <{name}:1>\r\n"
            head += f"WARC-Segment-Total-Length: {len(block)}\r\n" if number == len(segments) else ""
        yield f"WARC/1.1\r\n{head}{common}Content-Length: {len(part)}\r\n\r\n{part.decode()}"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record per page into gzipped archive files in ``folder``.

    Of pages with equal html the one with the largest key is the response and the others revisit it. A null
    html is an empty payload, a null url is left out, and repeated rows are written each. Blocks over
    ``SEGMENT_BYTES`` are cut into a first record and continuations.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left").withColumn("serial", F.monotonically_increasing_id())

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("page_id", "serial", "url", "html", "digest", "response_id"))
            yield pd.DataFrame({"value": [r for row in zip(*columns, strict=True) for r in _records(*row, date)]}, dtype=object)

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "response_id")]
    records = rows.select("serial", "url", "html", "digest", *ids).mapInPandas(build, "value string")
    records.write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(folder, compression="gzip")


def _parsed(content: bytes, segmented: bool) -> Iterator[tuple]:
    """The records of one archive file that are segments of a longer record, or those that aren't."""
    content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", content[at:end].decode("utf-8", "replace")))
        fields = {name.lower(): value for name, value in fields.items()}
        start = end + 4
        at = start + int(fields.get("content-length", 0))
        block = content[start:at]
        at += 4
        if ("warc-segment-number" in fields) != segmented:
            continue
        name = fields.get("warc-record-id", "")
        numbers = [re.match(r"<urn:page:(\d+)", fields.get(f, "")) for f in ("warc-record-id", "warc-refers-to")]
        page_id, refers_to = (int(n[1]) if n else None for n in numbers)
        segment, total = (int(fields[f]) if f in fields else None for f in ("warc-segment-number", "warc-segment-total-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield page_id, fields.get("warc-type"), digest, refers_to, fields.get("warc-segment-origin-id", name), segment, total, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in an archive folder: page_id, record_type, payload_digest, refers_to and the binary ``payload``.

    Segments are grouped by the record they continue, put in order by their number and joined, and chunked
    framing is taken off. The payload is null for a revisit, and where a segment is missing, the joined length
    isn't the declared one, or the framing is broken. An empty folder's archives give no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def parse(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column(0):
                    rows = list(_parsed(content.as_py(), segmented))
                    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        return files.mapInArrow(run, RECORD)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, blocks = batch.column(1).to_pylist(), batch.column(4).to_pylist()
            payloads = [None if b is None or k == "revisit" else payload_of(b) for k, b in zip(kinds, blocks, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary())], [*batch.schema.names[:4], "payload"])

    first = F.col("segment") == 1
    parts = parse(True).groupBy("origin").agg(
        *(F.max(F.when(first, F.col(c))).alias(c) for c in ("page_id", "record_type", "payload_digest", "refers_to")),
        F.max("total_length").alias("total_length"),
        F.max("segment").alias("segments"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    joined = F.expr("array_join(transform(parts, p -> hex(p.block)), '')")
    whole = (F.size("parts") == F.col("segments")) & (F.aggregate("parts", F.lit(0), lambda n, p: n + F.octet_length(p.block)) == F.col("total_length"))
    columns = ["page_id", "record_type", "payload_digest", "refers_to"]
    joined = parts.select(*columns, F.when(whole, F.unhex(joined)).alias("block"))
    return parse(False).select(*columns, "block").unionByName(joined).mapInArrow(
        decode, "page_id long, record_type string, payload_digest string, refers_to long, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What do the pages' archives hold once written and read back? A revisit has the size of the payload it refers to."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    found = read_archives(spark, folder).withColumn("own_bytes", F.octet_length("payload").cast("long")).drop("payload")
    found = checkpointed(found)
    # A page that the table repeats has several responses, of which the revisited ones are equal.
    responses = found.where("record_type = 'response'").groupBy("payload_digest", F.col("page_id").alias("refers_to"))
    sizes = responses.agg(F.max("own_bytes").alias("referred_bytes"))
    return found.join(sizes, ["payload_digest", "refers_to"], "left").select(
        "page_id", F.coalesce("own_bytes", "referred_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
