"""WARC archives compressed with Zstandard: one frame per record, dictionary in front."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.session import fresh_dir, materialize, table_path

VERSION = b"WARC/1.1"
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
DICTIONARY_RECORDS = 200
WINDOW = 64 << 10
ARCHIVE_BYTES = 256 << 20
ARCHIVE_ROWS = 10_000
# An empty skippable frame; all its bytes are ASCII, so Spark's text writer can put it between records.
SEPARATOR = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is given.

    Either block starts with HTTP headers that state the length of the full payload.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [VERSION.decode(), f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """Fields of ``RECORD``; raises ValueError if a header, length or digest does not hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version != VERSION or not all(b": " in line for line in lines):
        raise ValueError(f"not a WARC record: {record[:80]!r}")
    fields = dict(line.decode().split(": ", 1) for line in lines)
    try:
        length, kind = int(fields["Content-Length"]), fields["WARC-Type"]
        page_id = fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    except KeyError as missing:
        raise ValueError(f"WARC record without {missing}") from missing
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"WARC record {page_id}: Content-Length {length} does not match the block")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    refers_to = None
    if kind == "revisit":
        refers_to = int(fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
    elif size != len(payload) or digest != payload_digest(payload):
        raise ValueError(f"WARC record {page_id}: payload does not match its length or digest")
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)) if int(m[1], 16) in (*range(33), 37) else m[0], url)
    return int(page_id) if page_id else None, url, kind, size, digest, refers_to, payload if kind == "response" else None


def compress(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive of the records: the dictionary frame, then a frame for each record.

    The dictionary is trained on the first ``DICTIONARY_RECORDS`` records; if they are
    too few or too alike for training, their bytes are the dictionary.
    """
    first = list(itertools.islice(records, DICTIONARY_RECORDS))
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:
        raw = b"".join(r[:2048] for r in first)[:DICTIONARY_BYTES]
        dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    frames = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(frames.compress, itertools.chain(first, records))


def archive_rows(records: Iterator[bytes], most_bytes: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The frames of as many archives as the records need.

    An archive is closed once its records have ``most_bytes`` before compression. All but the last take exactly
    ``ARCHIVE_ROWS`` rows, the unused ones empty, so a writer that begins a file after so many rows begins it with a dictionary.
    """

    def some(first: bytes) -> Iterator[bytes]:
        size, count, record = 0, 0, first
        while record is not None:
            yield record
            size, count = size + len(record), count + 1
            record = next(records, None) if size < most_bytes and count < ARCHIVE_ROWS - 1 else None

    rows = 0
    for first in records:
        yield from itertools.repeat(b"", -rows % ARCHIVE_ROWS)
        rows = 0
        for frame in compress(some(first)):
            rows += 1
            yield frame


def decompress(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one per frame. Other skippable frames are passed over."""
    view, at, frames = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = int.from_bytes(view[at : at + 4], "little"), int.from_bytes(view[at + 4 : at + 8], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts = frames.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + WINDOW]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, most_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write ``(page_id, url, html)`` as archives in the new folder ``path``, one or more files per partition (see ``archive_rows``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    a response and the others are revisits that refer to it; a page without id is always a response.
    NULL html is an empty payload. Exact repeats of a response are responses too.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    copies = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # as a table its size is known: while the repeated payloads are few, the pages need not move to meet them
    pages = pages.join(materialize(copies, "repeated-payloads"), "digest", "left")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        records = (make_record(r.page_id, r.url, r.html.encode(), r.refers_to, date) for r in rows)
        frames = archive_rows(records, most_bytes)
        while some := list(itertools.islice(frames, 256)):
            yield pd.DataFrame({"frame": some})

    # ids travel as text: pandas would turn a column with NULLs into floats, which round large ids
    refers_to = F.when(F.col("page_id") < F.col("last"), F.col("last")).cast("string").alias("refers_to")
    records = pages.select(F.col("page_id").cast("string"), "url", "html", refers_to)
    frames = records.mapInPandas(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.options(lineSep=SEPARATOR, maxRecordsPerFile=ARCHIVE_ROWS).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, validated, with the columns of ``RECORD``."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                parsed = map(parse_record, decompress(content))
                while some := list(itertools.islice(parsed, 1024)):
                    out = pd.DataFrame(some, columns=columns, dtype=object)
                    yield out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_archives(spark, path).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
