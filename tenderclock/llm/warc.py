"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently.  A bundle ends
with a seek table in a skippable frame, so ordinary Zstandard tools still read
it.  An index maps each record to its frame and to its place inside the frame, and
one record is read by decompressing one frame.

A payload that occurs several times is stored once.  The other records refer to
that one and repeat only its digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderclock.session import written as saved

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "record_id string, bundle string, frame_start long, frame_bytes long, offset long, n_bytes long"


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC 1.1 record; headers that are None are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield headers, frame[end + 4:end + 4 + size]
        at = end + 4 + size + 4


class BundleWriter:
    """Writes records into frames of about ``frame_bytes`` and ends the file with their seek table."""

    def __init__(self, out, frame_bytes: int = 1 << 20, level: int = 3) -> None:
        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.start, self.frames, self.held, self.size, self.places = 0, [], [], 0, []

    def add(self, record_id: str, body: bytes) -> Iterator[tuple]:
        """Add a record; gives the index rows of the records whose frame it completes."""
        self.places.append((record_id, self.size, len(body)))
        self.held.append(body)
        self.size += len(body)
        if self.size >= self.frame_bytes:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if not self.places:
            return
        packed = self.packer.compress(b"".join(self.held))
        self.out.write(packed)
        for record_id, offset, size in self.places:
            yield record_id, self.start, len(packed), offset, size
        self.frames.append((len(packed), self.size))
        self.start, self.held, self.size, self.places = self.start + len(packed), [], 0, []

    def finish(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """Start and length of each frame of a bundle, from its last bytes."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; Spark's names for S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _page_record(page, date: str) -> tuple[str, bytes]:
    name = f"urn:page:{page.id or ''}"
    digest = base64.b32encode(bytes.fromhex(page.sha)).decode()
    revisit = page.first_id is not None and page.first_id != page.id
    payload = b"" if revisit else (page.payload or "").encode("utf-8", "replace")
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page.url or "")
    return name, record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": url or None, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": str(int(page.payload_bytes)),
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page.first_id}>" if revisit else None}, HTTP + payload)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20,
                   smallest: int = 0) -> DataFrame:
    """Write a record per page into bundles under ``folder``; returns the index of all records.

    Of the pages with equal payloads of at least ``smallest`` bytes, that of the
    largest id is stored as a response and the others as revisits of it.  Rows that
    repeat both this id and the payload are responses too, as are pages without an
    id whose payload no other page has.  A null payload is empty, a null or empty
    address left out.  ``folder`` must be one that all executors share.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload.cast("binary")).alias("sha"))
    repeated = saved(rows.filter(F.col("payload_bytes") >= smallest).groupBy("sha").agg(
        F.max("id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"),
        "warc-repeated")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.zst"
        columns = ["record_id", "frame_start", "frame_bytes", "offset", "n_bytes"]
        writer = None
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = BundleWriter(out, frame_bytes)
            for batch in batches:
                index = [place for page in batch.itertuples(index=False) for place in writer.add(
                    *_page_record(page, date))]
                yield pd.DataFrame(index, columns=columns).assign(bundle=name)
            yield pd.DataFrame(writer.finish(), columns=columns).assign(bundle=name)

    _store(folder)  # a folder that cannot be written is an error before any work
    # ids go to Python as text: a column of numbers with nulls would lose digits there
    named = rows.join(repeated, "sha", "left").withColumns({c: F.col(c).cast("string") for c in ("id", "first_id")})
    return saved(named.mapInPandas(write, INDEX), "warc-index")


def read_archives(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """``(record_id, record_type, refers_to, payload_bytes, payload_digest, payload)`` of every record.

    Frames are listed from the seek tables of the bundles that the index names, and
    read in parallel.  Bundles left by tasks that failed are in no index.
    The digest and length of a stored payload are computed anew and checked.
    """
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for batch in batches:
            for name in batch["bundle"]:
                with store.open_input_file(f"{root}/{name}") as file:
                    yield pd.DataFrame([(name, *frame) for frame in seek_table(file, file.size())],
                                       columns=["bundle", "frame_start", "frame_bytes"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for batch in batches:
            for name, group in batch.groupby("bundle"):
                with store.open_input_file(f"{root}/{name}") as file:
                    for frame in group.itertuples(index=False):
                        file.seek(frame.frame_start)
                        body = zstandard.ZstdDecompressor().decompress(file.read(frame.frame_bytes))
                        yield pd.DataFrame(map(_parsed, parse_records(body)), columns=[
                            "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    bundles = index.select("bundle").distinct()
    count = max(1, bundles.count())
    # a row here stands for a whole file or frame, so the rows' own size must not decide the number of tasks
    places = bundles.repartition(-(-count // 16), "bundle").mapInPandas(
        frames, "bundle string, frame_start long, frame_bytes long")
    return places.repartition(count, "bundle", "frame_start").mapInPandas(
        read, "record_id string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def _parsed(item: tuple[dict[str, str], bytes]) -> tuple:
    headers, block = item
    payload = block[block.index(b"\r\n\r\n") + 4:]
    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Payload-Length"])
    stored = headers["WARC-Type"] == "response"
    if stored and (base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)) != (digest, size):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return (headers["WARC-Record-ID"].strip("<>"), headers["WARC-Type"],
            headers.get("WARC-Refers-To", "<>").strip("<>") or None, size, digest, payload if stored else None)


def read_record(folder: str, bundle: str, frame_start: int, frame_bytes: int, offset: int, n_bytes: int
                ) -> tuple[dict[str, str], bytes]:
    """Headers and block of the one record that an index row points to."""
    store, root = _store(folder)
    with store.open_input_file(f"{root}/{bundle}") as file:
        file.seek(frame_start)
        frame = zstandard.ZstdDecompressor().decompress(file.read(frame_bytes))
    return next(parse_records(frame[offset:offset + n_bytes]))
