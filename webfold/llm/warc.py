"""Web pages in seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own.  A bundle ends
with a seek table, the skippable frame of the Zstandard seekable format that
lists every frame's size; an index table maps each record to its bundle, frame
and place inside the frame.  Reading some records decompresses only their frames.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Payloads of at least so many bytes are stored once.
REVISIT = 1000
#: Uncompressed bytes in a frame before the next begins, and compressed bytes in a bundle.
FRAME, BUNDLE = 1 << 20, 1 << 30
#: Uncompressed bytes read by a task.
READ = 1 << 26
#: Numbers that mark the seek table's frame and its end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id string, bundle string, frame int, start long, length long"


def record_name(page_id) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def warc_record(page_id, url: str | None, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit, which holds only the response's header lines."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    target = re.sub(r"[\x00-\x20]", "", url or "") or f"urn:x-page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = [("WARC-Type", "response")] if refers_to is None else [
        ("WARC-Type", "revisit"), ("WARC-Profile", PROFILE), ("WARC-Refers-To", record_name(refers_to))]
    body = http + (payload if refers_to is None else b"")
    lines = kind + [("WARC-Record-ID", record_name(page_id)), ("WARC-Date", date), ("WARC-Target-URI", target),
                    ("WARC-Payload-Digest", f"sha1:{sha1}"), ("Content-Type", "application/http;msgtype=response"),
                    ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return head.encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict, dict, bytes]:
    """WARC header, HTTP header and payload of one record."""
    fields = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    head, body = raw.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = body[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


class BundleWriter:
    """Writes records into one bundle, frame by frame."""

    def __init__(self, folder: str):
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.name)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out, self.packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames, self.held, self.written = [], bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame number, start and length of the record in its frame."""
        if self.held and len(self.held) + len(record) > FRAME:
            self._flush()
        self.held += record
        return len(self.frames), len(self.held) - len(record), len(record)

    def _flush(self) -> None:
        packed = self.packer.compress(bytes(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.held, self.written = bytearray(), self.written + len(packed)

    def close(self) -> None:
        if self.held:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, name: str):
        store, path = fs.FileSystem.from_uri(name)
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", table))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, k: int) -> bytes:
        packed, whole = self.sizes[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[k]), max_output_size=whole)


def write_archive(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index table.

    Of records with equal payloads of at least :data:`REVISIT` bytes those with
    the largest id are responses and the others revisit them.  A null html is
    an empty payload; a null id is smaller than any other, and rows whose id is null revisit
    only a payload that has one.  Each task writes its own new bundles; the index names only
    bundles of finished tasks, so repeated tasks do no harm.  ``folder`` is a
    URI or path that all executors reach.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("size"))
    # written first: joined straight from its aggregation, a payload that many pages share could not be split
    shared = write_table(rows.where(F.col("size") >= REVISIT).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null"),
        scratch_path(pages.sparkSession, "warc-shared"))
    again = F.col("first_id").isNotNull() & (F.col("size") >= REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    # ids travel as text: pandas would turn whole numbers beside nulls into floats and round large ones
    planned = rows.join(shared.drop("n"), "digest", "left").select(
        F.col("page_id").cast("string"), "url", F.when(~again, F.col("html")).alias("html"), "size", "digest",
        F.when(again, F.col("first_id")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            for page, url, text, size, digest, refers in batch.itertuples(index=False):
                if bundle is None or bundle.written > BUNDLE:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                record = warc_record(page, url, (text or "").encode(), size, digest, refers, date)
                places.append((page, bundle.name, *bundle.add(record)))
            yield pd.DataFrame(places, columns=["page_id", "bundle", "frame", "start", "length"])
        if bundle:
            bundle.close()

    index = planned.mapInPandas(write, INDEX).withColumn("page_id", F.col("page_id").cast("long"))
    return write_table(index, scratch_path(pages.sparkSession, "warc-index"))


def read_archive(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names (all of it, or rows chosen from it).

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload)``.  Length and digest of a response are taken from the payload read; a
    revisit states those of the payload it refers to and has none itself.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, name, number, frame = None, None, None, b""
        for batch in batches:
            found = []
            for at, k, start, length in batch.itertuples(index=False):
                if at != name:
                    bundle, name, number = BundleReader(at), at, None
                if k != number:
                    number, frame = k, bundle.frame(k)
                warc, http, payload = parse_record(frame[start:start + length])
                page = lambda key: warc.get(key, "")[12:-1] or None
                if warc["WARC-Type"] == "response":
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                else:
                    size, payload = int(http["Content-Length"]), None
                    digest = base64.b32decode(warc["WARC-Payload-Digest"][5:]).hex()
                found.append((page("WARC-Record-ID"), size, digest, warc["WARC-Type"], page("WARC-Refers-To"), payload))
            yield pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "payload"])

    # the index is small beside the records, so tasks are dealt by the records' bytes
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ + 1
    return index.select("bundle", "frame", "start", "length").repartition(tasks, "bundle", "frame") \
        .sortWithinPartitions("bundle", "frame", "start") \
        .mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                           "refers_to string, payload binary") \
        .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
