"""Web archives in seekable Zstandard bundles.

A bundle is one ``.warc.zst`` file: WARC records grouped into independent
frames, then a skippable frame that maps record ids to frame and offset, then
the standard seek table.  Any Zstandard tool reads the file from front to end;
``read_record`` decompresses only the frame that holds a record.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewash.llm.binary_files import read_files, write_files

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
#: Equal payloads from this size on are stored once.
REVISIT_FROM = 100
SEEKABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
SKIPPABLE_MAP, SKIPPABLE_SEEK = 0x184D2A50, 0x184D2A5E
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Find the pages whose payload an earlier page already holds.

    Returns id, url, payload (a null html is empty), its digest and length,
    and ``refers_to``: the smallest id among equal payloads of at least
    REVISIT_FROM bytes, null for the page that has that id.  Only ids and
    digests are grouped and matched; payloads move once, by id.
    """
    payload = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"),
                        payload.cast("binary").alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("n_bytes"))
    long = rows.where(F.col("n_bytes") >= REVISIT_FROM).select("id", "digest")
    first = long.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    revisits = long.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("refers_to"))) \
        .select(F.col("id").alias("of"), F.col("digest").alias("same"), "refers_to").distinct()
    return rows.join(revisits, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left") \
        .drop("of", "same")


def warc_record(page: dict, date: str) -> bytes:
    """A WARC 1.1 record: a response with its payload, or a revisit without."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD + (b"" if revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": page["n_bytes"],
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record in decompressed archive data."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        end = body + int(fields["Content-Length"])
        yield fields, data[body:end].partition(b"\r\n\r\n")[2]
        at = end + 4


class BundleWriter:
    """Collects records into frames; ``finish`` returns the file without its final magic number."""

    def __init__(self):
        self.frames, self.sizes, self.open, self.places, self.total = [], [], bytearray(), {}, 0

    def add(self, key: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._close()
        self.places[key] = (len(self.frames), len(self.open))
        self.open += record

    def _close(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.frames.append(packed)
        self.sizes.append((len(packed), len(self.open)))
        self.total += len(packed)
        self.open = bytearray()

    def finish(self) -> bytes:
        if self.open:
            self._close()
        places = zstandard.ZstdCompressor().compress(json.dumps(self.places).encode())
        self.frames.append(struct.pack("<II", SKIPPABLE_MAP, len(places)) + places)
        self.sizes.append((len(self.frames[-1]), 0))
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        foot = struct.pack("<IB", len(self.sizes), 0)
        return b"".join([*self.frames, struct.pack("<II", SKIPPABLE_SEEK, len(table) + 9), table, foot])


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed and plain size of every frame, from the end of the file."""
    if bundle[-4:] != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    n, = struct.unpack("<I", bundle[-9:-5])
    at, frames = 0, []
    for packed, plain in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        frames.append((at, packed, plain))
        at += packed
    return frames


def read_record(bundle: bytes, key: str) -> tuple[dict[str, str], bytes] | None:
    """Header fields and payload of one record, decompressing only its frame."""
    *frames, (at, size, _) = seek_table(bundle)
    places = json.loads(zstandard.ZstdDecompressor().decompress(bundle[at + 8:at + size]))
    if key not in places:
        return None
    frame, offset = places[key]
    start, packed, plain = frames[frame]
    data = zstandard.ZstdDecompressor().decompress(bundle[start:start + packed], plain)
    return next(parse_records(data[offset:]))


def write_archives(marked: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write rows of ``mark_revisits`` as bundles of about BUNDLE_BYTES below ``path``.

    Repeated ids get a record each; the id map of a bundle names the last one.
    """
    def bundles(batches):
        bundle = BundleWriter()
        for batch in batches:
            for page in batch.to_pylist():
                bundle.add(str(page["id"]), warc_record(page, date))
                if bundle.total >= BUNDLE_BYTES:
                    yield pa.record_batch([pa.array([bundle.finish()], pa.binary())], ["bundle"])
                    bundle = BundleWriter()
        if bundle.places:
            yield pa.record_batch([pa.array([bundle.finish()], pa.binary())], ["bundle"])

    write_files(marked.mapInArrow(bundles, "bundle binary"), path, SEEKABLE_MAGIC)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the bundles below ``path``.

    ``record_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  Length and digest of a response are
    taken from the payload itself, those of a revisit from its header.
    """
    names = ["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    bare = re.compile(r"<urn:page:(.*)>")

    def records(batches):
        for batch in batches:
            for bundle in batch.column(1):
                data = bundle.as_py()
                for at, packed, plain in seek_table(data)[:-1]:
                    rows = []
                    frame = zstandard.ZstdDecompressor().decompress(data[at:at + packed], plain)
                    for fields, payload in parse_records(frame):
                        kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
                        whole = kind == "response"
                        rows.append((bare.match(fields["WARC-Record-ID"])[1], fields["WARC-Target-URI"],
                                     len(payload) if whole else int(fields["WARC-Payload-Length"]),
                                     hashlib.sha256(payload).hexdigest() if whole
                                     else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                     kind, refers and bare.match(refers)[1]))
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return read_files(spark, path).mapInArrow(
        records, "record_id string, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to string")
