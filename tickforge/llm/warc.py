"""Web archives as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME = 1_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUNDLE = 16_000_000
TABLE, INDEX, MAGIC = 0x184D2A5E, 0x184D2A50, struct.pack("<I", 0x8F92EAB1)
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, bundle string, frame int, offset int"


def write_archives(pages: DataFrame, folder: str, smallest: int = 100) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to files in ``folder``.

    A record's payload is the page in UTF-8.  Of equal payloads of ``smallest``
    bytes or more, the one with the smallest id is a response, and the others
    are revisits that refer to it and hold no payload.

    Each file is a Zstandard stream of independent frames of about 1 MB, then a
    skippable frame that maps record ids to frame and offset, then the seek
    table of the Zstandard seekable format.  Spark's own writer commits the
    files, so any storage will do and a lost task leaves nothing behind.  Null
    pages have empty payloads; pages without an id are always responses.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast(
        "binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    bundles = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers).mapInArrow(
        _bundled, "bundle binary")
    # the text writer ends each row, here a whole file, with the last four bytes of the format
    bundles.select(F.col("bundle").cast("string")).write.option("maxRecordsPerFile", 1).option(
        "encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in ``folder``: what it says of its page, and where it is (bundle, frame, offset)."""
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_read, READ)


def _record(page: int | None, url: str, payload: bytes, digest: str, refers: int | None) -> bytes:
    kind = "response" if refers is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "WARC-Target-URI: " + re.sub(r"[\r\n]", " ", url),
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    head += [] if refers is None else [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    body = payload if refers is None else b""
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


class Bundle:
    """Records gathered into compressed frames."""

    def __init__(self):
        import zstandard

        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames, self.sizes, self.index, self.open, self.length = [], [], [], [], 0

    def add(self, page: int | None, record: bytes) -> int:
        """Take one record; returns the compressed size so far."""
        self.index.append((page, len(self.frames), self.length))
        self.open.append(record)
        self.length += len(record)
        if self.length >= FRAME:
            self.close_frame()
        return sum(x for x, _ in self.sizes)

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.length))
            self.open, self.length = [], 0

    def finished(self) -> bytes:
        """All bytes but the closing magic number."""
        self.close_frame()
        index = self.packer.compress(json.dumps(self.index).encode())
        table = b"".join(struct.pack("<II", *x) for x in self.sizes)
        return b"".join([*self.frames, struct.pack("<II", INDEX, len(index)), index, struct.pack(
            "<II", TABLE, len(table) + 9), table, struct.pack("<IB", len(self.sizes), 0)])


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bundle = Bundle()
    for batch in batches:
        for page, url, payload, digest, refers in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if bundle.add(page, _record(page, url, payload, digest, refers)) >= BUNDLE:
                yield pa.RecordBatch.from_arrays([pa.array([bundle.finished()], pa.binary())], ["bundle"])
                bundle = Bundle()
    if bundle.index:
        yield pa.RecordBatch.from_arrays([pa.array([bundle.finished()], pa.binary())], ["bundle"])


class Archive:
    """Random access to the records of one file by its seek table and index."""

    def __init__(self, content: bytes):
        if content[-4:] != MAGIC:
            raise ValueError("not a seekable Zstandard file")
        import zstandard

        self.content, self.reader = content, zstandard.ZstdDecompressor()
        count = struct.unpack_from("<I", content, len(content) - 9)[0]
        table = len(content) - 9 - 8 * count
        self.frames, at = [], 0
        for size, length in struct.iter_unpack("<II", content[table: len(content) - 9]):
            self.frames.append((at, size, length))
            at += size
        size = struct.unpack_from("<II", content, at)[1]
        self.index = json.loads(self.reader.decompress(content[at + 8: at + 8 + size]))

    def frame(self, k: int) -> bytes:
        at, size, length = self.frames[k]
        return self.reader.decompress(self.content[at: at + size], max_output_size=length)

    @staticmethod
    def parse(frame: bytes, offset: int) -> tuple[dict[str, str], bytes]:
        """Headers and body of the record at an offset of its frame."""
        end = frame.index(b"\r\n\r\n", offset)
        head = dict(x.split(": ", 1) for x in frame[offset:end].decode().split("\r\n")[1:])
        return head, frame[end + 4: end + 4 + int(head["Content-Length"])]


def _number(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in READ.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            archive, rows, now, frame = Archive(content.as_py()), [], -1, b""
            for _, k, offset in archive.index:
                if k != now:
                    now, frame = k, archive.frame(k)
                head, body = archive.parse(frame, offset)
                full = head["WARC-Type"] == "response"
                digest = hashlib.sha256(body).hexdigest() if full else head["WARC-Payload-Digest"].split(":")[1]
                size = len(body) if full else int(head["X-Payload-Length"])
                rows.append((_number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"],
                             _number(head.get("WARC-Refers-To")), path, k, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
