"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. After them come
two frames that decompressors skip: an index with each record's id and its
place (frame, offset in the frame, length), and a seek table with the sizes of
all frames. The seek table's last bytes are of fixed size, so a reader starts
from the end of the file and decompresses one frame to get one record.

Pages with equal long content are stored once; the others are revisit records
that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import new_file_name, open_for_reading, write_bytes
from tally.llm.tables import stored
from tally.session import work_path

MIN_SHARED_BYTES = 1000
SKIPPABLE = 0x184D2A50  # of the index; the seek table has its own number
SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FOOTER, _FOOTER_BYTES = "<IBI", 9


def page_record(page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int,
                digest: str, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """Record id and bytes; a revisit keeps only the response's headers."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
              "WARC-Date": date, "WARC-Target-URI": " ".join((url or "about:blank").split()),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is None:
        block += payload or b""
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return name, head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's fields, its HTTP headers and the payload stored with it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class BundleWriter:
    """Collects records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, frame_bytes: int = 1 << 20):
        self._frame_bytes, self._compress = frame_bytes, zstandard.ZstdCompressor(level=3).compress
        self.frames: list[bytes] = []
        self._sizes: list[tuple[int, int]] = []
        self._open: list[bytes] = []
        self._filled, self.size = 0, 0
        self.index: dict[str, tuple[int, int, int]] = {}

    def add(self, name: str, record: bytes) -> None:
        self.index[name] = len(self.frames), self._filled, len(record)
        self._open.append(record)
        self._filled += len(record)
        if self._filled >= self._frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self._open:
            frame = self._compress(b"".join(self._open))
            self.frames.append(frame)
            self._sizes.append((len(frame), self._filled))
            self.size += len(frame)
            self._open, self._filled = [], 0

    def parts(self) -> Iterator[bytes]:
        self._close_frame()
        yield from self.frames
        index = self._compress(json.dumps(self.index).encode())
        yield struct.pack("<II", SKIPPABLE, len(index)) + index
        sizes = [*self._sizes, (len(index) + 8, 0)]
        table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack(_FOOTER, len(sizes), 0, SEEKABLE_MAGIC)
        yield struct.pack("<II", SEEK_TABLE, len(table)) + table


class BundleReader:
    """Reads single records of an open bundle."""

    def __init__(self, file):
        self._file, self._held = file, (None, b"")
        file.seek(0, io.SEEK_END)
        end = file.tell()
        file.seek(end - _FOOTER_BYTES)
        count, _, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        table = count * 8 + _FOOTER_BYTES
        file.seek(end - table)
        sizes = struct.iter_unpack("<II", file.read(count * 8))
        self._frames, at = [], 0
        for packed, _ in sizes:
            self._frames.append((at, packed))
            at += packed
        start, packed = self._frames[-1]
        file.seek(start + 8)
        self.index = json.loads(zstandard.ZstdDecompressor().decompress(file.read(packed - 8)))

    def record(self, name: str) -> bytes:
        frame, offset, length = self.index[name]
        if self._held[0] != frame:
            start, packed = self._frames[frame]
            self._file.seek(start)
            self._held = frame, zstandard.ZstdDecompressor().decompress(self._file.read(packed))
        return self._held[1][offset:offset + length]


def with_shared_content(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload`` with size, digest and the page that stores it.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id stores it; ``refers_to`` names it in the others. Rows that repeat
    the largest id each store it. A group without any id stores every copy.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    # Stored, so that the join knows its size and need not move the pages if it is small.
    shared = stored(pages.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest")
                    .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).filter("copies > 1")
                    .select("digest", "holder"), "shared-pages")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return pages.join(shared, "digest", "left").select(
        "page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "payload_bytes", "digest",
        refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 64 << 20) -> DataFrame:
    """Write ``page_id, url, html`` as bundles; one row per file: path and records.

    ``date`` is the capture time for all records. A null html is an empty
    payload. Pages with equal ids would share a record id, so later ones get a
    numbered one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = BundleWriter()

        def flush():
            path = new_file_name(folder, ".warc.zst")
            write_bytes(path, bundle.parts())
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(bundle.index)]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                name, record = page_record(*row, date)
                while name in bundle.index:
                    name += "'"
                bundle.add(name, record)
                if bundle.size >= archive_bytes:
                    yield flush()
                    bundle = BundleWriter()
        if bundle.index:
            yield flush()

    return stored(with_shared_content(pages).mapInArrow(write, "path string, records bigint"), "archives")


RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page_of(field: str | None) -> int | None:
    name = (field or "").strip("<>")
    return int(name.rpartition(":")[2]) if name.startswith("urn:page:") else None


def read_archives(archives: DataFrame) -> DataFrame:
    """What every record of the archives says of its page.

    Stored payloads are measured and hashed again; a payload that differs from
    its recorded digest fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows = []
            with open_for_reading(path) as file:
                bundle = BundleReader(file)
                for name in bundle.index:
                    fields, http, payload = parse_record(bundle.record(name))
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    size = int(http["Content-Length"])
                    if fields["WARC-Type"] == "response" and (
                            len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {name} in {path}")
                    rows.append((_page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                 _page_of(fields.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), RECORD)], schema=RECORD)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_report(pages: DataFrame) -> DataFrame:
    """Write the pages to archives, read them back and report each page's record."""
    return read_archives(write_archives(pages, work_path(pages.sparkSession, "web-archives")))
