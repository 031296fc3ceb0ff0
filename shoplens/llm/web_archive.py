"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress by themselves.  A table at the
end of the file tells each frame's size (the seekable format that Zstandard's
own tools read), and an index maps every record to its frame and its place in
it, so one record is read by decompressing one frame.

Of pages with equal payloads, that with the largest id is stored as ``response``;
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import new_file, open_input, open_output, run_path, stored

FRAME_BYTES = 1 << 20
# Of the seekable format: the skippable frame that holds the table, and the mark at its end.
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


class BundleWriter:
    """Writes records into frames and the table of frames at the end."""

    def __init__(self, path: str):
        self.path = path
        self._out, self._frames = open_output(path), []
        self._records: list[bytes] = []
        self._size = 0

    def write(self, record: bytes) -> tuple[int, int, int]:
        """Add a record; returns its frame, its offset there and its length."""
        if self._size and self._size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self._frames), self._size, len(record)
        self._records.append(record)
        self._size += len(record)
        return place

    def _end_frame(self) -> None:
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(self._records))
        self._out.write(data)
        self._frames.append((len(data), self._size))
        self._records, self._size = [], 0

    def close(self) -> None:
        if self._records:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, TABLE_END)
        self._out.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self._out.close()


class BundleReader:
    """Reads single frames of a bundle; the last one stays in memory."""

    def __init__(self, path: str):
        self._file = open_input(path)
        size = self._file.size()
        count, _, end = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if end != TABLE_END:
            raise ValueError(f"no table of frames at the end of {path}")
        table = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._sizes = [s for s, _ in struct.iter_unpack("<II", table)]
        self._starts = [0]
        for s in self._sizes:
            self._starts.append(self._starts[-1] + s)
        self._frame = lru_cache(maxsize=1)(self._read_frame)

    def _read_frame(self, frame: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(self._sizes[frame], self._starts[frame]))

    def read(self, frame: int, offset: int, length: int) -> bytes:
        return self._frame(frame)[offset : offset + length]


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without its payload when ``refers_to`` is given."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": _name(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and its payload, which is empty for revisits."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the index of records.

    A null html is an empty payload.  Rows that repeat both the payload and its
    largest id are all stored as responses.  ``date`` is the time of capture.
    """
    folder = folder or run_path(pages.sparkSession, "web_archive")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = copies.select(F.col("digest").alias("copied"), "first")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    typed = pages.join(copies, pages["digest"] == copies["copied"], "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            out = out or BundleWriter(new_file(f"{folder}/bundles", "pages", ".warc.zst"))
            places = []
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                page = page_id.as_py()
                places.append((page, out.path, *out.write(make_record(page, url.as_py(), payload.as_py(), refers_to.as_py(), date))))
            if places:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*places), kinds)], ["page_id", "bundle", "frame", "offset", "length"])
        if out:
            out.close()

    return stored(typed.mapInArrow(write, INDEX), f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read from their bundles frame by frame.

    ``payload_digest`` and ``payload_bytes`` are those of the stored payload, and for
    revisits those that the record states of the payload it refers to.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = lru_cache(maxsize=1)(BundleReader)
        number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        for frame in frames:
            rows = []
            for path, *place in zip(frame["bundle"], frame["frame"], frame["offset"], frame["length"]):
                fields, payload = parse_record(bundle(path).read(*place))
                size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], size, digest, number(fields.get("WARC-Refers-To")), payload))
            made = pd.DataFrame(rows, columns=["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])
            yield made.astype({"page_id": "Int64", "refers_to": "Int64"})

    # By name the bundles go to as many tasks as there are bundles, which read them side by side.
    bundles = index.select("bundle").distinct().count()
    return index.repartitionByRange(max(1, bundles), "bundle").sortWithinPartitions("bundle", "frame", "offset").mapInPandas(read, RECORD)
