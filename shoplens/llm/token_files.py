"""Token-id files: patched frame-of-reference blocks with an index of block starts.

A file holds the ids of many documents in a row, in blocks of 128.  A block
stores its smallest id, and each id's distance from it in a width that fits 90%
of them; the distances that need more bits keep their upper part in a list of
exceptions.  The index at the end holds every block's start and every document's
id and first token, so a reader fetches any range of tokens by itself.

Layout, little-endian: blocks of (smallest u32, width u8, exceptions u8, packed
distances, exception places u8, exception upper parts u32), then the index
(block starts u64, document ids i64, whether the id is null u8, first tokens u64
with the end), then documents u64, blocks u64, start of the index u64, magic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, slices
from shoplens.llm.storage import new_file, open_input, open_output, run_path, stored

BLOCK = 128
FITTING = 0.9
HEAD = 6
MAGIC = b"PFORIDS1"
READ_TOKENS = 1 << 20
MANIFEST = "file_no int, path string, documents long, tokens long"


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` and each block's size in bytes; the last block is filled with its last id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    padded = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).astype("<u4").reshape(-1, BLOCK)
    least = padded.min(1)
    distance = padded - least[:, None]
    bits = np.frexp(distance.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(bits, 1)[:, int(np.ceil(FITTING * BLOCK)) - 1]
    packed: list[bytes] = [b""] * len(padded)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        octets = np.ascontiguousarray(distance[rows]).view(np.uint8).reshape(len(rows), BLOCK, 4)
        low = np.packbits(np.unpackbits(octets, axis=2, bitorder="little")[:, :, :w].reshape(len(rows), -1), axis=1, bitorder="little")
        for row, data in zip(rows, low):
            packed[row] = data.tobytes()
    row, place = np.nonzero(bits > width[:, None])
    upper = (distance[row, place].astype(np.uint64) >> width[row].astype(np.uint64)).astype("<u4")
    ends = np.searchsorted(row, np.arange(len(padded) + 1))
    place = place.astype(np.uint8)
    blocks = [
        least[i].tobytes() + bytes((width[i], b - a)) + packed[i] + place[a:b].tobytes() + upper[a:b].tobytes()
        for i, (a, b) in enumerate(zip(ends, ends[1:]))
    ]
    return b"".join(blocks), np.fromiter(map(len, blocks), np.int64, len(blocks))


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``, in a row."""
    octets = np.frombuffer(data, np.uint8)
    starts = starts.astype(np.int64)
    least = octets[starts[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    width, exceptions = octets[starts + 4].astype(np.int64), octets[starts + 5].astype(np.int64)
    out = np.zeros((len(starts), BLOCK), "<u4")
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(octets[starts[rows, None] + HEAD + np.arange(BLOCK * w // 8)], axis=1, bitorder="little")
        whole = np.zeros((len(rows), BLOCK, 32), np.uint8)
        whole[:, :, :w] = bits.reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
    row = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    places = (starts + HEAD + BLOCK * width // 8)[row]
    upper = octets[(places + exceptions[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    out[row, octets[places + nth]] |= upper << width[row].astype("<u4")
    return (out + least[:, None]).reshape(-1)


class TokenFileWriter:
    """Writes one file; blocks go out as they fill, the index on close."""

    def __init__(self, path: str):
        self.path, self.documents, self.tokens = path, 0, 0
        self._out, self._rest = open_output(path), np.zeros(0, "<u4")
        self._sizes: list[np.ndarray] = []
        self._ids: list[np.ndarray] = []
        self._null: list[np.ndarray] = []
        self._firsts: list[np.ndarray] = []

    def write(self, doc_ids: pa.Array, ids: np.ndarray, firsts: np.ndarray) -> None:
        """Add documents: all their ids in a row, and where in these each one starts."""
        self._null.append(doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8))
        self._ids.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        self._firsts.append((firsts + self.tokens).astype("<u8"))
        self.documents += len(doc_ids)
        self.tokens += len(ids)
        rest = np.concatenate([self._rest, ids])
        full = len(rest) // BLOCK * BLOCK
        self._put(rest[:full])
        self._rest = rest[full:]

    def _put(self, ids: np.ndarray) -> None:
        data, sizes = pack_blocks(ids)
        self._out.write(data)
        self._sizes.append(sizes)

    def close(self) -> None:
        self._put(self._rest)
        sizes = np.concatenate(self._sizes)
        self._firsts.append(np.array([self.tokens], "<u8"))
        self._out.write((np.cumsum(sizes) - sizes).astype("<u8").tobytes())
        for part in (self._ids, self._null, self._firsts):
            self._out.write(b"".join(x.tobytes() for x in part))
        self._out.write(np.array([self.documents, len(sizes), sizes.sum()], "<u8").tobytes() + MAGIC)
        self._out.close()


class TokenFileReader:
    """Reads any range of a file's tokens; only the index is held in memory."""

    def __init__(self, path: str):
        self._file = open_input(path)
        size = self._file.size()
        tail = self._file.read_at(32, size - 32)
        if tail[24:] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        documents, blocks, self._index = map(int, np.frombuffer(tail[:24], "<u8"))
        index = self._file.read_at(size - 32 - self._index, self._index)
        ends = np.cumsum([0, 8 * blocks, 8 * documents, documents])
        self._starts = np.frombuffer(index, "<u8", blocks, ends[0])
        null = np.frombuffer(index, np.uint8, documents, ends[2]).astype(bool)
        self.doc_ids = pd.array(np.frombuffer(index, "<i8", documents, ends[1]).copy(), dtype="Int64")
        self.doc_ids[null] = pd.NA
        self.firsts = np.frombuffer(index, "<u8", documents + 1, ends[3]).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if stop <= start:
            return np.zeros(0, "<u4")
        a, b = start // BLOCK, -(-stop // BLOCK)
        begin = int(self._starts[a])
        end = int(self._starts[b]) if b < len(self._starts) else self._index
        ids = unpack_blocks(self._file.read_at(end - begin, begin), self._starts[a:b] - np.uint64(begin))
        return ids[start - a * BLOCK : stop - a * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order; returns the manifest.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Each
    document's ids end with ``end_id``.  Null and empty texts give that id alone.
    Null ids come first, and rows with one id follow each other in the order of
    their texts.  The manifest has one row per file: ``file_no`` (files in
    this order hold the documents in order), ``path``, ``documents``, ``tokens``
    and ``first_token``, the number of ids in all files before it.
    """
    spark = docs.sparkSession
    folder = folder or run_path(spark, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        with encoder(tokenizer_path) as words:
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids, bounds = words.encode(rows.column("text"))
                    ids = np.insert(ids, bounds[1:], end_id)
                    out = out or TokenFileWriter(new_file(f"{folder}/files", "tokens", ".pfor"))
                    out.write(rows.column("doc_id"), ids, bounds[:-1] + np.arange(len(rows)))
        if out:
            out.close()
            number = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([number, pa.array([out.path]), pa.array([out.documents]), pa.array([out.tokens])], ["file_no", "path", "documents", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = stored(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")
    # One row per file, so the running total is a small job however large the corpus.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_digests(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: its place in the corpus, number of ids and their crc32."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, first in zip(frame["path"], frame["first_token"]):
                file = TokenFileReader(path)
                # Documents are read in runs of about READ_TOKENS ids.
                cuts = np.flatnonzero(np.diff(file.firsts[:-1] // READ_TOKENS, prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(file.doc_ids)]):
                    begin = file.firsts[a : b + 1]
                    data = memoryview(file.tokens(begin[0], begin[-1]).tobytes())
                    at = 4 * (begin - begin[0])
                    yield pd.DataFrame({
                        "doc_id": file.doc_ids[a:b],
                        "start": begin[:-1] + first,
                        "n_tokens": np.diff(begin),
                        "ids_crc32": [zlib.crc32(data[i:j]) for i, j in zip(at, at[1:])],
                    })

    files = max(1, manifest.count())
    return manifest.repartition(files, "file_no").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
