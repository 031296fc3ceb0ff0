"""Packing documents into training sequences that keep a mixture's proportions.

Each source is a queue of tokens.  Deficit round-robin serves the queues: per
window every source is granted its share of the window's tokens, and what it
can't spend to the last token stays as its deficit for the next window.  After r
windows a source has therefore sent ``floor(r * grant)`` tokens, so a token's
window and place follow from its position in its queue alone.  Every task works
them out for its own documents, and deficits carry over windows and
partitions without passing anything from task to task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, slices
from shoplens.llm.storage import run_path, stored

QUEUED = "doc_id long, source string, part int, begin long, doc_tokens long, ids binary"
PIECES = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# Grants are kept as whole parts of a token.
PARTS = 10**6


def queued(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> DataFrame:
    """Encode all texts once; each row knows its place among its task's rows of the same source."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ends = TaskContext.get().partitionId(), {}
        with encoder(tokenizer_path) as words:
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids, bounds = words.encode(rows.column("text"))
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(rows) + 1)
                    begins = []
                    for source, n in zip(rows.column("source").to_pylist(), np.diff(bounds).tolist()):
                        begins.append(ends.get(source, 0))
                        ends[source] = begins[-1] + n
                    data = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
                    size = data.itemsize
                    data = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds * size), pa.py_buffer(data)])
                    columns = [rows.column("doc_id"), rows.column("source"), pa.array([part] * len(rows), pa.int32()), pa.array(begins, pa.int64()), pa.array(np.diff(bounds)), data.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "begin", "doc_tokens", "ids"])

    return stored(docs.select(F.col("doc_id").cast("long"), "source", "text").mapInArrow(encode, QUEUED), path)


class Rounds:
    """Where deficit round-robin puts the tokens of each queue."""

    def __init__(self, totals: list[int], grants: list[int], parts: int):
        self.totals, self.grants, self.parts = totals, grants, parts
        self.layout = lru_cache(maxsize=64)(self._layout)

    def sent(self, queue: int, rounds: int) -> int:
        """Tokens that a queue has sent after so many windows."""
        return min(self.totals[queue], rounds * self.grants[queue] // self.parts)

    def of(self, queue: int, token: int) -> int:
        """The window that a queue's token goes to."""
        return -(-(token + 1) * self.parts // self.grants[queue]) - 1

    def _layout(self, window: int) -> list[int]:
        """Where each queue's tokens of this window start among all packed tokens."""
        before = [self.sent(q, window) for q in range(len(self.totals))]
        place, starts = sum(before), []
        for queue, sent in enumerate(before):
            starts.append(place)
            place += self.sent(queue, window + 1) - sent
        return starts

    def pieces(self, queue: int, begin: int, n: int, length: int) -> Iterator[tuple[int, int, int]]:
        """(start in the document, tokens, place among all packed tokens), cut at windows and sequences."""
        at = begin
        while at < begin + n:
            window = self.of(queue, at)
            stop = min(begin + n, self.sent(queue, window + 1))
            place = self.layout(window)[queue] + at - self.sent(queue, window)
            while at < stop:
                size = min(stop - at, length - place % length)
                yield at - begin, size, place
                at, place = at + size, place + size


def packed(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    window: int = 64,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """The pieces of documents that fill sequences of ``length`` tokens, with their ids.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.  Every
    document's ids end with ``end_id``; null and empty texts give that id alone.
    Each run of ``window`` sequences holds the sources in the proportions of
    ``weights``, by default those of their tokens, so all queues end together.
    With other weights, a window holds what queues are left.  Every sequence is
    full but the very last.  A null source is a queue like any other.

    Columns: ``doc_id``, ``source``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and
    ``ids`` (little-endian 32-bit integers).  A mixture's sources are few, so one
    total for each of them is known to every task.
    """
    folder = run_path(docs.sparkSession, "packing")
    queue = queued(docs, tokenizer_path, end_id, f"{folder}/queue")
    parts = queue.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    order = Window.partitionBy("source").orderBy("part")
    # Stored, its size is known: Spark sends a small table to the ids instead of shuffling them.
    parts = stored(parts.withColumn("before", F.sum("tokens").over(order) - F.col("tokens")), f"{folder}/parts")
    before = parts.select(F.struct("source", "part").alias("of"), "before")
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    if weights is None:
        grants, unit = sizes, max(1, -(-sum(sizes) // (window * length)))
    else:
        share = [weights[s] / sum(weights[s] for s in names) for s in names]
        grants, unit = [max(1, round(window * length * x * PARTS)) for x in share], PARTS
    number = {s: i for i, s in enumerate(names)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = Rounds(sizes, grants, unit)
        for batch in batches:
            for rows in slices(batch, "ids"):
                made = []
                for doc_id, source, begin, n, ids in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "source", "begin", "doc_tokens", "ids"))):
                    ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4")
                    for start, size, place in rounds.pieces(number[source], begin, n, length):
                        made.append((doc_id, source, start, size, n, place // length, place % length, ids[start : start + size].tobytes()))
                columns = zip(*made)
                kinds = (pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary())
                names_ = ("doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names_))

    placed = queue.join(before, F.struct("source", "part").eqNullSafe(F.col("of")))
    return placed.select("doc_id", "source", (F.col("begin") + F.col("before")).alias("begin"), "doc_tokens", "ids").mapInArrow(cut, PIECES)
