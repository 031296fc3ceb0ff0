"""Hard negatives for training an embedding model, found with bounds along a tree of anchors.

A positive is one of the closest vectors with the anchor's label; its hard
negatives are the closest ones of other labels whose score lies in a window below
the positive's.  The score is the inner product.

Anchors are searched in blocks.  A block's anchors are joined by a minimum
spanning tree.  A candidate's score at two anchors differs by their distance times
the candidate's length at most, so its score at the parent bounds that at the
child, and only candidates whose bounds reach into a window still sought are scored
anew.  The windows narrow as better negatives are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import file_system, numbered, run_path

BLOCK = 128
CHUNK = 8192
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
# Above this, sums of whole numbers aren't exact in floating point.
EXACT = float(1 << 53)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) from the first point on, each after its parent; the first has parent -1."""
    reach, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    reach[0], left, tree = 0.0, np.ones(len(points), bool), []
    for _ in range(len(points)):
        new = int(np.argmin(np.where(left, reach, np.inf)))
        tree.append((new, int(parent[new]), float(reach[new])))
        left[new] = False
        distance = np.linalg.norm(points - points[new], axis=1)
        closer = left & (distance < reach)
        reach[closer], parent[closer] = distance[closer], new
    return tree


class Best:
    """The first ``k`` rows found so far: by score from high to low, then by id and row."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids, self.rows = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """A row with a lower score can't be among them."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        kept = scores >= self.least()
        if np.count_nonzero(kept) > self.k:
            kept &= scores >= np.partition(scores[kept], -self.k)[-self.k]
        if kept.any():
            scores, ids, rows = (np.concatenate(x) for x in ((self.scores, scores[kept]), (self.ids, ids[kept]), (self.rows, rows[kept])))
            order = np.lexsort((rows, ids, -scores))[: self.k]
            self.scores, self.ids, self.rows = scores[order], ids[order], rows[order]


class Chunk:
    """Candidates, and bounds of their scores at the anchors visited so far."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids, self.rows, self.labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "_row", "label"))
        self.vectors = vectors_of(batch.column("embedding"), width)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.low: dict[int, np.ndarray] = {}
        self.high: dict[int, np.ndarray] = {}

    def score(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        if self.lengths.max(initial=0) * np.linalg.norm(anchor) < EXACT:
            return self.vectors[rows] @ anchor
        return (self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)).astype(float)

    def within(self, at: tuple[int, int, float], anchor: np.ndarray, windows: list[tuple[float, float]], allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The allowed candidates whose score at this anchor may lie in a window, and these scores."""
        point, parent, distance = at
        if parent < 0:
            low = high = self.score(anchor, slice(None))
        else:
            reach = self.lengths * (distance * (1 + 1e-9)) + 1e-6
            low, high = self.low[parent] - reach, self.high[parent] + reach
        wanted = np.zeros(len(allowed), bool)
        for least, most in windows:
            wanted |= (high >= least) & (low <= most)
        rows = np.flatnonzero(wanted & allowed)
        if parent >= 0 and 2 * len(rows) > len(allowed):
            low = high = self.score(anchor, slice(None))
        elif parent >= 0 and len(rows):
            low[rows] = high[rows] = self.score(anchor, rows)
        self.low[point], self.high[point] = low, high
        return rows, low[rows]


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; missing components at the end count as 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _chunks(path: str, width: int) -> Iterator[Chunk]:
    fs, folder = file_system(path)
    for info in fs.get_file_info(FileSelector(folder)):
        if info.path.endswith(".parquet"):
            for batch in pq.ParquetFile(info.path, filesystem=fs).iter_batches(CHUNK, columns=["vec_id", "_row", "label", "embedding"]):
                yield Chunk(batch, width)


def _mined(anchors: pd.DataFrame, path: str, width: int, positives: int, negatives: int, window: tuple[int, int]) -> pd.DataFrame:
    """All hard negatives of one block of anchors."""
    points = vectors_of(pa.array(anchors["embedding"], pa.list_(pa.float64())), width)
    labels, own = anchors["label"].to_numpy(), anchors["_row"].to_numpy()
    tree = spanning_tree(points)
    alike = [Best(positives) for _ in tree]
    for chunk in _chunks(path, width):
        for at in tree:
            p = at[0]
            rows, scores = chunk.within(at, points[p], [(alike[p].least(), np.inf)], (chunk.labels == labels[p]) & (chunk.rows != own[p]))
            alike[p].add(scores, chunk.ids[rows], chunk.rows[rows])
    least, most = window
    other = [[Best(negatives) for _ in best.scores] for best in alike]
    for chunk in _chunks(path, width):
        for at in tree:
            p = at[0]
            # A little wider than the window, which is then applied in whole numbers.
            windows = [(max(best.least(), least * s / 100 - 1), most * s / 100 + 1) for best, s in zip(other[p], alike[p].scores)]
            rows, scores = chunk.within(at, points[p], windows, chunk.labels != labels[p])
            for best, s in zip(other[p], alike[p].scores):
                fits = (100 * scores >= least * s) & (100 * scores <= most * s)
                best.add(scores[fits], chunk.ids[rows[fits]], chunk.rows[rows[fits]])
    found = [
        (anchor, positive, rank, negative, score, below)
        for anchor, best, rest in zip(anchors["vec_id"], alike, other)
        for positive, score, found in zip(best.ids, best.scores, rest)
        for rank, (negative, below) in enumerate(zip(found.ids, found.scores), 1)
    ]
    return pd.DataFrame(found, columns=[c.split()[0] for c in FOUND.split(", ")])


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its first ``positives``, the first ``negatives`` within the window.

    ``vectors`` has ``vec_id``, ``label``, ``embedding`` and ``anchor``, true for those to
    search for; other columns are ignored.  ``window`` is in percent of the positive's
    score.  Ties go to the smaller id.  Rows without an id, label or vector, or
    with a component that is null or not finite, take no part.  Rows that repeat an id
    are rows of their own.  Of vectors of different sizes, the shorter ones end in zeros.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    Scores of whole numbers are exact up to 2^53, and up to 2^63 if no rounding hides in them.
    """
    path = run_path(vectors.sparkSession, "hard_negatives")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), "anchor")
    rows = numbered(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole), path)
    anchors = rows.where("anchor")
    count, width = anchors.count(), rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    def mine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for frame in frames:
            waiting = pd.concat([waiting, frame])
            while len(waiting) > 2 * BLOCK:
                yield _mined(waiting[:BLOCK], path, width, positives, negatives, window)
                waiting = waiting[BLOCK:]
        if len(waiting):
            yield _mined(waiting, path, width, positives, negatives, window)

    # Anchors of one label lie closer together, which makes their trees shorter.
    blocks = anchors.repartitionByRange(max(1, -(-count // BLOCK)), "label", "vec_id", "_row").sortWithinPartitions("label", "vec_id", "_row")
    return blocks.select("vec_id", "label", "embedding", "_row").mapInPandas(mine, FOUND)
