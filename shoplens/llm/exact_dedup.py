"""Exact duplicates by an exchange of compressed fingerprints.

Only texts that may be copies are ever shuffled.  Every task of the scan sends
the sorted 64-bit fingerprints of its texts to their owners, as Golomb-coded
gaps; each owner holds one range of all fingerprints and answers with a bitmap
of those that occur more than once.  A second scan passes on the texts marked in
its task's bitmaps, and these are grouped by their very bytes.

A task sends each fingerprint once, however many copies it holds, so a text
with very many copies burdens no owner.  A row that its task did not announce,
because an input was dealt out differently the second time, counts as marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import file_system, run_path, stored

MESSAGE = "sender int, owner int, count int, low_bits int, quotients binary, remainders binary, repeated binary"
ANSWER = "sender int, owner int, duplicate binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending unsigned 64-bit values as gaps: the number of low bits, the quotients in unary, the low bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    low = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values) * 0.69))))
    ones = np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1) - 1
    unary = np.zeros(ones[-1] + 1, np.uint8)
    unary[ones] = 1
    bits = np.unpackbits(gaps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
    return low, np.packbits(unary).tobytes(), np.packbits(bits).tobytes()


def golomb_decode(count: int, low: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :low] = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * low).reshape(count, low)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return np.cumsum((np.diff(ones, prepend=-1) - 1).astype(np.uint64) * np.uint64(1 << low) + rest)


def _bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).astype(bool)


def _announce(owners: int):
    span = (1 << 64) // owners + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not prints:
            return
        values, counts = np.unique(np.concatenate(prints), return_counts=True)
        owner = (values // np.uint64(span)).astype(np.int64)
        rows, sender = [], TaskContext.get().partitionId()
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(values)]):
            base = np.uint64(int(owner[a]) * span)
            rows.append((sender, owner[a], b - a, *golomb_encode(values[a:b] - base), np.packbits(counts[a:b] > 1).tobytes()))
        frame = pd.DataFrame(rows, columns=["sender", "owner", "count", "low_bits", "quotients", "remainders", "repeated"])
        yield pa.RecordBatch.from_pandas(frame.astype(dict.fromkeys(["sender", "owner", "count", "low_bits"], "int32")), preserve_index=False)

    return send, span


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: which of the fingerprints in each message occur more than once."""
    columns = [messages[c] for c in ("count", "low_bits", "quotients", "remainders")]
    values = np.concatenate([golomb_decode(*m) for m in zip(*columns)])
    marked = np.concatenate([_bits(r, n) for r, n in zip(messages["repeated"], messages["count"])])
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    marked[order[1:][same]] = marked[order[:-1][same]] = True
    # A value that one sender repeats is marked for all who sent it, as they are neighbours too.
    ends = np.cumsum(messages["count"].to_numpy())
    bitmaps = [np.packbits(x).tobytes() for x in np.split(marked, ends[:-1])]
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "duplicate": bitmaps})


def possible_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text may occur more than once; few others are among them.

    ``docs`` is scanned twice.  A null text counts as empty.
    """
    spark = docs.sparkSession
    folder = run_path(spark, "fingerprints")
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    send, span = _announce(owners)
    fingerprint = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    messages = stored(docs.select(fingerprint.alias("fingerprint")).mapInArrow(send, MESSAGE), f"{folder}/sent")
    answers = messages.groupBy("owner").applyInPandas(_answer, ANSWER)
    # Each sender finds its own fingerprints and their bitmaps in one folder.
    messages.join(answers, ["sender", "owner"]).repartition("sender").write.partitionBy("sender").parquet(f"{folder}/returned")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unique = None
        for batch in batches:
            if unique is None:
                unique = np.zeros(0, np.uint64)
                fs, path = file_system(f"{folder}/returned/sender={TaskContext.get().partitionId()}")
                files = [f.path for f in fs.get_file_info(FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
                for file in files:
                    for m in pq.read_table(file, filesystem=fs, partitioning=None).to_pylist():
                        values = golomb_decode(m["count"], m["low_bits"], m["quotients"], m["remainders"]) + np.uint64(m["owner"] * span)
                        unique = np.concatenate([unique, values[~_bits(m["duplicate"], m["count"])]])
            prints = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            kept = batch.filter(pa.array(~np.isin(prints, unique)))
            yield kept.select(range(batch.num_columns - 1))

    return docs.select("*", fingerprint.alias("_fingerprint")).mapInArrow(marked, docs.schema)


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per text that occurs more than once: ``text_sha256``, ``keep_id``, ``keep_row``, ``group_size``.

    ``docs`` has ``doc_id``, ``text`` and the row number ``_row``.  Texts are
    compared byte by byte as grouping keys; the digest only names them.  The
    largest id stays, and one row of those that share it or all lack one.
    """
    texts = possible_copies(docs.select("doc_id", "_row", F.coalesce("text", F.lit("")).alias("text")))
    groups = texts.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("_row", "doc_id"), F.max("_row")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    groups = groups.where("group_size > 1").select(text_digest(F.col("text")).alias("text_sha256"), "keep_id", "keep_row", "group_size")
    return stored(groups, run_path(docs.sparkSession, "copy_groups"))


def with_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with a struct ``copies``: ``text_sha256``, ``keep_id``, ``group_size``, ``kept``.

    ``docs`` has the row numbers that ``groups`` was made with.  A null text counts
    as empty.  One row of each group is marked as kept, also where rows repeat both
    id and text.  A row without an id stays only if no copy has one.
    """
    kept = [c for c in docs.columns if c != "copies"]
    # Made before the join, the digest takes the text's place there when the text isn't asked for.
    docs = docs.select(*kept, text_digest(docs["text"]).alias("_digest"))
    digest = docs["_digest"]
    keep = F.when(F.col("_group").isNull(), docs["doc_id"]).otherwise(F.col("_group.keep_id"))
    found = groups.select(F.struct("*").alias("_group"))
    return docs.join(found, digest == F.col("_group.text_sha256"), "left").select(
        *kept,
        F.struct(
            digest.alias("text_sha256"),
            keep.alias("keep_id"),
            F.coalesce("_group.group_size", F.lit(1)).alias("group_size"),
            (docs["_row"] == F.coalesce("_group.keep_row", docs["_row"])).alias("kept"),
        ).alias("copies"),
    )
