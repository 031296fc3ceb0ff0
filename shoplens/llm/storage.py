"""Tables and binary files in the session's shared folder.

Executors write binary files through Arrow's file systems, so the shared folder
may be a mounted path, HDFS or an object store.  A file belongs to the result
only once a manifest row names it: Spark commits the rows of successful task
attempts alone, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_run_path


# Spark's unique row numbers hold the task above this many bits.
TASK_BITS = 33
# Files whose names are sent to every executor to number their rows, some 100 bytes each.
MAX_FILES = 500_000
# Bytes of rows that Spark and a Python worker hand each other at once.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run meanwhile pass rows to Python in batches of ``BATCH_BYTES``.

    Spark's own limit is ten thousand rows, which are large where rows hold whole
    texts, and both sides keep more than one batch in memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    if before == str(BATCH_BYTES):  # set by another thread, which sets it back
        yield
        return
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Later steps then start from shared storage, whatever executors are lost.
    """
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored with a unique number per row, ``_row``, which tells even equal rows apart."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), path)


def is_plain_read(df: DataFrame) -> bool:
    """Whether ``df`` is a whole Parquet folder of up to ``MAX_FILES`` files, just as it was read.

    Spark also compares how the folder's path was written: with or without its file
    system.  Of a folder named in another way the answer is no.
    """
    files = df.inputFiles()
    folders = {unquote(f).rpartition("/")[0] for f in files}
    if len(folders) != 1 or len(files) > MAX_FILES:
        return False
    reader, folder = df.sparkSession.read.schema(df.schema), folders.pop()
    ways = [folder, folder.replace("file:///", "file:/"), urlsplit(folder).path]
    return any(df.sameSemantics(reader.parquet(way)) for way in dict.fromkeys(ways))


def numbered_in_place(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique number per row, ``_row``, made of its file's and its place there, so nothing is copied.

    ``rows`` are the columns of a plain read.  The numbers stay the same however a
    later scan deals the files out.
    """
    names = sorted(unquote(f).rpartition("/")[2] for f in rows.inputFiles())
    files = rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "_name string, _file long")
    file = F.coalesce("_file", F.raise_error(F.concat(F.lit("A file was added since the folder was listed: "), "_file_name")).cast("long"))
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file_name"), F.col("_metadata.row_index").alias("_place"))
    joined = placed.join(F.broadcast(files), F.col("_file_name") == F.col("_name"), "left")
    return joined.select(*[placed[f"`{c}`"] for c in rows.columns], (F.shiftleft(file, TASK_BITS) + F.col("_place")).alias("_row"))


def without(rows: DataFrame, dropped: DataFrame, path: str) -> DataFrame:
    """``rows``, numbered by either way above, without those whose ``_row`` is in ``dropped``; only numbers are shuffled.

    The numbers of 256 tasks or files lie together under ``path``, sorted, and each
    reader of rows takes those of its own from there.
    """
    places = dropped.select("_row", F.shiftright("_row", TASK_BITS + 8).alias("tasks"))
    places.repartition("tasks").sortWithinPartitions("tasks", "_row").write.partitionBy("tasks").parquet(path)

    def of_task(task: int) -> np.ndarray:
        fs, folder = file_system(f"{path}/tasks={task >> 8}")
        if fs.get_file_info(folder).type == pafs.FileType.NotFound:
            return np.zeros(0, np.int64)
        own = [("_row", ">=", task << TASK_BITS), ("_row", "<", task + 1 << TASK_BITS)]
        return pq.read_table(folder, filesystem=fs, columns=["_row"], filters=own, partitioning=None)["_row"].to_numpy()

    @F.arrow_udf("boolean")
    def stays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = lru_cache(maxsize=4)(of_task)
        for batch in batches:
            numbers = batch.to_numpy()
            gone = np.zeros(len(numbers), bool)
            for task in np.unique(numbers >> TASK_BITS).tolist():
                gone |= np.isin(numbers, known(task))
            yield pa.array(~gone)

    return rows.where(stays("_row"))


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for one run of ``job``."""
    return new_run_path(spark, f"llm/{job}")


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a Hadoop-style path, and the path within it."""
    scheme, colon, rest = uri.partition(":/")
    if not colon:
        return pafs.LocalFileSystem(), uri
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + colon + rest)


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A path for one task attempt's file; no other attempt shares it."""
    return f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A writable stream; its folder is made when missing."""
    fs, path = file_system(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable file."""
    fs, path = file_system(uri)
    return fs.open_input_file(path)
