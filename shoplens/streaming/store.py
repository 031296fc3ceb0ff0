"""A keyed store of absolute totals, written once per micro-batch.

Each micro-batch writes only the keys whose totals changed in it, to a Parquet
folder ``batch_id=N``; the seed rows sit in ``batch_id=-1``.  A key's current value
is the one from its highest batch.  Nothing is ever overwritten or deleted.  A
batch that is run again after a failure (Structured Streaming replays the last
uncommitted batch with the same id and the same state) appends the same
absolute totals to the same batch folder, so a key may appear twice in a
batch but always with one value: replays never double count.

Every ``compact_every`` batches the store also folds everything up to
that batch into one snapshot under ``_compacted/batch_id=N`` and, once
that write has committed, records N in ``_compacted_done``.  Batch folders lie
under the snapshot they follow (``after=N``), so a reader of the newest snapshot
and what follows it never lists older batches, however many there are.  A snapshot
is a pure function of the batches up to it, so writing it again adds the same rows.

One job writes to a store at a time.  A job that starts over with a new
checkpoint counts its batches from 0 again, so each checkpoint gets an epoch,
recorded under ``_epochs`` by the id that Spark keeps in the checkpoint.  Batches
of a later epoch come after all earlier ones: their totals replace the old ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from shoplens.sources.tables import read_if_written

BATCH_ID = "batch_id"
UPDATED_AT = "updated_at"
SEED_BATCH = -1
COMPACTED = "_compacted"
COMPACTED_DONE = "_compacted_done"
EPOCHS = "_epochs"
# Batch numbers that one epoch may use.
EPOCH_BATCHES = 10**9


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream which keeps its progress in ``checkpoint``."""
    lines = spark.read.text(f"{checkpoint}/metadata").collect()
    return json.loads("".join(line.value for line in lines))["id"]


class KeyedStore:
    """Latest value per key, kept as a change log of micro-batch writes."""

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        value_schema: StructType,
        compact_every: int | None = 100,
        files_per_batch: int = 4,
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.files_per_batch = files_per_batch
        self.row_schema = StructType(
            list(value_schema.fields) + [StructField(UPDATED_AT, TimestampNTZType())]
        )
        self._log_schema = StructType(
            list(self.row_schema.fields) + [StructField(BATCH_ID, LongType())]
        )

    def _changes_path(self, snapshot_id: int | None) -> str:
        """The folder of the batches that follow a snapshot."""
        return f"{self.path}/after={'start' if snapshot_id is None else snapshot_id}"

    def _batch_path(self, spark: SparkSession, batch_id: int) -> str:
        # A batch that is run again finds the folder of its first run: its own snapshot doesn't count.
        return f"{self._changes_path(self._newest_snapshot(spark, batch_id - 1))}/{BATCH_ID}={batch_id}"

    def seed(self, rows: DataFrame) -> None:
        """Write the starting rows; ``updated_at`` is kept when present."""
        if UPDATED_AT not in rows.columns:
            rows = rows.withColumn(UPDATED_AT, F.lit(None).cast("timestamp_ntz"))
        rows.select(*self.row_schema.fieldNames()).write.mode("errorifexists").parquet(
            self._batch_path(rows.sparkSession, SEED_BATCH)
        )

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed keys with their absolute values."""
        stamped = changed.withColumn(UPDATED_AT, F.localtimestamp()).repartition(self.files_per_batch)
        stamped.select(*self.row_schema.fieldNames()).write.mode("append").parquet(
            self._batch_path(changed.sparkSession, batch_id)
        )
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(changed.sparkSession, batch_id)

    def _epoch(self, spark: SparkSession, checkpoint: str) -> int:
        """The epoch of a checkpoint; a new one follows all that are recorded."""
        stream = stream_id(spark, checkpoint)
        own, newest = None, None
        known = read_if_written(spark, f"{self.path}/{EPOCHS}", "stream string, epoch long")
        if known is not None:
            own, newest = known.agg(F.min(F.when(F.col("stream") == stream, F.col("epoch"))), F.max("epoch")).first()
        if own is not None:
            return own
        epoch = 0 if newest is None else newest + 1
        spark.createDataFrame([(stream, epoch)], "stream string, epoch long").coalesce(1).write.mode("append").parquet(
            f"{self.path}/{EPOCHS}"
        )
        return epoch

    def writer(self, checkpoint: str) -> Callable[[DataFrame, int], None]:
        """``upsert`` for the stream that keeps its progress in ``checkpoint``."""
        epoch: int | None = None

        def write(changed: DataFrame, batch_id: int) -> None:
            nonlocal epoch
            if epoch is None:
                epoch = self._epoch(changed.sparkSession, checkpoint)
            self.upsert(changed, epoch * EPOCH_BATCHES + batch_id)

        return write

    def _newest_snapshot(self, spark: SparkSession, up_to: int | None) -> int | None:
        """The highest recorded snapshot id up to ``up_to``.

        Only snapshots whose write committed are recorded, so a compaction
        that died half way is never read.
        """
        done = read_if_written(spark, f"{self.path}/{COMPACTED_DONE}", f"{BATCH_ID} long")
        if done is None:
            return None
        if up_to is not None:
            done = done.where(F.col(BATCH_ID) <= up_to)
        return done.agg(F.max(BATCH_ID)).first()[0]

    def _latest(
        self, spark: SparkSession, up_to: int | None, snapshot_up_to: int | None = None
    ) -> DataFrame:
        """Every key's row from its highest batch, counting batches up to ``up_to``.

        Starts from the newest snapshot up to ``snapshot_up_to`` (by default
        ``up_to``) and lists only the batches after it.
        """
        snapshot_id = self._newest_snapshot(spark, up_to if snapshot_up_to is None else snapshot_up_to)
        log = read_if_written(spark, self._changes_path(snapshot_id), self._log_schema)
        if log is None:
            log = spark.createDataFrame([], self._log_schema)
        if up_to is not None:
            log = log.where(F.col(BATCH_ID) <= up_to)
        if snapshot_id is not None:
            snapshot = spark.read.schema(self.row_schema).parquet(f"{self.path}/{COMPACTED}/{BATCH_ID}={snapshot_id}")
            log = log.unionByName(snapshot.withColumn(BATCH_ID, F.lit(snapshot_id).cast("bigint")))
        carried = [c for c in self.row_schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*carried), F.col(BATCH_ID)).alias("_row")
        )
        return latest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in carried])

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the store up to ``batch_id`` into one snapshot folder.

        Builds only on older snapshots, so compacting the same batch again
        never reads the folder it adds to, and adds the same rows.
        """
        snapshot = self._latest(spark, batch_id, snapshot_up_to=batch_id - 1)
        snapshot.write.mode("append").parquet(f"{self.path}/{COMPACTED}/{BATCH_ID}={batch_id}")
        spark.createDataFrame([(batch_id,)], f"{BATCH_ID} long").write.mode("append").parquet(
            f"{self.path}/{COMPACTED_DONE}"
        )

    def read(self, spark: SparkSession, with_updated_at: bool = True) -> DataFrame:
        """The current value of every key: the row of its highest batch."""
        out = self._latest(spark, None)
        return out if with_updated_at else out.drop(UPDATED_AT)
