"""Shards along a Hilbert curve, for files that prune on several columns at once.

Each dimension is cut into steps that hold about equally many rows, in the order
of its values.  The Hilbert curve visits neighbouring cells of this grid one
after another, so a run of the curve spans a narrow range of every dimension,
and so do the minimum and maximum that a file of the run keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import run_path, stored

BITS = 6
# A group counts as large from this part of a shard on, so large groups are few.
LARGE = 1 / 256


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the curve of cells, one row each, with coordinates below ``2 ** bits``.

    From the highest bit down, the parts of the grid are turned so that each
    begins where the last one ended (Skilling, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(axis & q, q - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


def running_total(df: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before, in the order of some columns.

    The rows are dealt into ranges and stored; ranges are then summed by
    themselves, and the few range totals are added up.
    """
    ranged = df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, run_path(df.sparkSession, "running_total"))
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum("_value").alias("_total"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_total").over(whole), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_earlier") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return ranged.join(ranges, "_range").withColumn(name, total).drop("_range", "_value", "_earlier")


def _steps(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Each value of a column with its step, so that steps hold about equally many rows; null comes first."""
    counts = df.groupBy(F.col(column).alias("value")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = before / F.sum("count").over(Window.partitionBy())
    return counts.select(F.struct("value", F.floor(share * (1 << bits)).alias("step")).alias(f"_{column}"))


def sharded(docs: DataFrame, dimensions: Sequence[str], shards: int, together: str) -> DataFrame:
    """``docs`` with ``shard``, near-equal in the sum of ``size``, and ``slot``, the place in the shard.

    ``docs`` has ``doc_id``, ``size``, the dimensions and ``together``, whose equal
    values stay in one shard.  Dimensions have few values: cut continuous ones
    into steps first.  A group lies where its smallest values lie.  Large groups go to the shard
    around their place on the curve; the others fill all shards up to the same
    size.  Only a group above the size of a shard makes that shard larger.
    """
    grouped = docs.groupBy(F.col(together).alias("_group")).agg(F.sum("size").alias("_size"), *[F.min(d).alias(d) for d in dimensions])
    for d in dimensions:
        grouped = grouped.join(_steps(docs, d, BITS), F.col(d).eqNullSafe(F.col(f"_{d}.value")))

    @F.pandas_udf("long")
    def curve(*steps: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(steps, 1), BITS))

    placed = grouped.select("_group", "_size", curve(*[F.col(f"_{d}.step") for d in dimensions]).alias("_curve"))
    placed = running_total(placed, ["_curve", "_group"], F.col("_size"), "_before")
    placed = stored(placed, run_path(docs.sparkSession, "groups"))
    total = placed.agg(F.sum("_size")).first()[0] or 0
    large = F.col("_size") > total / shards * LARGE
    middle = F.least(F.floor((F.col("_before") + F.col("_size") / 2) * shards / max(total, 1)), F.lit(shards - 1)).cast("int")
    big = placed.where(large).select("_group", "_curve", middle.alias("shard"), "_size")
    taken = dict(big.groupBy("shard").agg(F.sum("_size")).collect())  # one row per shard
    room = np.maximum(total / shards - np.array([float(taken.get(s, 0)) for s in range(shards)]), 0)
    ends = np.cumsum(room) / max(room.sum(), 1) * (total - sum(taken.values()))
    small = running_total(placed.where(~large).drop("_before"), ["_curve", "_group"], F.col("_size"), "_before")
    center = F.col("_before") + F.col("_size") / 2
    passed = sum(((center >= float(e)).cast("int") for e in ends[:-1]), F.lit(0))
    groups = small.select("_group", "_curve", passed.alias("shard")).unionByName(big.drop("_size"))
    dealt = docs.join(groups, F.col(together).eqNullSafe(F.col("_group"))).drop("_group")
    ranked = running_total(dealt, ["shard", "_curve", together, "doc_id"], F.lit(1), "_rank")
    firsts = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(firsts), F.lit(0)).alias("_first"))
    return ranked.join(counts, "shard").withColumn("slot", (F.col("_rank") - F.col("_first")).cast("long")).drop("_rank", "_first", "_curve")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write sharded documents as one folder per shard, in the order of their slots."""
    docs.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
