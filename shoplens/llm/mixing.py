"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  Whole passes over the source come
first; the rest of the target is filled with documents in the order of
exponential random keys divided by their quality weights (Efraimidis and
Spirakis), so better documents come earlier.  The keys derive from the
documents' ids, so reruns agree.

A document that doesn't fit what is missing is passed over, and the search goes on
among the later ones that are no larger than the gap, until none fits.

A source's documents are never sorted in one task.  Words are first added up in
ranges of the key; only the one range in which a source's target is reached is
looked at document by document.  What remains is one row per source with the
spans of keys taken and the largest size taken in each, and applying it moves no
text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import run_path, stored
from shoplens.llm.words import symbol_count

KEY_RANGES = 4096
_STEPS = 2.0**53
SPANS = "array<struct<above: double, below: double, most: bigint>>"
#: Sources that miss words and have documents left to look at.
OPEN = "gap > 0 AND above < double('infinity')"


def quality_weight(text: Column) -> Column:
    """1 for a text without junk symbols, less the denser they are; 1 for null and empty texts."""
    density = symbol_count(text) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.lit(1.0) / (1 + 10 * density), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential random number with rate ``weight``, fixed by the id and the seed.

    Weights of zero or less, and null ones, count as the smallest weight used, 0.000001.
    """
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(2**53)) + 0.5) / _STEPS
    return -F.log(uniform) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-6))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3.0) -> DataFrame:
    """Each source's target share of all words.

    ``sizes`` has one row per ``source`` with its ``source_size``.  In order of
    their names (null last), sources weigh ``weights`` in turn.  No target
    exceeds ``limit`` times its source's size; what is above goes to the others
    by weight.  These targets are ``least(limit * size, share * weight)`` for the
    one share at which they add up to all words, found here with running sums.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "nth")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("nth", F.lit(len(weights))) + 1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(
        by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        sizes.withColumn("nth", (F.row_number().over(by_name) - 1).cast("int"))
        .withColumns({"weight": weight, "most": limit * F.col("source_size")})
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("share", share)
        .withColumn("target", F.least("most", F.max("share").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixture_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3.0, seed: int = 17) -> DataFrame:
    """How much of each source the mix takes: one row per source.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``weight`` (quality;
    relative, about 1).  It is read several times, so pass a stored table.
    Columns: ``source``, ``source_size``, ``target``, ``passes`` (whole copies of
    every document), ``gap`` (words missing to the target in the end, less than any
    document left has) and ``spans``: documents with a key between ``above`` and
    ``below``, both excluded, and of ``most`` words at most are taken once more.
    """
    folder = run_path(docs.sparkSession, "mixture_plan")
    keyed = docs.select("source", "size", sampling_key(F.col("doc_id"), F.col("weight"), seed).alias("key"))
    # Keys are spread over (0, 1) without changing their order, then cut into equal ranges.
    keyed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (
        source_targets(sizes, weights, limit)
        .withColumnRenamed("source", "name")
        .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("gap", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("above", F.lit(-1.0))
        .withColumn("spans", F.array().cast(SPANS))
    )
    plan, rounds = stored(plan, f"{folder}/0"), 0
    while not plan.where(OPEN).isEmpty():
        rounds += 1
        plan = stored(_next_span(keyed, plan), f"{folder}/{rounds}")
    return plan.select(F.col("name").alias("source"), "source_size", "target", "passes", "gap", "spans")


def _next_span(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more span per source: up to the first document that no longer fits, or to the end."""
    bounds = plan.where(OPEN).select("name", "gap", "above")
    fitting = keyed.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("name")) & (F.col("key") > F.col("above")) & (F.col("size") <= F.col("gap")))
    by_range = Window.partitionBy("name").orderBy("range")
    sums = fitting.groupBy("name", "gap", "range").agg(F.sum("size").alias("range_size"))
    sums = sums.withColumn("after", F.sum("range_size").over(by_range)).withColumn("before", F.col("after") - F.col("range_size"))
    # The range in which the gap is exceeded, if there is one; otherwise all that fit are taken.
    reached = sums.groupBy(F.col("name").alias("reached_name")).agg(
        F.min(F.when(F.col("after") > F.col("gap"), F.struct("range", "before"))).alias("last"), F.max("after").alias("all")
    )
    same = F.col("name").eqNullSafe(F.col("reached_name"))
    by_key = Window.partitionBy("name").orderBy("key")
    ends = (
        fitting.join(F.broadcast(reached), same & (F.col("range") == F.col("last.range")))
        .groupBy("name", "gap", "last.before", "key")
        .agg(F.sum("size").alias("key_size"))
        .withColumn("after", F.col("before") + F.sum("key_size").over(by_key))
        .where(F.col("after") > F.col("gap"))
        .groupBy(F.col("name").alias("end_name"))
        .agg(F.min(F.struct("key", (F.col("after") - F.col("key_size")).alias("taken"))).alias("end"))
    )
    below = F.coalesce("end.key", F.lit(float("inf")))
    span = F.struct("above", below.alias("below"), F.floor("gap").alias("most"))
    found = plan.join(reached, same, "left").join(ends, F.col("name").eqNullSafe(F.col("end_name")), "left")
    taken = F.coalesce("end.taken", "all", F.lit(0))
    return found.select(
        "name", "source_size", "target", "passes",
        (F.col("gap") - taken).alias("gap"),
        F.when(F.expr(OPEN), below).otherwise(F.col("above")).alias("above"),
        F.when(F.expr(OPEN), F.concat("spans", F.array(span)).cast(SPANS)).otherwise(F.col("spans")).alias("spans"),
    )


def mixed(docs: DataFrame, plan: DataFrame, size: Column, weight: Column, seed: int = 17) -> DataFrame:
    """``docs`` with ``copies``, the times the mix takes each document, and its source's plan.

    ``docs`` has ``doc_id`` and ``source``; ``size``, ``weight`` and ``seed`` are those
    of the plan.  The plan's columns come as one struct, ``mixture``, so no column of
    ``docs`` clashes with them.  Repeated rows with one id are taken alike.
    """
    plan = plan.select(F.struct("*").alias("mixture"))
    kept = [c for c in docs.columns if c not in ("mixture", "copies")]
    # Made before the join, key and size are computed once and not for every span.
    docs = docs.select(*kept, F.struct(sampling_key(F.col("doc_id"), weight, seed).alias("key"), size.alias("size")).alias("_place"))
    key, words = F.col("_place.key"), F.col("_place.size")
    once_more = F.exists("mixture.spans", lambda s: (key > s["above"]) & (key < s["below"]) & (words <= s["most"]))
    return docs.join(plan, docs["source"].eqNullSafe(F.col("mixture.source")), "left").select(
        *kept, "mixture", (F.col("mixture.passes") + F.coalesce(once_more, F.lit(False)).cast("long")).alias("copies")
    )
