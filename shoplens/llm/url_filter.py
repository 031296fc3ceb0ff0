"""Allow and block lists of URLs, applied through a blocked Bloom filter and an exact join.

A listed entry is a host and the start of a path.  It fits a URL of that host or
one of its subdomains whose path starts so; of several the longest decides.  A list
may hold many millions of entries, and most URLs are on none of them.  A filter of
bounded size, known to every task, lets through what may be listed.  Only that
is joined to the list, which takes out the filter's few errors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import numbered, run_path, stored

ALLOW, BLOCK = "allow", "block"
# A filter block has 7 words of 64 bits.  A key sets one bit in each word: 42 bits of
# its hash say which, the other 22 choose the block.
WORDS = 7
KEYS_PER_BLOCK = 32
# 15 MB; beyond some 8 million entries more URLs pass wrongly, and the join takes them out.
MAX_BLOCKS = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the one column of 64-bit hashes in ``keys``: a row of words for each block."""
    blocks = min(MAX_BLOCKS, max(1, -(-keys.count() // KEYS_PER_BLOCK)))
    hashed = keys.toDF("hash")
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("hash", 6 * word).bitwiseAND(F.lit(63)).cast("int"))
    block = F.shiftrightunsigned("hash", 42) % blocks
    words = hashed.groupBy(block.alias("block")).agg(*[F.bit_or(bit(word)).alias(f"w{word}") for word in range(WORDS)])
    made, out = words.toPandas().to_numpy(np.int64).reshape(-1, WORDS + 1), np.zeros((blocks, WORDS), np.int64)
    out[made[:, 0]] = made[:, 1:]
    return out


def may_hold(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the filter's keys; never false for a key."""
    bits = hashes[:, None] >> (6 * np.arange(WORDS)) & 63
    block = (hashes.view(np.uint64) >> np.uint64(42)).astype(np.int64) % len(bloom)
    return ((bloom[block] >> bits) & 1).all(1)


def judged(pages: DataFrame, listed: DataFrame, default: str = ALLOW, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the entry that decides, or null) and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``.  An entry listed with both verdicts
    blocks.  URLs on no list get ``default``.  A missing URL, or one without ``://``,
    has an empty host and path and is on no list.  Columns of ``pages`` with the
    names of new ones are replaced; repeated rows are judged each.
    """
    folder = run_path(pages.sparkSession, "url_filter")
    key = F.concat(F.translate("host", UPPER, LOWER), F.col("path"))
    rules = listed.select(key.alias("key"), _labels(F.col("host")).alias("labels"), F.length("path").alias("chars"), "verdict")
    rules = stored(rules.groupBy("key", "labels", "chars").agg(F.max("verdict").alias("verdict")), f"{folder}/rules")
    bloom = bloom_filter(rules.select(F.xxhash64("key")))
    # A URL is looked up once for each number of host labels and length of path in the list.
    shapes = sorted(tuple(r) for r in rules.select("labels", "chars").distinct().collect())

    @F.arrow_udf("array<boolean>")
    def passes(hashes: pa.Array) -> pa.Array:
        offsets = hashes.offsets.to_numpy()
        held = may_hold(bloom, hashes.flatten().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(held))

    made = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in made]
    rows = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    lookup = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes])
    if shapes:
        fitting = F.filter(lookup, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path")))
        end = lambda s: F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
        keys = F.transform(fitting, lambda s: F.concat(end(s), F.substring(F.col("path"), F.lit(1), s["chars"])))
    else:
        keys = F.array().cast("array<string>")
    rows = rows.withColumn("_keys", keys).withColumn("_held", passes(F.transform("_keys", lambda k: F.xxhash64(k))))
    rows = numbered(rows.withColumn("_keys", F.filter("_keys", lambda k, i: F.get("_held", i))).drop("_held"), f"{folder}/rows")
    hits = rows.select("_row", F.explode("_keys").alias("key")).join(rules, "key")
    # Of keys of the same length, the one with the longer host decides.
    longest = F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), -F.col("chars"))).alias("_found")
    found = hits.groupBy("_row").agg(longest)
    return rows.join(found, "_row", "left").select(
        *kept, "host", "path", F.col("_found.key").alias("rule"), F.coalesce("_found.verdict", F.lit(default)).alias("verdict")
    )
