"""Quality rules judged per document, stricter where the host's record is bad.

A document fails when it is too short or repeats itself, and when it breaks a
rule on junk symbols or repeated lines.  How strictly these two are applied
depends on how many documents of the host break them: their limits fall from the
full value at a host without any such document to half of it at one with nothing
else.  So junk goes wherever it is, and clean documents of a bad host stay.

Small hosts say little, so their rates are drawn towards the mean of all hosts by
a beta prior whose strength is fitted to how much the hosts' rates differ.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import run_path, stored
from shoplens.llm.words import symbol_count, word_list

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_windows(n: Column, hashes: Column) -> Column:
    """Words inside windows that occur more than once, from the hashes of all windows in order."""
    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ranked: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ranked, a)["h"] == F.get(ranked, b)["h"], F.lit(False))
        repeated = F.filter(ranked, lambda x, k: same(k, k - 1) | same(k, k + 1))
        return F.array_sort(F.transform(repeated, lambda x: x["i"]))

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    # A transform over a one-element array computes its argument once for all uses.
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(once(once(ranked, covered), total))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures the rules use; existing columns of these names are replaced.

    n_words; word_chars, characters in words; n_symbols, characters of junk text;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words,
    words within runs of five words that occur twice or more.  All are 0 for null.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c not in MEASURES]
    step = docs.select(*kept, word_list(t).alias("_words"), lines.alias("_lines"))
    step = step.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbol_count(F.col(text)).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    step = step.select(*kept, *MEASURES[:4], windows.alias("_windows"))
    return step.select(*kept, *MEASURES[:4], _repeated_windows(F.col("n_words"), F.col("_windows")).alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than 10 words, or more than 20% of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules(strictness: Column | None = None) -> dict[str, Column]:
    """The rules a host has a record of; true where a document breaks one.

    ``strictness`` is a struct with a number from 0 to 1 for each rule, by which
    its limit falls, to half at 1.  Without it the full limits hold.
    """
    share = lambda rule: F.lit(1.0) if strictness is None else 1 - strictness[rule] / 2
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars") * share("symbols"),
        "lines": F.col("n_dup_lines") * 3 > F.col("n_words") * share("lines"),
    }


def host_rates(docs: DataFrame, host: str) -> DataFrame:
    """One row per host: its documents, and for each rule the shrunk rate of those that break it.

    The prior's mean and strength come from all hosts by the method of moments,
    each host weighing as many documents as it has.  Documents without a host
    form one host, null.
    """
    names = list(rules())
    hosts = docs.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), *[F.count_if(rule).alias(name) for name, rule in rules().items()]
    )
    n = F.col("n_docs")
    mean = {r: F.sum(r) / F.sum(n) for r in names}
    # Spread of the rates: the sum of n * rate^2, less what the mean explains.
    prior = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(n).alias("all"),
        *[m.alias(f"{r}_mean") for r, m in mean.items()],
        *[F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_square") for r in names],
    )
    with_prior = hosts.withColumn("prior", prior.select(F.struct("*")).scalar())

    def shrunk(rule: str) -> Column:
        m = F.col(f"prior.{rule}_mean")
        variance = F.col(f"prior.{rule}_square") / F.col("prior.all") - m * m
        # With no strength but noise, variance is about m(1-m) * hosts / all.
        extra = F.greatest(variance - m * (1 - m) * F.col("prior.hosts") / F.col("prior.all"), F.lit(1e-9))
        strength = F.greatest(m * (1 - m) / extra - 1, F.lit(1.0))
        return (F.col(rule) + m * strength) / (n + strength)

    return with_prior.select("host", "n_docs", *[shrunk(r).alias(r) for r in names])


def judged(docs: DataFrame, host: str) -> DataFrame:
    """Measured ``docs`` with ``base_failed`` and ``kept``: the document passes the base rule and its host's limits.

    ``docs`` comes from ``measured`` and is read twice, so pass a stored table.
    """
    # Stored, their size is known: Spark sends few rates to the documents instead of shuffling these.
    rates = stored(host_rates(docs, host), run_path(docs.sparkSession, "host_rates")).select(F.struct("*").alias("_rates"))
    kept = [c for c in docs.columns if c not in ("base_failed", "kept")]
    broken = reduce(or_, rules(F.col("_rates")).values())
    return docs.join(rates, docs[host].eqNullSafe(F.col("_rates.host")), "left").select(
        *kept, base_failed().alias("base_failed"), (~base_failed() & ~broken).alias("kept")
    )
