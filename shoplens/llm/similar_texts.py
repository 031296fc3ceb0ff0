"""Similar texts: groups linked by the Jaccard similarity of their word shingles.

The join is exact.  Put all shingles in one order, the most frequent last.  Two
sets that share 80% of all their members also share one within the first fifth of
each (and one more member), so only texts that share such a shingle
meet.  Texts with equal sets are one from here on.  All sets that share a leading
shingle go to the group of the smallest of them, where a signature tree finds
the links.  The links' connected components are the groups of similar texts.

A group above a fixed size is dealt into parts that all hold its first set.
Members that this set is connected with are done; only the others are compared
with the rest of their group, part by part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import release_memory, slices
from shoplens.llm.shingles import set_key, shingle_sets
from shoplens.llm.signature_tree import SignatureTree, possible_groups, signature
from shoplens.llm.storage import run_path, small_batches, stored

PERCENT = 80
SLICE_BYTES = 1 << 20
# A shingle is frequent in a task from this share of its texts, four at least.
FREQUENT = 1 / 500
# Frequent shingles known to all tasks; others keep their place in the order.
KNOWN_FREQUENT = 500_000
# Members of sets that one task compares at once.
PART_MEMBERS = 2_000_000
# Groups of more members are compared by their full sets at once.
SIGNED_MEMBERS = 100_000
# Rows up to which a list of wanted sets is sent to every executor, 16 bytes each.
SENT_SETS = 2_000_000
TEXTS = "doc_id long, n_shingles long, set long, leading array<long>, bitmap binary"


def _frequent(docs: DataFrame) -> np.ndarray:
    """The shingles in most texts, ascending; at most ``KNOWN_FREQUENT``, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, texts = [], 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(rows.column("text"))
                texts += len(sets)
                met.append(np.concatenate(sets))
        if not met:
            return
        every = np.concatenate(met)
        met.clear()
        every.sort()
        # A shingle in ``least`` texts or more equals the one ``least - 1`` places on.
        least = max(4, math.ceil(texts * FREQUENT))
        later = every[least - 1 :]
        often, more = np.unique(later[later == every[: len(later)]], return_counts=True)
        del every, later
        yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(more + least - 1)], ["shingle", "texts"])
        release_memory()

    found = docs.select("text").mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    with small_batches(docs.sparkSession):
        top = found.orderBy(F.desc("texts"), "shingle").limit(KNOWN_FREQUENT).select("shingle").toArrow()
    return np.sort(top.column("shingle").to_numpy().view(np.uint64))


def _leading(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The first members of a set in the common order, one of which any similar set shares."""
    n = len(shingles)
    count = n - -(-PERCENT * n // 100) + 1
    place = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    late = frequent[place] == shingles if len(frequent) else np.zeros(n, bool)
    return np.concatenate([shingles[~late], shingles[late]])[:count]


def _text_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per text its number of shingles and the key of its set; once a task each set's leading shingles and bitmap."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                sizes, keys, leading, bitmaps = [], [], [], []
                for shingles in shingle_sets(rows.column("text")):
                    key = set_key(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    keys.append(key)
                    new = key is not None and key not in seen
                    leading.append(_leading(shingles, known.value).view(np.int64) if new else None)
                    bitmaps.append(signature(shingles).tobytes() if new else None)
                    seen.add(key)
                columns = [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(leading, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "leading", "bitmap"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, TEXTS)


def _meetings(postings: DataFrame) -> DataFrame:
    """Which sets meet: the members of each run of one shingle and like sizes, with the run's first set."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # shingle, size and set of the last row, and the first set of its run
        for batch in batches:
            shingle, size, sets = (batch.column(i).to_numpy() for i in range(3))
            if not len(sets):
                continue
            if last is not None:
                shingle, size, sets = (np.concatenate([[x], column]) for x, column in zip(last, (shingle, size, sets)))
            new = np.ones(len(sets), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (PERCENT * size[1:] > 100 * size[:-1])
            first = sets[np.maximum.accumulate(np.where(new, np.arange(len(sets)), 0))]
            if last is not None:
                first[: np.flatnonzero(np.append(new[1:], True))[0] + 1] = last[3]
            last = shingle[-1], size[-1], sets[-1], first[-1]
            pairs = np.unique(np.stack([first, sets])[:, first != sets], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["group", "set"])

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "n_shingles", "set")
    return ordered.mapInArrow(runs, "group long, set long").distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The members of the wanted sets, from a scan of the texts."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                made = {set_key(s): s.tobytes() for s in shingle_sets(rows.column("text")) if len(s)}
                made = {k: v for k, v in made.items() if k not in seen}
                seen.update(made)
                yield pa.RecordBatch.from_arrays([pa.array(made.keys(), pa.int64()), pa.array(made.values(), pa.binary())], ["set", "members"])

    sets = docs.select("text").mapInArrow(members, "set long, members binary")
    return sets.join(F.broadcast(wanted) if wanted.count() <= SENT_SETS else wanted, "set", "left_semi")


def _promising(met: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The sets that may be linked by their bitmaps, in groups named for their smallest set.

    Sets that meet in several groups, with others that only share a phrase,
    thereby come together once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, groups, sets = None, [], [], []

        def settle() -> None:
            names = [s for s, _, _ in held]
            places = possible_groups([b for _, _, b in held], [n for _, n, _ in held], PERCENT) if len(held) < SIGNED_MEMBERS else [0] * len(held)
            least: dict[int, int] = {}
            count: dict[int, int] = {}
            for name, place in zip(names, places):
                least[place] = min(name, least.get(place, name))
                count[place] = count.get(place, 0) + 1
            for name, place in zip(names, places):
                if count[place] > 1:
                    groups.append(least[place])
                    sets.append(name)

        def settled() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(sets, pa.int64())], ["group", "set"])
            groups.clear()
            sets.clear()
            return made

        for batch in batches:
            for key, *member in zip(*(batch.column(c).to_pylist() for c in ("group", "set", "n_shingles", "bitmap"))):
                if key != group:
                    settle()
                    group, held = key, []
                # A group that is too large stays whole, so its other bitmaps are not needed.
                held.append(member if len(held) < SIGNED_MEMBERS else (member[0], 0, b""))
            yield settled()
        settle()
        yield settled()

    signed = met.join(bitmaps, "set").select("group", "set", "n_shingles", "bitmap")
    return signed.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "group long, set long").distinct()


def _links(parts: DataFrame) -> DataFrame:
    """Within each part of a group, every set with one that stands for all it is connected with."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, {}

        def linked() -> pa.RecordBatch:
            keys = np.array(list(held), np.int64)
            found = SignatureTree([np.frombuffer(m, np.uint64) for m in held.values()], PERCENT).connected() if held else keys
            other = keys[found] != keys if held else []
            return pa.RecordBatch.from_arrays([pa.array(keys[other]), pa.array(keys[found][other])], ["a", "b"])

        made = []
        for batch in batches:
            for key, name, members in zip(*(batch.column(c).to_pylist() for c in ("part", "set", "members"))):
                if key != part:
                    made.append(linked())
                    part, held = key, {}
                held[name] = members
            if made:
                yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                made = []
        yield linked()

    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(join, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components: each node but the smallest of its component (``a``) with that one (``b``).

    Every round hangs all neighbours of a node on the smallest one, first those
    above it, then those below (large and small stars), until nothing moves.
    """
    spark = links.sparkSession
    folder = run_path(spark, "components")
    ends = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, rounds = stored(ends(links), f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, rounds = state, rounds + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ends(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(ends(small), f"{folder}/{rounds}")


def _spread(name: str, count: str) -> Column:
    """A number below ``count`` for each set."""
    return F.pmod(F.xxhash64(name), F.col(count))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among all it is linked with.

    ``docs`` has ``doc_id`` and ``text`` and is scanned three times; other columns
    are ignored.  Two texts link when they share at least 80% of all their
    distinct shingles of five words.  A shorter text is one shingle.  Null and
    blank texts have none and link with nothing.  Documents without an id can
    connect others; a component of such documents alone has no id.
    """
    folder = run_path(docs.sparkSession, "similar_texts")
    texts = stored(_text_sets(docs, _frequent(docs)), f"{folder}/texts")
    postings = texts.where("leading IS NOT NULL").select(F.explode("leading").alias("shingle"), "n_shingles", "set")
    met = stored(_meetings(postings), f"{folder}/met")
    everyone = met.unionByName(met.select("group", F.col("group").alias("set"))).distinct()
    bitmaps = texts.where("bitmap IS NOT NULL").select("set", "n_shingles", "bitmap").dropDuplicates(["set"])
    everyone = stored(_promising(everyone, bitmaps), f"{folder}/promising")
    sets = stored(_full_sets(docs, everyone.select("set").distinct()).dropDuplicates(["set"]), f"{folder}/sets")
    members = everyone.join(sets, "set").withColumn("size", F.octet_length("members") / 8)
    sizes = everyone.join(sets.select("set", (F.octet_length("members") / 8).alias("size")), "set").groupBy("group").agg(
        F.ceil(F.sum("size") / PART_MEMBERS).alias("parts")
    )
    sizes = stored(sizes, f"{folder}/sizes")
    members = members.join(sizes, "group")
    # The group's first set is in every part.
    own = F.array(_spread("set", "parts"))
    places = F.when(F.col("set") == F.col("group"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own)
    parts = members.select("group", F.explode(places).alias("nth"), "set", "members")
    links = stored(_links(parts.select(F.xxhash64("group", "nth").alias("part"), "set", "members")), f"{folder}/links")
    divided = sizes.where("parts > 1")
    if not divided.isEmpty():
        links = links.unionByName(_links_between_parts(everyone.join(divided, "group"), sets, components(links), folder))
    roots = components(links).select(F.col("a").alias("set"), F.col("b").alias("root"))
    rooted = texts.drop("leading", "bitmap").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links_between_parts(everyone: DataFrame, sets: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """Links between different parts of divided groups.

    Members connected with their group's first set are connected with each other;
    what is left to compare are the others with all members of their group.
    """
    root = found.select(F.col("a").alias("set"), F.col("b").alias("root"))
    first = root.select(F.col("set").alias("group"), F.col("root").alias("first_root"))
    labelled = everyone.join(root, "set", "left").join(first, "group", "left")
    apart = F.coalesce("root", "set") != F.coalesce("first_root", "group")
    labelled = stored(labelled.select("group", "set", "parts", apart.alias("apart")), f"{folder}/labelled")
    sized = labelled.where("apart").join(sets.select("set", (F.octet_length("members") / 8).alias("size")), "set")
    rest = sized.groupBy("group").agg(F.ceil(F.sum("size") / PART_MEMBERS).alias("rest_parts"))
    both = labelled.join(rest, "group")
    count = lambda name: F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
    # Every part of the others meets every part of the group.
    to_rest = both.select("group", "set", F.explode(count("rest_parts")).alias("i"), _spread("set", "parts").alias("j"))
    to_all = both.where("apart").select("group", "set", _spread("set", "rest_parts").alias("i"), F.explode(count("parts")).alias("j"))
    pairs = to_rest.unionByName(to_all).distinct().select(F.xxhash64("group", "i", "j", F.lit(2)).alias("part"), "set")
    return _links(pairs.join(sets, "set").select("part", "set", "members"))
