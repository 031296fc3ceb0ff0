"""Manifests, URL lists and hard negatives against plain computations, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import url_filter
from shoplens.llm.hard_negatives import Chunk, hard_negatives, spanning_tree
from shoplens.llm.merkle_manifest import audited, row_digest


def hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of a tree of runs of three, and each leaf's (left, right) neighbours on its way up."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, at in zip(paths, where):
            path.append(("".join(runs[at // 3][: at % 3]), "".join(runs[at // 3][at % 3 + 1 :])))
        nodes, where = [hashed("".join(run)) for run in runs], [at // 3 for at in where]
    return nodes[0], paths


def test_rows_lead_to_the_root_unless_they_were_changed(spark):
    # More rows of one source than a superblock holds, one source with a single row, missing and repeated ids.
    rows = [(i, "big", f"text {i}") for i in range(1700)] + [(5, "small", "x"), (None, None, None), (None, None, "é"), (7, "", "a"), (7, "", "a"), (7, "", "b")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    now = F.when(F.col("doc_id") % 100 == 7, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    columns = ["doc_id", "source"]
    docs = docs.select("*", row_digest([*columns, "text"]).alias("leaf"), row_digest([*columns, now]).alias("found"), F.lit("own").alias("place"), F.lit(1).alias("root"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda *row: hashed("".join(map(part, row)))
    sources, want = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s or "")), Counter()
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(*r))
    trees = {s: tree([leaf(*r) for r in sorted((r for r in rows if r[1] == s), key=order)]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    for s, top in zip(sources, tops):
        for row, path in zip(sorted((r for r in rows if r[1] == s), key=order), trees[s][1]):
            changed = row[0] is not None and row[0] % 100 == 7 and row[2] is not None
            digest = leaf(row[0], row[1], row[2] + "!") if changed else leaf(*row)
            for left, right in path + top:
                digest = hashed(left + digest + right)
            proof = hashed("".join(left + right for left, right in path + top))
            want[(*row, trees[s][0], root, proof, digest, not changed)] += 1
    got = audited(docs)
    assert got.columns == ["doc_id", "source", "text", "leaf", "found", "place", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert Counter((r[0], r[1], r[2], *r[6:]) for r in got.collect()) == want
    assert audited(docs.limit(0)).collect() == []
    alone = audited(docs.where("source = 'small'")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.verified and alone.proof_sha256 == hashed("")


URLS = [
    None, "", "no host/a", "http://", "http://A.b.Org", "http://a.b.org/x?y#z", "https://b.org?x/y", "x://É.org/é/1", "http://borg/x",
    "http://a.org:80/x", "http://a..org/x", "http://u/://b.org/x", "http://b.org/X", "http://b.org/x\ny?z",
]


def judge(url, listed):
    """(host, path, rule, verdict) by looking at every entry."""
    scheme, found, rest = (url or "").partition("://")
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host = "".join(c.lower() if c.isascii() else c for c in rest[: ends[0]])
    path = rest[ends[0] :].partition("?")[0].partition("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


@pytest.mark.parametrize("size", [0, 4, 3000])
def test_the_longest_listed_entry_decides(spark, size):
    rng = random.Random(size)
    some = [f"http://{rng.choice('abc')}.h{rng.randrange(4000)}.com/p{rng.randrange(3)}/q?r" for _ in range(600)]
    listed = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x", "allow"), ("é.org", "/é/", "block")][:size]
    listed += [(f"h{i}.com", f"/p{i % 3}", "block") for i in range(size - 4)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*URLS, *URLS, *some])], "page_id long, url string, key string")
    found = url_filter.judged(pages.repartition(3), spark.createDataFrame(listed, "host string, path string, verdict string"))
    got = {r.page_id: r for r in found.collect()}
    assert len(got) == pages.count() and {r.key for r in got.values()} == {"own"}
    for page_id, url in enumerate([*URLS, *URLS, *some]):
        r = got[page_id]
        assert (r.host, r.path, r.rule, r.verdict) == judge(url, listed), url


def test_the_filter_passes_all_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    bloom = url_filter.bloom_filter(keys)
    hashes = lambda df: df.toPandas()["hash"].to_numpy()
    assert url_filter.may_hold(bloom, hashes(keys)).all()
    others = spark.range(20_000, 60_000).select(F.xxhash64("id").alias("hash"))
    assert url_filter.may_hold(bloom, hashes(others)).mean() < 0.05


@pytest.mark.parametrize("spread", [3, 200])
def test_hard_negatives_equal_those_of_a_full_search(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-100, 100, (6, 8))
    made = [(int(i), int(rng.integers(3)), (centres[i % 6] + rng.integers(-spread, spread, 8)).astype(float).tolist()) for i in range(700)]
    made += made[:40]  # repeated rows, anchors among them
    odd = [(None, 1, [1.0] * 8), (700, None, [1.0] * 8), (710, 1, None), (720, 1, [float("nan")] * 8), (730, 1, [float("inf")] * 8), (740, 1, [1.0, None])]
    short = [(750, 1, [50.0, 20.0]), (760, 2, [])]
    vectors = spark.createDataFrame([*made, *odd, *short], "vec_id long, label int, embedding array<double>")
    vectors = vectors.withColumn("anchor", F.coalesce(F.col("vec_id") % 10 == 0, F.lit(False))).repartition(4)
    rows, want = made + short, Counter()
    matrix = np.array([v + [0.0] * (8 - len(v)) for _, _, v in rows])
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    for a in np.flatnonzero(ids % 10 == 0):
        scores = matrix @ matrix[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want.update((ids[a], ids[p], n, ids[j], scores[p], scores[j]) for n, j in enumerate(fits[:10], 1))
    assert Counter(map(tuple, hard_negatives(vectors).collect())) == want
    assert hard_negatives(vectors.limit(0)).collect() == []


def test_a_spanning_tree_has_the_shortest_edges():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    assert spanning_tree(points) == [(0, -1, 0.0), (2, 0, 1.0), (4, 2, 2.0), (1, 4, 7.0), (3, 1, 1.0)]


def test_bounds_leave_out_candidates_far_from_the_window():
    rng = np.random.default_rng(1)
    centres = np.eye(8)[:4] * 1000.0
    points = np.repeat(centres, 500, axis=0) + rng.integers(-5, 6, (2000, 8))
    ids = pa.array(np.arange(2000))
    batch = pa.RecordBatch.from_arrays([ids, ids, ids, pa.array(points.tolist())], ["vec_id", "_row", "label", "embedding"])
    chunk, scored = Chunk(batch, 8), []
    score = chunk.score
    chunk.score = lambda anchor, rows: scored.append(np.arange(2000)[rows]) or score(anchor, rows)
    everyone = np.ones(2000, bool)
    chunk.within((0, -1, 0.0), points[0], [(5e5, np.inf)], everyone)
    rows, scores = chunk.within((1, 0, float(np.linalg.norm(points[1] - points[0]))), points[1], [(5e5, np.inf)], everyone)
    # The second anchor lies close to the first: three of the four clusters are not scored again.
    assert len(scored[1]) == len(rows) == 500 and (scores == points[rows] @ points[1]).all()
