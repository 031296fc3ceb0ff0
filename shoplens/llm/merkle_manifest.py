"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each source, in order of their ids, are the leaves of a tree in which
every three neighbours are hashed into one node.  The sources' roots are the
leaves of one more tree, whose root vouches for all.  A row's proof is what stood
beside it on its way up, so its place can be checked without other rows.

No tree is built in one task.  It is cut into superblocks of 729 leaves that are
reduced in parallel, and again superblocks of their roots, until one node is left.
On the way back, the leaves of a superblock are cogrouped with its path to the
root: that task finishes the local nodes, joins the proofs and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import run_path, stored

RUN = 3
LEVELS = 6
SUPERBLOCK = RUN**LEVELS
NODES = "tree string, place long, size long, digest string"
# A step of a path is the text of a run of nodes with a dot for the one below.
PATHS = "tree string, place long, path array<string>, subroot string"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row in hex: of each value its length in bytes, a colon and its text; a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reduced(digests: list[str], size: int) -> list[list[str]]:
    """A superblock's nodes level by level: up to its root, or to the tree's if the tree has no other."""
    levels = [digests]
    while len(levels) <= LEVELS if size > SUPERBLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hashed("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def local_paths(levels: list[list[str]]) -> list[list[str]]:
    """Each leaf's steps up to the superblock's root."""
    steps = []
    for nodes in levels[:-1]:
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        steps.append(["".join([*run[:i], ".", *run[i + 1 :]]) for run in runs for i in range(len(run))])
    return [[step[leaf // RUN**level] for level, step in enumerate(steps)] for leaf in range(len(levels[0]))]


def fold(digest: str, path: Sequence[str]) -> str:
    """The root that a node leads to by its path."""
    for step in path:
        digest = _hashed(step.replace(".", digest))
    return digest


def _block_root(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    size = int(nodes["size"].iloc[0])
    levels = reduced(nodes.sort_values("place")["digest"].tolist(), size)
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // SUPERBLOCK)], "digest": levels[-1]})


def _block_paths(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The nodes' whole paths, from those within the superblock and that of its root."""
    nodes = nodes.sort_values("place")
    local = local_paths(reduced(nodes["digest"].tolist(), int(nodes["size"].iloc[0])))
    outer = list(above["path"].iloc[0])
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "path": [p + outer for p in local], "subroot": above["subroot"].iloc[0]})


def _audited_block(key: tuple, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("place")
    local = local_paths(reduced(leaves["digest"].tolist(), int(leaves["size"].iloc[0])))
    outer = list(above["path"].iloc[0])
    beside = "".join(outer).replace(".", "")
    ends: dict[str, str] = {}  # most leaves lead to the same block root

    def root(digest: str, path: list[str]) -> str:
        top = fold(digest, path)
        if top not in ends:
            ends[top] = fold(top, outer)
        return ends[top]

    return pd.DataFrame({
        "row": leaves["row"],
        "subroot": above["subroot"].iloc[0],
        "proof_sha256": [_hashed("".join(p).replace(".", "") + beside) for p in local],
        "folded_root": [*map(root, leaves["found"], local)],
    })


def _placed(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Rows are sorted over all tasks, and a tree may span many of them.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), f"{path}/sorted")
    # A run is what one task has of one tree; its rows are numbered without gaps.
    ranged = ranged.withColumn("task", F.shiftright("at", 33))
    runs = ranged.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = stored(runs.select("tree", "task", "first", before.alias("before"), F.sum("n").over(tree).alias("size")), f"{path}/runs")
    return ranged.join(runs, ["tree", "task"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))


def _levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, theirs and so on, to one node for each tree."""
    levels = [nodes.select("tree", "place", "size", "digest")]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = levels[-1].groupBy("tree", _superblock())
        levels.append(stored(blocks.applyInPandas(_block_root, NODES), f"{path}/level{len(levels)}"))
    return levels


def _superblock() -> Column:
    return F.floor(F.col("place") / SUPERBLOCK).cast("long").alias("block")


def _joined(nodes: DataFrame, above: DataFrame, join, schema: str) -> DataFrame:
    """Each superblock's nodes with the path of its root; every superblock has one."""
    return nodes.groupBy("tree", _superblock()).cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInPandas(join, schema)


def audited(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Check rows as they were found against the manifest of the rows as they were.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the ``row_digest`` that the manifest is
    made of) and ``found`` (that of the row to check).  Added are ``subroot``, the
    root of the source; ``root``, that of all rows; ``proof_sha256``, the hash of
    all digests of the row's proof; ``folded_root``, where ``found`` leads by it; and
    ``verified``, whether that is the root.  Columns of these names are replaced.

    Missing ids come first, and rows that share an id are ordered by their digests.
    Rows without a source form a source of their own, the first.  An empty table gives one.
    """
    folder = folder or run_path(rows.sparkSession, "merkle_manifest")
    made = ("subroot", "root", "proof_sha256", "folded_root", "verified")
    kept = [c for c in rows.columns if c not in made]
    own = rows.select(*[F.col(f"`{c}`").alias(f"own {i}") for i, c in enumerate(kept)], "doc_id", "leaf", "found", _tree().alias("tree"))
    # Stored first, the digests are made once: sorting over all tasks reads its rows twice.
    own = stored(own, f"{folder}/digests")
    leaves = _placed(own, ["doc_id", "leaf", "found"], f"{folder}/leaves").withColumnRenamed("leaf", "digest")
    levels = _levels(leaves, f"{folder}/rows")
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = stored(_placed(subroots, ["source_tree"], f"{folder}/subroots"), f"{folder}/sources")
    tops = _levels(sources, f"{folder}/tops")
    root = tops[-1].select("digest").first()
    above = rows.sparkSession.createDataFrame([("", 0, [], None)], PATHS)
    for nodes in reversed(tops[:-1] or tops):
        above = _joined(nodes, above, _block_paths, PATHS)
    names = sources.select("place", F.col("source_tree"), "digest")
    above = above.join(names, "place").select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    for number, nodes in reversed([*enumerate(levels)][1:-1]):
        above = stored(_joined(nodes, above, _block_paths, PATHS), f"{folder}/paths{number}")
    checked = _joined(leaves.select("tree", "place", "size", "digest", "found", F.col("at").alias("row")), above, _audited_block, "row long, subroot string, proof_sha256 string, folded_root string")
    return (
        leaves.join(checked, leaves["at"] == checked["row"])
        .withColumn("root", F.lit(root and root[0]).cast("string"))
        .select(*[F.col(f"own {i}").alias(c) for i, c in enumerate(kept)], *made[:4], (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def _tree() -> Column:
    """A source's tree; the names sort as the sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
