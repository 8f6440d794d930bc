"""A manifest that proves every row of a table, by a tree of SHA-256 digests.

Rows are the leaves of one tree per group, in order of their id; the roots of these trees are the leaves of one more tree,
whose root stands for the whole table. Every run of ``FANOUT`` neighbours becomes the digest of their digests (as text), until
one node is left. A row's proof is the digests beside its path to the root: whoever holds the root can check a row with it.

The leaves are numbered by a range partitioning and dealt to blocks of neighbours. The tops of the blocks are reduced to the
root in the same way, block by block, which gives every block the outer nodes that its rows need for their proofs. Each
block's leaves then meet its outer nodes in one task, which reduces the block, joins the proofs and folds the received rows.
So a task holds one block, whatever the size of a group, and nothing is gathered on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.llm.staging import staged
from onomast.sources.tables import read_table

FANOUT = 8
#: Levels of the tree that one task reduces: its block has up to ``FANOUT ** BLOCK_LEVELS`` neighbouring nodes.
BLOCK_LEVELS = 5
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: The digests beside a node, before and after it, joined to one text each; first those of its own level.
Path = tuple[tuple[str, str], ...]


def digest(texts: Iterable[str]) -> str:
    """Lowercase hexadecimal SHA-256 of the joined texts."""
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_digest(columns: Iterable[str]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; a null as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def paths_in_block(digests: list[str], size: int, levels: int, outer: Path) -> tuple[list[Path], str]:
    """The path of every node of a block up to the root, and the block's top, for a tree of ``size`` nodes on this level.

    ``outer`` is the path from the top on.
    """
    rows = [digests]
    while len(rows) <= levels and size > 1:
        rows.append([digest(rows[-1][i : i + FANOUT]) for i in range(0, len(rows[-1]), FANOUT)])
        size = -(-size // FANOUT)
    paths = [outer]
    for row in rows[-2::-1]:
        runs = [row[i : i + FANOUT] for i in range(0, len(row), FANOUT)]
        paths = [
            (("".join(run[:i]), "".join(run[i + 1 :])), *path) for run, path in zip(runs, paths, strict=True) for i in range(len(run))
        ]
    return paths, rows[-1][0]


def fold(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and its path."""
    for before, after in path:
        leaf = digest((before, leaf, after))
    return leaf


def _in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, from 0 on, and the tree's ``size``.

    Range partitions are in order, so a row's place follows from its number within its partition and the row counts of the
    tree's earlier partitions.
    """
    keys = ["tree", *order]
    numbered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id())
    numbered = staged(numbered.withColumn("part", F.shiftright("number", 33)), "merkle-order")
    parts = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _in_blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**levels}")).groupBy("tree", "block")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block, as nodes of a smaller tree."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), int(block["size"].iloc[0])
        top = paths_in_block(block["digest"].tolist(), size, levels, ())[1]
        place = int(block["place"].iloc[0]) // FANOUT**levels
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": place, "size": -(-size // FANOUT**levels), "digest": top})

    used = nodes.select("tree", "place", "size", "digest")
    return staged(_in_blocks(used, levels).applyInPandas(reduce, "tree string, place long, size long, digest string"), "merkle-tops")


OUTER_SCHEMA = "tree string, place long, before array<string>, after array<string>, subroot string"


def _outer_nodes(tops: DataFrame, levels: int) -> DataFrame:
    """The path of every top to the root of its tree, and that root: tree, place, before, after, subroot."""
    if tops.where("size > 1").isEmpty():
        nothing = F.array().cast("array<string>")
        return tops.select("tree", "place", nothing.alias("before"), nothing.alias("after"), F.col("digest").alias("subroot"))

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), outer.iloc[0]
        path = tuple(zip(above["before"], above["after"], strict=True))
        paths, _ = paths_in_block(block["digest"].tolist(), int(block["size"].iloc[0]), levels, path)
        sides = {side: [[step[i] for step in p] for p in paths] for i, side in enumerate(("before", "after"))}
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], **{k: pd.Series(v, block.index) for k, v in sides.items()}, "subroot": above["subroot"]})

    outer = _outer_nodes(_tops(tops, levels), levels).withColumnRenamed("place", "block").groupBy("tree", "block")
    return staged(_in_blocks(tops, levels).cogroup(outer).applyInPandas(join, OUTER_SCHEMA), "merkle-outer")


def _outer_nodes_to_root(leaves: DataFrame, levels: int) -> DataFrame:
    """For every block of leaves its path through its own tree and through the tree of the groups: also root."""
    outer = _outer_nodes(_tops(leaves, levels), levels)
    subroots = outer.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    groups = staged(_in_order(subroots, ["group"]), "merkle-groups")
    above = _outer_nodes_of_each(groups, levels)
    sides = [F.concat(s, f"group_{s}").alias(s) for s in ("before", "after")]
    return outer.join(above, "tree").select("tree", F.col("place").alias("block"), *sides, "subroot", "root")


def _outer_nodes_of_each(groups: DataFrame, levels: int) -> DataFrame:
    """The path of every group's root to the root of all: tree, group_before, group_after, root."""
    nodes = _outer_nodes(groups.select("tree", "place", "size", "digest"), levels)
    columns = [F.col("before").alias("group_before"), F.col("after").alias("group_after"), F.col("subroot").alias("root")]
    return groups.select(F.col("group").alias("tree"), "place").join(nodes.select("place", *columns), "place").drop("place")


def merkle_manifest(
    documents: DataFrame,
    columns: Iterable[str] = DOCUMENT_COLUMNS,
    group_column: str = "lang",
    id_column: str = "doc_id",
    received: Mapping[str, str] | None = None,
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Prove every row: id, leaf, subroot (of its group), root, proof_sha256, folded_root, verified.

    ``columns`` are the values that a row's digest covers. ``received`` names columns that hold a received copy of some of
    them: folded_root is the root that follows from the received row and the proof, and verified says whether it is the root.
    proof_sha256 is the digest of all digests beside the row's path, level by level and from left to right.

    Groups are in UTF-8 byte order, those without a value first. Rows are in order of their id, those without one first;
    rows with the same id in order of their digests, so repeated rows are leaves of their own. A null and an empty text
    differ. An empty table gives no rows. Columns beyond ``columns`` take no part.
    """
    columns, received = list(columns), received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree")
    same = F.lit(True)
    for column, copy in received.items():
        same &= F.col(column).eqNullSafe(F.col(copy))
    changed = F.when(~same, row_digest(received.get(c, c) for c in columns))
    leaves = staged(documents.select(tree, F.col(id_column).alias("id"), row_digest(columns).alias("digest"), changed.alias("changed")), "merkle-leaves")
    placed = staged(_in_order(leaves, ["id", "digest", "changed"]), "merkle-placed")

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), outer.iloc[0]
        path = tuple(zip(above["before"], above["after"], strict=True))
        leaves = block["digest"].tolist()
        paths, _ = paths_in_block(leaves, int(block["size"].iloc[0]), levels, path)
        found = [changed or leaf for changed, leaf in zip(block["changed"], leaves, strict=True)]
        return pd.DataFrame(
            {
                "id": block["id"].tolist(),
                "leaf": leaves,
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": [digest(side for step in p for side in step) for p in paths],
                "folded_root": [fold(leaf, p) for leaf, p in zip(found, paths, strict=True)],
            }
        )

    # Ids travel as text, as pandas has no whole numbers beside nulls.
    blocks = _in_blocks(placed.withColumn("id", F.col("id").cast("string")), levels)
    outer = _outer_nodes_to_root(placed, levels).groupBy("tree", "block")
    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = blocks.cogroup(outer).applyInPandas(prove, schema)
    own_id = F.col("id").cast(documents.schema[id_column].dataType).alias(id_column)
    return proved.select(own_id, *proved.columns[1:], (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, in one tree per language."""
    return merkle_manifest(read_table(spark, data_dir, "documents"))
