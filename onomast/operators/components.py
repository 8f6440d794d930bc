"""Connected components of a value graph, by distributed minimum-label propagation.

Each node starts labelled with itself. Every round, a node takes the smallest
label among itself and its neighbours (one join of edges with labels and one
aggregation), then jumps to its label's label (pointer jumping), which halves
path lengths and keeps the number of rounds logarithmic in practice. Labels
are written as a table in the shared folder every round and read back, so
lineage stays short and a lost executor only costs the current round (a
written table, unlike a checkpoint, can also be joined with itself). The loop ends when a round
changes no label; the final label is the smallest value of the component in
the column's binary (UTF-8 byte) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.sources.workspace import fresh_path


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the minimum node of its component.

    ``nodes`` has a column ``v``; ``edges`` has columns ``a`` and ``b`` (either
    direction). Returns (v, component).
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _written(both.where(F.col("a") != F.col("b")).distinct(), "component-edges")
    labels = _written(nodes.select("v", F.col("v").alias("label")).distinct(), "component-labels")
    while True:
        neighbour_labels = labels.select(F.col("v").alias("b"), "label")
        from_neighbours = both.join(neighbour_labels, "b").select(F.col("a").alias("v"), "label")
        merged = labels.unionByName(from_neighbours).groupBy("v").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("v").alias("label"), F.col("label").alias("plabel"))
        jumped = merged.join(parent, "label", "left").select(
            "v", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        previous = labels.select("v", F.col("label").alias("old"))
        flagged = jumped.join(previous, "v").select("v", "label", (F.col("label") != F.col("old")).alias("changed"))
        written = _written(flagged, "component-labels")
        labels = written.select("v", "label")
        if written.where("changed").isEmpty():
            return labels.select("v", F.col("label").alias("component"))


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
