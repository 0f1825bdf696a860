"""Connected components of a graph held as a table of links.

Every node starts with its own id as label. In each round a node learns the smallest label among its neighbours and
passes it on to the node that its own old label names; then every node takes the label of its label. Trees of labels
thus merge and flatten at the same time, and even long chains settle in a number of rounds that grows with the
logarithm of their length. The loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.session import cut_lineage, staged


def star_links(members: DataFrame, node: str, group: list[str], fan: int = 10_000) -> DataFrame:
    """Links (a, b) that connect all nodes of each group without pairing them.

    ``members`` has one row per (node, group). Nodes link to the smallest node of their part of the group, and that one
    to the smallest node of the whole group; a part has about ``fan`` nodes, so no node gets more links than that from
    one group of any size.
    """
    parts = max(1, -(-members.select(node).distinct().count() // fan))
    part = F.pmod(F.xxhash64(F.col(node)), F.lit(parts)).alias("_part")
    tops = members.groupBy(*group, part).agg(F.min(node).alias("_top"))
    near = members.withColumn("_part", part).join(tops, [*group, "_part"]).select(F.col(node).alias("a"), F.col("_top").alias("b"))
    if parts == 1:
        return near
    roots = tops.groupBy(*group).agg(F.min("_top").alias("_root"))
    return near.unionByName(tops.join(roots, group).select(F.col("_top").alias("a"), F.col("_root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b): the smallest node it is connected to, itself included.

    A node without neighbours can be passed as a link to itself. Nodes are integers; null links are ignored.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL")
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = staged(both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("label")), "labels")
    while True:
        near = both.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        seen = labels.join(near.hint("merge"), F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("best"))
        told = seen.select("node", "best").union(seen.select(F.col("label"), "best")).groupBy("node").agg(F.min("best").alias("best"))
        told = cut_lineage(told)
        next_label = told.select(F.col("node").alias("_of"), F.col("best").alias("_its"))
        flat = told.join(next_label, F.col("best") == F.col("_of")).select("node", F.least("best", "_its").alias("new"))
        step = staged(labels.join(flat.hint("merge"), "node").select("node", "label", "new"), "labels")
        labels = step.select("node", F.col("new").alias("label"))
        if step.filter("new < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
