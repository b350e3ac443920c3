"""Connected components of a link table, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinodex.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that a link ``(a, b)`` names.

    ``root`` is the smallest node reachable. In each pass, a node offers the smallest
    label next to it to itself and to the node that its own label names; then every
    label is replaced by that node's label. Whole trees are so hooked onto smaller
    ones, and a chain takes a number of passes near its length's logarithm, whatever
    the order of its nodes. Nothing but a count of changes reaches the driver. Links
    from a node to itself, repeated links and an empty table are fine; links with a
    null end are ignored.
    """
    links = links.where("a is not null and b is not null")
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        offers = labels.join(near, labels.node == near.a).select(F.explode(F.array("node", "label")).alias("at"), "near")
        best = offers.groupBy("at").agg(F.min("near").alias("near"))
        lowered = staged(
            labels.join(best, labels.node == best["at"])
            .select("node", F.least("label", "near").alias("label"), F.col("label").alias("before")),
            "labels",
        )
        roots = lowered.select(F.col("node").alias("at"), F.col("label").alias("root"))
        jumped = staged(
            lowered.join(roots, lowered.label == roots["at"]).select("node", F.col("root").alias("label"), "before"),
            "labels",
        )
        labels = jumped.select("node", "label")
        if jumped.where("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "root")
