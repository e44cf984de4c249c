"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node that links lead to from it.

    links: a, b (long, not null), in any direction, repeats and loops allowed.
    In each round every node takes the least label among itself and its
    neighbours, and then its label's own label, so long chains shorten by
    half.  A node with many links takes part as one partly combined minimum per
    task.  Rounds end when no label changes; each is written to the checkpoint
    folder.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    changed = True
    while changed:
        labels = labels.checkpoint()
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        following = closer.join(jump, "label").select(
            "node", "before", F.least("label", "further").alias("component")).checkpoint()
        changed = not following.where("before <> component").isEmpty()
        labels = following.drop("before")
    return labels
