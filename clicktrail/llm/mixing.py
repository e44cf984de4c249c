"""Mixing sources to target weights.

Each source gets a share of the mix by weight, at most `max_epochs` times its
own size.  Inside a source the documents are put in the order of a hash of
their id, a random order that reruns repeat, and taken until the source's
budget is used up; a budget above the source's size repeats whole epochs first.

The order is cut into ranges of the hash.  Running totals are computed inside
each range, and the totals of the ranges before it are added, so a source that
holds most of the corpus is spread over as many groups as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12
MAX_EPOCHS = 3


def source_sizes(docs: DataFrame, size: str = "size", source: str = "source") -> DataFrame:
    """One row per source (`null` is one too) with its `source_size`."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... `cycle`, repeating over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1.0)


def source_targets(weighted: DataFrame, max_epochs: float = MAX_EPOCHS, whole_epoch: bool = False) -> DataFrame:
    """Adds `target`, the number of words that the mix takes from each source.

    Targets are in proportion to the weights, none above `max_epochs` times the
    source; what such a source can't give is shared by the others by weight.
    Together they make up the size of all sources.  With `whole_epoch` they are
    instead as small as they can be with every source used at least once.

    The input has one row per source, so these windows run over that summary.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    if whole_epoch:
        scale = F.max(F.col("source_size") / F.col("weight")).over(Window.partitionBy())
    else:
        fill = Window.orderBy(limit / F.col("weight"), F.col("source"))
        before = fill.rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.partitionBy()
        left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
        weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        # In this order the sources that reach their limit come first; the next one sets the scale.
        weighted = weighted.withColumn("_scale", left / weight_left)
        place = F.struct((limit / F.col("weight")).alias("place"), F.col("source"), F.col("_scale").alias("scale"))
        free = F.when(F.col("_scale") * F.col("weight") < limit, place)
        scale = F.min(free).over(everything)["scale"]
    target = F.coalesce(F.least(limit, scale * F.col("weight")), limit)
    return weighted.withColumn("target", target.cast("double")).drop("_scale")


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0, size: str = "size",
                source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with `source_size`, `target` and what the mix takes of each document.

    `taken` counts words, so that a source's sum is exactly its target rounded
    down; the document at the cut gives only its first words.  `copies` is the
    number of whole copies for a mix of whole documents: that document counts
    whole there.  A source without words gives nothing.  Repeated rows are taken
    one by one.  Columns of `docs` with the names of added ones are replaced.

    targets: source, source_size, target, one row per source.
    """
    docs = docs.drop("source_size", "target", "taken", "copies")
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    keyed = docs.withColumns({
        "_named": F.col(source).isNotNull(),
        "_source": F.coalesce(source, F.lit("")),
        "_key": key,
        "_range": F.shiftright(key, 64 - RANGE_BITS),
    })
    group = ["_named", "_source", "_range"]
    earlier_ranges = (
        Window.partitionBy("_named", "_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    budgets = targets.select(
        F.col("source").isNotNull().alias("_named"), F.coalesce("source", F.lit("")).alias("_source"),
        "source_size", "target",
    )
    ranges = (
        keyed.groupBy(*group).agg(F.sum(size).alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)))
        .join(budgets, ["_named", "_source"])
        .drop("_total")
    )
    in_range = (
        Window.partitionBy(*group).orderBy("_key", doc_id, size).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = keyed.withColumn("_before", F.coalesce(F.sum(size).over(in_range), F.lit(0))).join(ranges, group)
    words = F.col(size)
    budget = F.floor("target")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_offset") - F.col("_before")
    return placed.withColumns({
        "taken": (epochs * words + F.greatest(F.lit(0), F.least(words, rest))).cast("long"),
        "copies": (epochs + (rest > 0).cast("int") * (words > 0).cast("int")).cast("int"),
    }).drop(*group, "_key", "_before", "_offset")


def mixed_documents(mix: DataFrame) -> DataFrame:
    """The mix as rows: each document as often as its `copies` say, with the number of the `copy` from 1."""
    return mix.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
