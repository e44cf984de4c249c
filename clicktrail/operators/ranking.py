"""Top-k building blocks: a global top-n and a bounded top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.runtime import checkpoint_root

ColumnOrName = str | Column


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows of `df` in `order`, numbered 1..n in `rank_col`.

    The limit comes first, so Spark plans a `TakeOrderedAndProject`: each task
    keeps its own best `n` and only those reach the final merge.  The ranks are
    numbered over those `n` rows alone.
    """
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select(rank_col, *[c for c in best.columns])


def totals_before(df: DataFrame, key: str, value: str, name: str = "before") -> DataFrame:
    """`df`, whose `key` is unique, with `name`: the sum of `value` over all rows with a smaller key.

    Rows are sorted in ranges, side by side, so no task holds them all.  Each range
    starts from the total of those before it, which takes one row per range.  The
    ranges are checkpointed, as Spark may draw other ones when it computes them again.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    inside = F.coalesce(F.sum(value).over(Window.partitionBy("_range").orderBy(key).rowsBetween(*earlier)), F.lit(0))
    return ranged.withColumn("_inside", inside).join(F.broadcast(ranges), "_range").select(
        *df.columns, (F.col("_start") + F.col("_inside")).alias(name))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The `n` best rows of every group of `keys` in `order`, numbered 1..n.

    `row_number() <= n` lets Spark insert a partial `WindowGroupLimit` before the
    shuffle, so each task sends at most `n` rows per group; a group as large as
    a third of the data still reaches the final window as a few `n`-row pieces.
    Ranks are never shared: `order` should end with a unique key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_col) <= n)
