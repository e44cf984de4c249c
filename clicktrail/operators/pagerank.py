"""Page importance under a random walk over observed page-to-page transitions.

The walk follows a transition a->b with probability w(a,b)/W(a) (w counts
transitions, W(a) their sum over b), jumps to a uniform page with probability
0.15, and jumps uniformly from a page with no way out.  With a uniform jump
for both, its stationary scores are the normalised solution of the sparse
linear system x = 0.85 P^T x + 1/N, where P holds only the observed
transitions (a page with no way out has an empty row).

It is solved by iterating that equation, each step a join and an aggregate over
the observed transitions, so no table outgrows them.  A step leaves at most 0.85
of the error; 112 steps bring it to about 1e-8 of the whole.  Every few steps
the scores are checkpointed to the shared folder to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.paths import page_pair_counts
from clicktrail.runtime import checkpoint_root

DAMPING = 0.85
ROUNDS = 14
STEPS_PER_ROUND = 8


def _multiply(m: DataFrame, x: DataFrame) -> DataFrame:
    """M x for M as `(row, col, m)` and x as `(page_id, x)`."""
    return (
        m.join(x, m["col"] == x["page_id"])
        .groupBy(F.col("row").alias("page_id"))
        .agg(F.sum(F.col("m") * F.col("x")).alias("mx"))
    )


def page_rank_from_transitions(actions: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Stationary score of each page with any row; positive, summing to 1.  No rows give no scores."""
    checkpoint_root(actions.sparkSession)
    pairs = page_pair_counts(actions).checkpoint()
    nodes = pairs.select(F.col("from_page").alias("page_id")).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("page_id", F.lit(0.0).alias("score"))
    per_source = Window.partitionBy("from_page")
    m = (
        pairs.where(F.col("to_page").isNotNull())
        .select(
            F.col("to_page").alias("row"),
            F.col("from_page").alias("col"),
            (F.lit(damping) * F.col("rows") / F.sum("rows").over(per_source)).alias("m"),
        )
        .checkpoint()
    )
    x = nodes.select("page_id", F.lit(1.0 / n).alias("x")).checkpoint()
    for _ in range(rounds):
        for _ in range(STEPS_PER_ROUND):
            x = nodes.join(_multiply(m, x), "page_id", "left").select(
                "page_id", (F.lit(1.0 / n) + F.coalesce(F.col("mx"), F.lit(0.0))).alias("x"))
        x = x.checkpoint()
    total = x.agg(F.sum("x").alias("total"))
    return x.join(F.broadcast(total)).select("page_id", (F.col("x") / F.col("total")).alias("score"))  # one row
