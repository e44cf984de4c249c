"""Approximate distinct counts and quantiles, computed with mergeable sketches.

Each task builds a small sketch (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles) and only the sketches are shuffled,
so the cost does not depend on how many distinct values a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 10% error bound.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000

SESSION_LENGTH_QUANTILES = (0.5, 0.9, 0.99, 1.0)


def approx_distinct_sessions_per_category(raw: DataFrame) -> DataFrame:
    """Estimated distinct sessions among each category's click rows."""
    return (
        raw.where(F.col("click_category_id") != F.lit(NO_CLICK))
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.approx_count_distinct("session_id", DISTINCT_RSD).alias("sessions"))
    )


def approx_page_visitors(raw: DataFrame) -> DataFrame:
    """Estimated distinct users among each page's rows."""
    return raw.groupBy("page_id").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))


def approx_session_length_quantiles(raw: DataFrame, quantiles: Sequence[float] = SESSION_LENGTH_QUANTILES) -> DataFrame:
    """Approximate quantiles of rows per session; the quantile 1.0 is the exact
    longest session.  One row per quantile."""
    lengths = raw.groupBy("session_id").agg(F.count("*").alias("actions"))
    inner = [q for q in quantiles if q < 1.0]
    summary = lengths.agg(
        F.percentile_approx("actions", inner, QUANTILE_ACCURACY).alias("values"),
        F.max("actions").alias("longest"),
    )
    pairs = [F.struct(F.lit(float(q)).alias("quantile"), F.col("values")[i].alias("actions")) for i, q in enumerate(inner)]
    if any(q >= 1.0 for q in quantiles):
        pairs.append(F.struct(F.lit(1.0).alias("quantile"), F.col("longest").alias("actions")))
    return summary.select(F.inline(F.array(*pairs))).select("quantile", F.col("actions").cast("bigint"))
