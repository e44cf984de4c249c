"""Paying users, scored by how lately, how often and how much they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import id_list
from clicktrail.operators.actions import PAY, action_kind
from clicktrail.operators.ranking import totals_before

SCORES = 5
RATED = {"last_paid": "recency_score", "payments": "frequency_score", "products": "volume_score"}


def user_value_scores(actions: DataFrame, scores: int = SCORES) -> DataFrame:
    """Each paying user's last payment, number of payments and of paid products, with a score from 1 to `scores` for each.

    A score is the share of users with a smaller value, so equal values share it.
    Values are ranked once each, in ranges, and users meet the ranks by value.
    """
    products = F.coalesce(F.size(id_list("pay_product_ids")), F.lit(0))
    users = actions.where(action_kind() == PAY).groupBy("user_id").agg(
        F.max("action_time").alias("last_paid"), F.count("*").alias("payments"), F.sum(products).alias("products")).checkpoint()
    total = users.count()
    for value, score in RATED.items():
        counts = users.groupBy(value).agg(F.count("*").alias("_users"))
        smaller = totals_before(counts, value, "_users", "_smaller").select(
            value, F.floor(F.col("_smaller") * scores / F.lit(max(total, 1)) + 1).alias(score))
        users = users.join(smaller, value)
    return users.select("user_id", *RATED, *RATED.values())


USER_VALUE_SCORES_SQL = """
WITH users AS (
  SELECT user_id, max(action_time) AS last_paid, count(*) AS payments,
    CAST(sum(CASE WHEN pay_product_ids <> 'null' THEN len(list_filter(string_split(pay_product_ids, ','), lambda e: e <> '')) ELSE 0 END)
      AS BIGINT) AS products
  FROM visit_actions
  WHERE click_category_id = -1 AND coalesce(order_category_ids, 'null') = 'null' AND pay_category_ids <> 'null' GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER () AS volume_score
FROM users
"""
