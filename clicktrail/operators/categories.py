"""Category counts and the category rankings built on them.

`category_metrics` is the one aggregate behind every category report: a single
explode of each row's category events and one grouped pass with three
conditional counts, combined partially in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.actions import CATEGORY_EVENTS_CTE, CLICK, ORDER, PAY, category_events, category_events_cte
from clicktrail.operators.ranking import top_n, top_n_per_group

METRIC_COLUMNS = ("click_count", "order_count", "pay_count")

# Ranking of categories: clicks, then orders, then payments, all descending,
# then the category id ascending as text (so `10` comes before `2`).
def category_order() -> tuple:
    return (F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id"))


def category_action_counts(raw: DataFrame) -> DataFrame:
    """Rows per `(category_id, action)` as `n`, over the whole log."""
    return category_events(raw, keep=()).groupBy("category_id", "action").agg(F.count("*").alias("n"))


def category_metrics(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per category (within each group of `by`) with its click, order and
    payment counts; a missing count is 0."""
    events = category_events(raw, keep=tuple(by))
    return events.groupBy(*by, "category_id").agg(
        F.count_if(F.col("action") == CLICK).alias("click_count"),
        F.count_if(F.col("action") == ORDER).alias("order_count"),
        F.count_if(F.col("action") == PAY).alias("pay_count"),
    )


def rank_categories(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` rows of a category metrics table in category order."""
    return top_n(metrics, category_order(), n).select("rank", "category_id", *METRIC_COLUMNS)


def top_categories(raw: DataFrame, n: int = 10) -> DataFrame:
    """The `n` categories with the most clicks, then orders, then payments."""
    return rank_categories(category_metrics(raw), n)


def top_categories_by(raw: DataFrame, by: str, n: int = 10) -> DataFrame:
    """`top_categories` computed separately within each value of `by`
    (NULL forms its own group); rank restarts at 1 in each group."""
    metrics = category_metrics(raw, by=(by,))
    ranked = top_n_per_group(metrics, (by,), category_order(), n)
    return ranked.select(by, "rank", "category_id", *METRIC_COLUMNS)


def category_conversion_ratios(raw: DataFrame) -> DataFrame:
    """Per category, orders per click and payments per order; NULL when the divisor is 0."""
    metrics = category_metrics(raw)
    return metrics.select(
        "category_id",
        *METRIC_COLUMNS,
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("orders_per_click"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pays_per_order"),
    )


def category_metrics_cte(source: str = "visit_actions") -> str:
    """DuckDB CTEs up to `category_metrics` over a table of action rows."""
    return category_events_cte(source) + """,
category_metrics AS (
  SELECT category_id,
    count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count,
    count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM category_events GROUP BY category_id
)
"""


CATEGORY_METRICS_CTE = category_metrics_cte()

TOP_CATEGORY_IDS_CTE = """
top_category_ids AS (
  SELECT category_id FROM category_metrics
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
)
"""

CATEGORY_ACTION_COUNTS_SQL = (
    "WITH " + CATEGORY_EVENTS_CTE + " SELECT category_id, action, count(*) AS n FROM category_events GROUP BY 1, 2"
)

CATEGORY_METRICS_SQL = "WITH " + CATEGORY_METRICS_CTE + " SELECT * FROM category_metrics"

def top_categories_sql(source: str = "visit_actions") -> str:
    return "WITH " + category_metrics_cte(source) + """
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank,
  category_id, click_count, order_count, pay_count
FROM category_metrics
ORDER BY rank LIMIT 10
"""


TOP_CATEGORIES_SQL = top_categories_sql()

CATEGORY_CONVERSION_RATIOS_SQL = "WITH " + CATEGORY_METRICS_CTE + """
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count > 0 THEN order_count / click_count END AS orders_per_click,
  CASE WHEN order_count > 0 THEN pay_count / order_count END AS pays_per_order
FROM category_metrics
"""


def _per_group_sql(group: str) -> str:
    return "WITH " + CATEGORY_EVENTS_CTE + f"""
SELECT * FROM (
  SELECT {group},
    row_number() OVER (PARTITION BY {group}
      ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank,
    category_id, click_count, order_count, pay_count
  FROM (
    SELECT {group}, category_id,
      count(*) FILTER (WHERE action = 'click') AS click_count,
      count(*) FILTER (WHERE action = 'order') AS order_count,
      count(*) FILTER (WHERE action = 'pay') AS pay_count
    FROM category_events GROUP BY {group}, category_id
  )
) WHERE rank <= 10
"""


TOP_CATEGORIES_PER_DAY_SQL = _per_group_sql("date")
TOP_CATEGORIES_PER_CITY_SQL = _per_group_sql("city_id")
