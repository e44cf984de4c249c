"""Product and search rankings over click and search rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, absent_text
from clicktrail.operators.ranking import top_n, top_n_per_group
from clicktrail.operators.sessions import clicks_in_categories


def top_clicked_products(raw: DataFrame, n: int = 10) -> DataFrame:
    """The `n` products clicked most, ties by product id ascending."""
    counts = (
        raw.where(F.col("click_product_id") != F.lit(NO_CLICK))
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("click_count"))
    )
    return top_n(counts, (F.desc("click_count"), F.asc("product_id")), n).select("rank", "product_id", "click_count")


def top_products_per_category(raw: DataFrame, categories: DataFrame, n: int = 10, bounded: bool = False) -> DataFrame:
    """For each listed category, the `n` products clicked most within it."""
    counts = (
        clicks_in_categories(raw, categories, bounded)
        .groupBy(F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("click_count"))
    )
    ranked = top_n_per_group(counts, ("category_id",), (F.desc("click_count"), F.asc("product_id")), n)
    return ranked.select("category_id", "rank", "product_id", "click_count")


def top_search_keywords(raw: DataFrame, n: int = 10) -> DataFrame:
    """The `n` search texts used most, compared exactly as typed (case, blanks
    and Unicode form all matter); ties by text ascending by code point."""
    counts = (
        raw.where(~absent_text("search_keyword"))
        .groupBy("search_keyword")
        .agg(F.count("*").alias("searches"))
    )
    return top_n(counts, (F.desc("searches"), F.asc("search_keyword")), n).select("rank", "search_keyword", "searches")


TOP_CLICKED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY click_count DESC, product_id) AS rank, product_id, click_count
FROM (SELECT click_product_id AS product_id, count(*) AS click_count
      FROM visit_actions WHERE click_product_id <> -1 GROUP BY 1)
ORDER BY rank LIMIT 10
"""

TOP_SEARCH_KEYWORDS_SQL = """
SELECT row_number() OVER (ORDER BY searches DESC, search_keyword) AS rank, search_keyword, searches
FROM (SELECT search_keyword, count(*) AS searches FROM visit_actions
      WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def _top_products_per_category_sql() -> str:
    from clicktrail.operators.categories import CATEGORY_METRICS_CTE, TOP_CATEGORY_IDS_CTE
    from clicktrail.operators.sessions import MATCHED_TEXT_SQL

    return "WITH " + CATEGORY_METRICS_CTE + ", " + TOP_CATEGORY_IDS_CTE + """,
matched AS (
  SELECT DISTINCT """ + MATCHED_TEXT_SQL.format(col="category_id") + """ AS category_id FROM top_category_ids
),
counts AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS click_count
  FROM visit_actions
  WHERE click_category_id <> -1
    AND click_category_id IN (SELECT category_id FROM matched WHERE category_id IS NOT NULL AND category_id <> -1)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id) AS rank,
    product_id, click_count
  FROM counts
) WHERE rank <= 10
"""


TOP_PRODUCTS_PER_CATEGORY_SQL = _top_products_per_category_sql()
