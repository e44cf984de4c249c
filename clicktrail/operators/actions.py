"""Decoding and classifying action rows, and expanding them into category events.

A row of the log is one action at most: a click when it names a clicked
category, else an order when it carries an order list, else a payment when it
carries a pay list; anything else (a search, a plain view) is `other`.  Lists
of a lower rank on the same row are ignored, so a row never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, absent_text, id_list
from clicktrail.schema import LIST_FIELDS

CLICK, ORDER, PAY, OTHER = "click", "order", "pay", "other"


def action_kind(
    click_category: str = "click_category_id",
    order_categories: str = "order_category_ids",
    pay_categories: str = "pay_category_ids",
) -> Column:
    """The kind of a raw row, first match winning: click, order, pay or other."""
    click = F.col(click_category)
    return (
        F.when(click.isNotNull() & (click != F.lit(NO_CLICK)), F.lit(CLICK))
        .when(~absent_text(order_categories), F.lit(ORDER))
        .when(~absent_text(pay_categories), F.lit(PAY))
        .otherwise(F.lit(OTHER))
    )


def decode_actions(raw: DataFrame) -> DataFrame:
    """Absent markers become NULL and id lists become arrays of text ids.

    A keyword or list is absent when it is SQL NULL or exactly `null`; a click
    or product id is absent when it is -1 (0 and other negatives are real).
    Present lists split on commas with empty entries dropped; entries stay
    untrimmed text and repeats are kept.  Keywords are never trimmed.
    """
    replaced = {
        "search_keyword": F.when(~absent_text("search_keyword"), F.col("search_keyword")),
        "click_category_id": F.nullif(F.col("click_category_id"), F.lit(NO_CLICK)),
        "click_product_id": F.nullif(F.col("click_product_id"), F.lit(NO_CLICK)),
        **{name: id_list(name) for name in LIST_FIELDS},
    }
    return raw.withColumns(replaced)


DECODE_ACTIONS_COLUMNS = (
    "seq", "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
)


def classify_actions(raw: DataFrame) -> DataFrame:
    """Adds `action`: click, order, pay or other, one per row."""
    return raw.withColumn("action", action_kind())


def category_events(raw: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One `(category_id, action)` row per click and per order or pay list entry.

    A click gives its category id in decimal; an order row one row per entry of
    its order list; a pay row one row per entry of its pay list.  Other rows
    give nothing.  One `explode` over the array the row's kind selects, so a
    row is expanded once; columns in `keep` are carried along.
    """
    kind = action_kind()
    categories = (
        F.when(kind == CLICK, F.array(F.col("click_category_id").cast("string")))
        .when(kind == ORDER, id_list("order_category_ids"))
        .when(kind == PAY, id_list("pay_category_ids"))
    )
    return raw.select(
        *keep,
        F.explode(categories).alias("category_id"),
        kind.alias("action"),
    )


# DuckDB statements over the same tables; they state what the operators return.
def category_events_cte(source: str = "visit_actions") -> str:
    """DuckDB CTEs `kinds` and `category_events` over a table of action rows."""
    return """
kinds AS (
  SELECT *,
    CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay'
         ELSE 'other' END AS action
  FROM {source}
),
category_events AS (
  SELECT seq, date, city_id, CAST(click_category_id AS VARCHAR) AS category_id, action FROM kinds WHERE action = 'click'
  UNION ALL
  SELECT seq, date, city_id, e AS category_id, action
  FROM (SELECT seq, date, city_id, action, unnest(string_split(order_category_ids, ',')) AS e FROM kinds WHERE action = 'order')
  WHERE e <> ''
  UNION ALL
  SELECT seq, date, city_id, e AS category_id, action
  FROM (SELECT seq, date, city_id, action, unnest(string_split(pay_category_ids, ',')) AS e FROM kinds WHERE action = 'pay')
  WHERE e <> ''
)
""".replace("{source}", source)


CATEGORY_EVENTS_CTE = category_events_cte()

CLASSIFY_ACTIONS_SQL = "WITH " + CATEGORY_EVENTS_CTE + " SELECT seq, action FROM kinds"

CATEGORY_EVENTS_SQL = "WITH " + CATEGORY_EVENTS_CTE + " SELECT seq, category_id, action FROM category_events"

DECODE_ACTIONS_SQL = """
SELECT seq, date, user_id, session_id, page_id, action_time,
  CASE WHEN search_keyword = 'null' THEN NULL ELSE search_keyword END AS search_keyword,
  CASE WHEN click_category_id = -1 THEN NULL ELSE click_category_id END AS click_category_id,
  CASE WHEN click_product_id = -1 THEN NULL ELSE click_product_id END AS click_product_id,
  CASE WHEN order_category_ids = 'null' THEN NULL
       ELSE list_filter(string_split(order_category_ids, ','), lambda x: x <> '') END AS order_category_ids,
  CASE WHEN order_product_ids = 'null' THEN NULL
       ELSE list_filter(string_split(order_product_ids, ','), lambda x: x <> '') END AS order_product_ids,
  CASE WHEN pay_category_ids = 'null' THEN NULL
       ELSE list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END AS pay_category_ids,
  CASE WHEN pay_product_ids = 'null' THEN NULL
       ELSE list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') END AS pay_product_ids,
  city_id
FROM visit_actions
"""
