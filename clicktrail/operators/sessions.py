"""Clicks per session and the per-category session rankings built on them.

Only clicks count towards a session: a row whose click category is not -1.
A session is every row sharing `session_id`, whatever its user or date.
Counting happens per `(category, session)` with a partial aggregate in every
task, so a session holding a large share of the log is reduced to one row per
category before anything is shuffled; the ranking then keeps at most `n`
sessions per category on both sides of its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, strict_long
from clicktrail.operators.ranking import top_n, top_n_per_group

def session_order() -> tuple:
    """Most clicks first, then session id ascending by code point."""
    return (F.desc("click_count"), F.asc("session_id"))


def clicks(raw: DataFrame) -> DataFrame:
    """The click rows of the log (category 0 is a real category)."""
    return raw.where(F.col("click_category_id") != F.lit(NO_CLICK))


def category_clicks(raw: DataFrame, category_id: int) -> DataFrame:
    """All click rows on one category, repeated rows kept."""
    return raw.where(F.col("click_category_id") == F.lit(category_id)).select(
        "seq", "session_id", "user_id", "page_id", "action_time", "click_product_id"
    )


def matched_categories(categories: DataFrame, text_col: str = "category_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Category ids given as text, as the BIGINT click categories they match.

    A text matches when it is an optional sign and ASCII digits, no blanks, with
    a value other than -1 (`07` matches 7); any other text matches nothing and
    raises no error.  Texts of equal value count once.
    """
    value = strict_long(text_col)
    return (
        categories.select(*keep, value.alias("category_id"))
        .where(F.col("category_id").isNotNull() & (F.col("category_id") != F.lit(NO_CLICK)))
        .distinct()
    )


def clicks_in_categories(raw: DataFrame, categories: DataFrame, bounded: bool = False) -> DataFrame:
    """Click rows whose category is one of `categories` (text ids, see
    `matched_categories`); each row once however many texts match it.

    With `bounded` (the caller knows the list is short, such as a top-n
    result) the list is broadcast as the build side of the semi join.
    Otherwise Spark picks the join from the list's measured size.
    """
    wanted = matched_categories(categories)
    if bounded:
        wanted = F.broadcast(wanted)
    return clicks(raw).join(wanted, F.col("click_category_id") == wanted["category_id"], "left_semi")


def category_session_clicks(click_rows: DataFrame) -> DataFrame:
    """Click rows per `(category_id, session_id)` as `click_count`."""
    return click_rows.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count("*").alias("click_count")
    )


def rank_sessions(counts: DataFrame, n: int = 10, by: tuple[str, ...] = ("category_id",)) -> DataFrame:
    """The `n` sessions with the most clicks in each group of `by`, ties by
    session id ascending; ranks 1..n, never shared."""
    ranked = top_n_per_group(counts, by, session_order(), n)
    return ranked.select(*by, "rank", "session_id", "click_count")


def top_sessions_per_category(raw: DataFrame, categories: DataFrame, n: int = 10, bounded: bool = False) -> DataFrame:
    """For each listed category, the `n` sessions that clicked it most.

    Categories without clicks have no rows.  Any number of categories is
    ranked; `bounded` is passed on to `clicks_in_categories`.
    """
    return rank_sessions(category_session_clicks(clicks_in_categories(raw, categories, bounded)), n)


def top_sessions_every_category(raw: DataFrame, n: int = 10) -> DataFrame:
    """For every clicked category, the `n` sessions that clicked it most."""
    return rank_sessions(category_session_clicks(clicks(raw)), n)


def top_sessions_for_category(raw: DataFrame, category_id: int, n: int = 10) -> DataFrame:
    """The `n` sessions that clicked one category most: a filter the Parquet scan
    applies, one aggregate and a global top-n."""
    counts = category_session_clicks(raw.where(F.col("click_category_id") == F.lit(category_id)))
    return top_n(counts, session_order(), n).select("category_id", "rank", "session_id", "click_count")


def top_sessions_for_lists(raw: DataFrame, lists: DataFrame, n: int = 10) -> DataFrame:
    """For each named list of category texts, the `n` sessions that clicked each
    listed category most.

    Every matched category is ranked once, however many lists name it, and the
    at most `n` rows per category are then fanned out to the lists.
    """
    listed = matched_categories(lists, keep=("list_name",))
    ranked = top_sessions_per_category(raw, listed.select(F.col("category_id").cast("string")), n)
    return ranked.join(listed, "category_id").select(
        "list_name", "category_id", "rank", "session_id", "click_count"
    )


def ranked_session_lists(ranked: DataFrame) -> DataFrame:
    """Each category's ranked sessions nested into one list, ordered by rank.

    Applied to a ranking, so every list holds at most `n` elements.
    """
    element = F.struct("rank", "session_id", "click_count")
    return ranked.groupBy("category_id").agg(F.sort_array(F.collect_list(element)).alias("sessions"))


def session_sizes(raw: DataFrame) -> DataFrame:
    """Per session: rows, distinct users, first and last action time (as text)."""
    return raw.groupBy("session_id").agg(
        F.count("*").alias("actions"),
        F.countDistinct("user_id").alias("users"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )


CLICKS_CTE = """
clicks AS (SELECT * FROM visit_actions WHERE click_category_id <> -1),
category_session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
)
"""

CATEGORY_CLICKS_SQL = """
SELECT seq, session_id, user_id, page_id, action_time, click_product_id
FROM visit_actions WHERE click_category_id = 1
"""

CATEGORY_SESSION_CLICKS_SQL = "WITH " + CLICKS_CTE + " SELECT * FROM category_session_clicks"

MATCHED_TEXT_SQL = """
CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END
"""

CLICKS_IN_CATEGORIES_SQL = """
WITH wanted AS (
  SELECT DISTINCT """ + MATCHED_TEXT_SQL.format(col="category_id") + """ AS category_id
  FROM tracked_categories WHERE list_name = 'odd_inputs'
)
SELECT seq, session_id, click_category_id FROM visit_actions
WHERE click_category_id <> -1
  AND click_category_id IN (SELECT category_id FROM wanted WHERE category_id IS NOT NULL AND category_id <> -1)
"""

SESSION_RANK_SQL = """
SELECT * FROM (
  SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank,
    session_id, click_count
  FROM category_session_clicks {where}
) WHERE rank <= 10
"""

TOP_SESSIONS_EVERY_CATEGORY_SQL = "WITH " + CLICKS_CTE + SESSION_RANK_SQL.format(where="")

TOP_SESSIONS_FOR_CATEGORY_SQL = "WITH " + CLICKS_CTE + SESSION_RANK_SQL.format(where="WHERE category_id = 1")

TOP_SESSIONS_FOR_TRACKED_CATEGORIES_SQL = "WITH " + CLICKS_CTE + """,
listed AS (
  SELECT DISTINCT list_name, """ + MATCHED_TEXT_SQL.format(col="category_id") + """ AS category_id
  FROM tracked_categories
)
SELECT l.list_name, r.category_id, r.rank, r.session_id, r.click_count
FROM (""" + SESSION_RANK_SQL.format(where="") + """) r
JOIN listed l ON l.category_id = r.category_id
WHERE l.category_id <> -1
"""

SESSION_SIZES_SQL = """
SELECT session_id, count(*) AS actions, count(DISTINCT user_id) AS users,
  min(action_time) AS first_time, max(action_time) AS last_time
FROM visit_actions GROUP BY session_id
"""


def top_sessions_per_category_sql(source: str = "visit_actions") -> str:
    """DuckDB statement: the ten sessions of each of the ten leading categories."""
    from clicktrail.operators.categories import TOP_CATEGORY_IDS_CTE, category_metrics_cte

    return "WITH " + category_metrics_cte(source) + ", " + TOP_CATEGORY_IDS_CTE + """,
matched AS (
  SELECT DISTINCT """ + MATCHED_TEXT_SQL.format(col="category_id") + """ AS category_id FROM top_category_ids
),
clicks AS (SELECT * FROM """ + source + """ WHERE click_category_id <> -1),
category_session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
)
""" + SESSION_RANK_SQL.format(
        where="WHERE category_id IN (SELECT category_id FROM matched WHERE category_id IS NOT NULL AND category_id <> -1)"
    )


TOP_SESSIONS_PER_CATEGORY_SQL = top_sessions_per_category_sql()

RANKED_SESSION_LISTS_SQL = """
SELECT category_id,
  list({'rank': rank, 'session_id': session_id, 'click_count': click_count} ORDER BY rank) AS sessions
FROM (""" + TOP_SESSIONS_PER_CATEGORY_SQL + """) GROUP BY category_id
"""
