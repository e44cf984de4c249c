"""Page traffic: where sessions start, and when pages are busy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_entry_pages(actions: DataFrame) -> DataFrame:
    """The page of each session's first row (least action time, then seq).

    A grouped `min_by`, combined partially in every task, so even a session
    with a large share of the log reaches the shuffle as one row per task.
    """
    return actions.groupBy("session_id").agg(
        F.min_by("page_id", F.struct("action_time", "seq")).alias("page_id")
    )


def page_entry_rates(actions: DataFrame) -> DataFrame:
    """Per page: sessions that start on it and their share of all sessions."""
    entries = session_entry_pages(actions).groupBy("page_id").agg(F.count("*").alias("entries"))
    total = entries.agg(F.sum("entries").alias("total"))
    return entries.join(F.broadcast(total)).select(  # one row
        "page_id", "entries", (F.col("entries") / F.col("total")).alias("entry_share"))


def hourly_page_views(actions: DataFrame) -> DataFrame:
    """Rows per page and hour of day (0-23) of `action_time`."""
    hour = F.substring("action_time", 12, 2).try_cast("bigint")
    return actions.groupBy("page_id", hour.alias("hour")).agg(F.count("*").alias("views"))


PAGE_ENTRY_RATES_SQL = """
WITH firsts AS (
  SELECT page_id FROM (
    SELECT page_id, row_number() OVER (PARTITION BY session_id ORDER BY action_time, seq) AS step
    FROM visit_actions
  ) WHERE step = 1
)
SELECT page_id, count(*) AS entries, count(*) / sum(count(*)) OVER () AS entry_share
FROM firsts GROUP BY page_id
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT page_id, TRY_CAST(substr(action_time, 12, 2) AS BIGINT) AS hour, count(*) AS views
FROM visit_actions GROUP BY 1, 2
"""
