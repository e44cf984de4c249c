"""Rising and falling categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, calendar_date

WEEK = 7


def category_trends(actions: DataFrame) -> DataFrame:
    """Per category and day, its clicks, those of the week before, and their ratio (1: no change).

    Days are those of `action_time`; rows without a calendar date are left out.
    There is a row for each day of the log on which the category has clicks on the
    day or in the week before.  The ratio is NULL after a week without clicks and in
    the log's first week.  After one count per category and day, all tables are small.
    """
    click = F.when(F.col("click_category_id") != NO_CLICK, F.col("click_category_id"))
    dated = actions.select(click.alias("category_id"), calendar_date(F.substring("action_time", 1, 10)).alias("day"))
    counts = dated.where("day IS NOT NULL").groupBy("category_id", "day").agg(F.count("*").alias("clicks"))
    days = counts.groupBy("day").agg(F.lit(True).alias("logged"))
    clicked = counts.where("category_id IS NOT NULL")
    # A day's clicks count on the day itself and in the week after it.
    spread = clicked.select("category_id", "clicks", F.posexplode(
        F.sequence("day", F.date_add("day", WEEK))).alias("later", "day"))
    weeks = spread.groupBy("category_id", "day").agg(
        F.sum(F.when(F.col("later") == 0, F.col("clicks")).otherwise(0)).alias("clicks"),
        F.sum(F.when(F.col("later") > 0, F.col("clicks")).otherwise(0)).alias("week_before"))
    start = F.min("day").over(Window.partitionBy())
    # One row per day.
    known = F.broadcast(days.select("day", (F.datediff("day", start) >= WEEK).alias("whole_week")))
    return weeks.join(known, "day").select(
        "category_id", "day", "clicks", "week_before",
        F.when(F.col("whole_week"), F.try_divide(WEEK * F.col("clicks"), F.col("week_before"))).alias("ratio"))


CATEGORY_TRENDS_SQL = """
WITH dated AS (
  SELECT click_category_id AS category_id, TRY_CAST(substr(action_time, 1, 10) AS DATE) AS day FROM visit_actions
  WHERE regexp_full_match(substr(action_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), days AS (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL),
clicks AS (SELECT * FROM dated WHERE category_id <> -1 AND day IS NOT NULL)
SELECT c.category_id, d.day, count(*) FILTER (WHERE c.day = d.day) AS clicks, count(*) FILTER (WHERE c.day < d.day) AS week_before,
  CASE WHEN d.day >= (SELECT min(day) FROM days) + 7 AND count(*) FILTER (WHERE c.day < d.day) > 0
       THEN 7 * count(*) FILTER (WHERE c.day = d.day) / count(*) FILTER (WHERE c.day < d.day) END AS ratio
FROM days d JOIN clicks c ON c.day BETWEEN d.day - 7 AND d.day GROUP BY 1, 2
"""
