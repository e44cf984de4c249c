"""How many of the users first seen on a day come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.fields import calendar_date


def user_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Per first day and number of days since, the users active again.

    A user is active on the calendar days of their rows' `action_time`; rows
    without a calendar date are left out.  A user's days are one small set, so
    each user is one row after a single shuffle, however many actions they have.
    """
    active = actions.select("user_id", calendar_date(F.substring("action_time", 1, 10)).alias("day")).where("day IS NOT NULL")
    users = active.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    first = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = first.groupBy("cohort_day", F.datediff("day", "cohort_day").cast("bigint").alias("days_later")).agg(
        F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select(
        "cohort_day", "days_later", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention"))


USER_RETENTION_COHORTS_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, TRY_CAST(substr(action_time, 1, 10) AS DATE) AS day FROM visit_actions
  WHERE regexp_full_match(substr(action_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), users AS (SELECT user_id, min(day) AS cohort_day FROM days WHERE day IS NOT NULL GROUP BY 1)
SELECT cohort_day, day - cohort_day AS days_later,
  any_value(n) AS cohort_users, count(*) AS active_users, count(*) / any_value(n) AS retention
FROM days JOIN users USING (user_id) JOIN (SELECT cohort_day, count(*) AS n FROM users GROUP BY 1) USING (cohort_day)
WHERE day IS NOT NULL GROUP BY 1, 2
"""
