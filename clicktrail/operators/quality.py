"""Data-quality reports over the typed action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_rows_by_date(raw: DataFrame) -> DataFrame:
    """Per log date: rows, rows logged after the day they happened, and the
    largest delay in calendar days (0 when none is late)."""
    action_day = F.substring("action_time", 1, 10)
    late = action_day < F.col("date")
    # `try_to_date`: a malformed date text gives no delay instead of failing the job.
    delay = F.datediff(F.try_to_date(F.col("date")), F.try_to_date(action_day))
    return raw.groupBy("date").agg(
        F.count("*").alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("bigint").alias("max_days_late"),
    )


LATE_ROWS_BY_DATE_SQL = """
SELECT date, count(*) AS total_rows,
  count(*) FILTER (WHERE substr(action_time, 1, 10) < date) AS late_rows,
  coalesce(max(CASE WHEN substr(action_time, 1, 10) < date
           THEN date_diff('day', CAST(substr(action_time, 1, 10) AS DATE), CAST(date AS DATE)) END), 0) AS max_days_late
FROM visit_actions GROUP BY date
"""
