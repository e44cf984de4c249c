"""From raw log lines to a table of user visits.

Session ids can be shared by users or stay open for weeks, so a visit is defined
by inactivity: it ends where a user's next line comes more than half an hour
later.  One user, such as a crawler, may hold a large share of the log.  So
visits are first found within the hours of a user, and a small table of one row
per user and hour then joins those that go on from one hour to the next.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.fields import calendar_date
from clicktrail.plans.ingest import PARTITION_COLUMN, accepted_rows, ingest_rows, quarantined_rows
from clicktrail.sources.log_lines import ACCEPTED, QUARANTINED

MAX_PAUSE_SECONDS = 30 * 60
UNUSABLE_TIME = "action_time"
HOUR_CHARS = 13


def zoneless_seconds(time: str) -> Column:
    """Seconds since 1970 of a real date and time written `YYYY-MM-DD HH:MM:SS`, every day having 24 hours; else NULL."""
    day = F.unix_date(calendar_date(F.substring(time, 1, 10)))

    def part(start: int) -> Column:
        return F.substring(time, start, 2).try_cast("int")

    written = F.col(time).rlike(r"\A.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(written, day.cast("bigint") * 86400 + part(12) * 3600 + part(15) * 60 + part(18))


def user_visits(actions: DataFrame, max_pause: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """One row per visit of rows with `user_id`, `action_time`, `seq` (their order at equal times) and `page_id`.

    Every `action_time` must be a real date and time.  A pause of exactly
    `max_pause` seconds doesn't end a visit.
    """
    rows = actions.select(
        "user_id", "action_time", "seq", "page_id", zoneless_seconds("action_time").alias("at"),
        F.substring("action_time", 1, HOUR_CHARS).alias("hour"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("action_time", "seq")
    paused = F.coalesce(F.col("at") - F.lag("at").over(in_hour) > max_pause, F.lit(False))
    numbered = rows.withColumn("paused", paused.cast("bigint")).withColumn("part", F.sum("paused").over(in_hour))
    # Parts of visits, still partitioned by user and hour: the rows move no further.
    parts = numbered.groupBy("user_id", "hour", "part").agg(
        F.min(F.struct("action_time", "seq", "at", "page_id")).alias("first"),
        F.max(F.struct("action_time", "seq", "at", "page_id")).alias("last"), F.count("*").alias("actions"))
    by_user = Window.partitionBy("user_id").orderBy("hour", "part")
    opens = F.coalesce(F.col("first.at") - F.lag("last.at").over(by_user) > max_pause, F.lit(True))
    visits = parts.withColumn("opens", opens.cast("bigint")).withColumn("visit_no", F.sum("opens").over(by_user))
    return visits.groupBy("user_id", "visit_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")).select(
        "user_id", "visit_no", F.col("first.action_time").alias("start_time"), F.col("last.action_time").alias("end_time"),
        "actions", F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"))


@dataclass(frozen=True)
class Visits:
    """The visits and the lines that belong to none, read back."""

    visits: DataFrame
    quarantine: DataFrame


def user_visits_job(lines: DataFrame, out_dir: str) -> Visits:
    """Writes the lines of the log, then the visits that they make up, below `out_dir`.

    Malformed lines and those without a usable time go to the quarantine.
    """
    spark = lines.sparkSession
    lines_path, visits_path = os.path.join(out_dir, "lines"), os.path.join(out_dir, "visits")
    usable = zoneless_seconds("action_time").isNotNull()
    rows = ingest_rows(lines.withColumn("text", F.col("line")), keep=("text",))
    unusable = (F.col("status") == ACCEPTED) & ~usable
    rows = rows.withColumns({
        "status": F.when(unusable, F.lit(QUARANTINED)).otherwise(F.col("status")),
        "reason": F.when(unusable, F.lit(UNUSABLE_TIME)).otherwise(F.col("reason")),
        "line": F.when(unusable, F.col("text")).otherwise(F.col("line")),
        PARTITION_COLUMN: F.when(~unusable, F.col(PARTITION_COLUMN)),
    }).drop("text")
    rows.hint("rebalance", "status", PARTITION_COLUMN).write.mode("overwrite").partitionBy("status", PARTITION_COLUMN).parquet(lines_path)
    written = spark.read.schema(rows.schema).parquet(lines_path)
    visits = user_visits(accepted_rows(written))
    visits.write.mode("overwrite").parquet(visits_path)
    return Visits(spark.read.schema(visits.schema).parquet(visits_path), quarantined_rows(written))


def user_visits_sql() -> str:
    """DuckDB statement of the visits over `action_log_lines`."""
    from clicktrail.sources.log_lines import VALIDATED_LINES_CTE

    return "WITH " + VALIDATED_LINES_CTE + f"""
, timed AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS moment FROM valid_actions
  WHERE regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), opened AS (
  SELECT *, coalesce(moment - lag(moment) OVER line_order > INTERVAL {MAX_PAUSE_SECONDS} SECOND, true) AS opens
  FROM timed WHERE moment IS NOT NULL WINDOW line_order AS (PARTITION BY user_id ORDER BY moment, file_name, line_no)
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY moment, file_name, line_no) AS visit_no FROM opened
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS actions,
  first(page_id ORDER BY moment, file_name, line_no) AS entry_page, last(page_id ORDER BY moment, file_name, line_no) AS exit_page
FROM numbered GROUP BY user_id, visit_no
"""


USER_VISITS_SQL = user_visits_sql()
