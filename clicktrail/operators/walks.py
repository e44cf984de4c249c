"""Page paths that many sessions walk."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.paths import MINUTE_CHARS
from clicktrail.runtime import work_folder

SHORTEST, LONGEST = 3, 8
MIN_SHARE = 0.01


def following_pages(actions: DataFrame, length: int, chunk_chars: int = MINUTE_CHARS) -> DataFrame:
    """Every row's page and those of the rows after it in its session, `length` at most: session, pages.

    Rows look ahead within their session's minute.  At its end they go on with the
    first pages of the minutes after it, from a table of one row per minute.
    """
    rows = actions.select(
        F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit("")).alias("session"),
        F.coalesce(F.substring("action_time", 1, chunk_chars), F.lit("")).alias("chunk"), "action_time", "seq", "page_id")
    in_chunk = Window.partitionBy("session", "chunk").orderBy("action_time", "seq")
    ahead = rows.select(
        "session", "chunk", F.row_number().over(in_chunk).alias("place"),
        F.collect_list("page_id").over(in_chunk.rowsBetween(0, length - 1)).alias("pages"))
    opening = ahead.groupBy("session", "chunk").agg(F.max(F.when(F.col("place") == 1, F.col("pages"))).alias("opening"))
    # A chunk has a row at least, so `length` - 1 of them hold all that can follow.
    next_chunks = Window.partitionBy("session").orderBy("chunk").rowsBetween(1, length - 1)
    later = opening.select("session", "chunk", F.flatten(F.collect_list("opening").over(next_chunks)).alias("later"))
    return ahead.join(later, ["session", "chunk"]).select(
        "session", F.slice(F.concat("pages", "later"), 1, length).alias("pages"))


def frequent_page_paths(actions: DataFrame, min_share: float = MIN_SHARE, shortest: int = SHORTEST,
                        longest: int = LONGEST) -> DataFrame:
    """Paths of adjacent pages that at least `min_share` of all sessions contain: path, pages, sessions, share.

    A frequent path has frequent parts, so paths are counted by length, each length
    only where both parts that are one page shorter are frequent.  There are at most
    (mean paths of a session) / `min_share` frequent ones of a length, whatever the
    size of the log, so they are sent to every task.
    """
    spark = actions.sparkSession
    folder = work_folder(spark, "page-paths")
    walks_path = os.path.join(folder, "walks")
    following_pages(actions, longest).write.parquet(walks_path)
    walks = spark.read.parquet(walks_path)
    total = walks.select("session").distinct().count()
    found = []
    for length in range(shortest, longest + 1):
        walked = walks.where(F.size("pages") >= length).select("session", F.slice("pages", 1, length).alias("path"))
        if found:
            known = F.broadcast(found[-1].select(F.col("path").alias("part")))
            walked = walked.join(known, F.slice("path", 1, length - 1) == F.col("part"), "left_semi").join(
                known, F.slice("path", 2, length - 1) == F.col("part"), "left_semi")
        counts = walked.distinct().groupBy("path").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= min_share * total)
        path = os.path.join(folder, f"length={length}")
        counts.write.parquet(path)
        found.append(spark.read.parquet(path))
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every.select(
        F.array_join(F.col("path").cast("array<string>"), "->").alias("path"), F.size("path").cast("bigint").alias("pages"),
        "sessions", (F.col("sessions") / F.lit(total)).alias("share"))


FREQUENT_PAGE_PATHS_SQL = """
WITH sessions AS (
  SELECT session_id, list(page_id ORDER BY action_time, seq) AS pages FROM visit_actions GROUP BY 1
), paths AS (
  SELECT DISTINCT session_id, pages[i:i + n - 1] AS path
  FROM (SELECT session_id, pages, unnest(range(1, len(pages) + 1)) AS i FROM sessions), range(3, 9) lengths(n)
  WHERE i + n - 1 <= len(pages)
)
SELECT array_to_string(path, '->') AS path, len(path) AS pages, count(*) AS sessions,
  count(*) / (SELECT count(*) FROM sessions) AS share
FROM paths GROUP BY paths.path HAVING count(*) >= 0.01 * (SELECT count(*) FROM sessions)
"""
