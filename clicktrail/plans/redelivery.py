"""Loading a log in which some files were delivered again.

A redelivered file has the name of the first delivery and `.retry` behind it,
once for each further delivery.  Of each line only the latest delivery counts:
where it is malformed, no earlier one takes its place.  Valid lines go to the
action table, malformed ones to the quarantine, and replaced ones are kept
apart, so that every delivered line can be found again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.plans.ingest import PARTITION_COLUMN, accepted_rows, ingest_rows, quarantined_rows
from clicktrail.schema import ACTION_FIELDS

REPLACED = "replaced"
RETRY_ENDINGS = r"(\.retry)+\z"


def log_file(file_name: str = "file_name") -> Column:
    """The name under which a file was delivered first."""
    return F.regexp_replace(file_name, RETRY_ENDINGS, "")


@dataclass(frozen=True)
class DeduplicatedLog:
    """The tables read back: valid lines, malformed lines, and per delivered file
    how many of its lines a later delivery replaced."""

    actions: DataFrame
    quarantine: DataFrame
    replaced: DataFrame


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """All lines with their `log_file` and whether a later delivery has replaced them.

    The latest delivery is the last to arrive; of files that arrived together, the
    one with the greatest name.  A copy of a row in the table counts once.
    """
    named = lines.withColumn("log_file", log_file())
    latest_first = Window.partitionBy("log_file", "line_no").orderBy(F.desc("arrived_at"), F.desc("file_name"))
    ranked = named.withColumns({
        "delivery": F.dense_rank().over(latest_first), "nth": F.row_number().over(latest_first),
        "before": F.lag("file_name").over(latest_first)})
    return ranked.where((F.col("nth") == 1) | ~F.col("file_name").eqNullSafe(F.col("before"))).select(
        *named.columns, (F.col("nth") > 1).alias(REPLACED))


def deduplicated_action_log_job(lines: DataFrame, out_dir: str) -> DeduplicatedLog:
    """Writes every line of the log once, below `out_dir`, in one pass."""
    path = os.path.join(out_dir, "lines")
    rows = ingest_rows(latest_deliveries(lines), keep=("log_file", REPLACED))
    rows = rows.withColumn("status", F.when(F.col(REPLACED), F.lit(REPLACED)).otherwise(F.col("status"))).drop(REPLACED)
    rows.hint("rebalance", "status", PARTITION_COLUMN).write.mode("overwrite").partitionBy("status", PARTITION_COLUMN).parquet(path)
    written = lines.sparkSession.read.schema(rows.schema).parquet(path)
    replaced = written.where(F.col("status") == REPLACED).groupBy("file_name").agg(F.count("*").alias("replaced_lines"))
    return DeduplicatedLog(accepted_rows(written).select("log_file", "line_no", *ACTION_FIELDS), quarantined_rows(written), replaced)


def deduplicated_lines_sql() -> str:
    """DuckDB statement of the action table over `action_log_lines`."""
    from clicktrail.sources.log_lines import VALIDATED_LINES_CTE

    latest = """latest AS (
  SELECT DISTINCT ON (log_file, line_no) * FROM (
    SELECT *, regexp_replace(file_name, '(\\.retry)+$', '') AS log_file FROM action_log_lines)
  ORDER BY log_file, line_no, arrived_at DESC, file_name DESC
), log_lines AS (SELECT * REPLACE (log_file AS file_name) FROM latest),"""
    validated = VALIDATED_LINES_CTE.replace("FROM action_log_lines", "FROM log_lines")
    return f"WITH {latest} {validated} SELECT * RENAME (file_name AS log_file) FROM valid_actions"


DEDUPLICATED_ACTION_LOG_SQL = deduplicated_lines_sql()
