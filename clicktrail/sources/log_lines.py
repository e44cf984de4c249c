"""The raw action log: delivered `_`-separated lines and their typed parse.

A line is split on every `_`, with no quoting and no header.  It is valid when
it has at least 13 fields and the five integer fields (user, page, click
category, click product, city) are each an optional sign and ASCII digits
within the signed 64-bit range; fields after the 13th are ignored.  Every
other line, blank ones included, is malformed.  Text fields stay exactly as
written: blanks, byte-order marks and the text `null` are kept.

The lines arrive as a table of `(file_name, line_no, line, arrived_at)`, one
row per line of each delivered file, so every parsed row can be traced back
to its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.fields import strict_long
from clicktrail.operators.ranking import totals_before
from clicktrail.schema import ACTION_FIELDS, INTEGER_FIELDS

FIELD_COUNT = len(ACTION_FIELDS)

# About 100 MB of file names and offsets.
FEW_FILES = 1_000_000

# Reason given to a line with fewer than 13 fields.
TOO_FEW_FIELDS = "fields"


def line_fields(line: str | Column = "line") -> Column:
    """The fields of a line, split on every `_`, trailing empty fields kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, "_", -1)


def failure_reason() -> Column:
    """The first reason a line with `_parts` and integer values fails, or NULL
    for a valid line: `fields` for fewer than 13 fields, else the name of the
    first integer field (in log order) that is not a strict 64-bit integer."""
    reason = F.when(F.size("_parts") < FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
    for _, name in sorted(INTEGER_FIELDS.items()):
        reason = reason.when(F.col(f"_{name}").isNull(), F.lit(name))
    return reason


def typed_fields() -> list[Column]:
    """The 13 fields of a line from `validated_lines`, integers as BIGINT, text as written."""
    return [
        (F.col(f"_{name}") if position in INTEGER_FIELDS else F.get("_parts", F.lit(position))).alias(name)
        for position, name in enumerate(ACTION_FIELDS)
    ]


def validated_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines with their split fields (`_parts`), the value of each integer
    field (`_user_id` and so on, NULL if the text isn't one) and failure `reason`.

    Each step is a projection of its own, so that Spark splits a line and
    checks an integer once, however many columns use them.
    """
    split = lines.withColumn("_parts", line_fields(line_col))
    values = {f"_{name}": strict_long(F.get("_parts", F.lit(position))) for position, name in INTEGER_FIELDS.items()}
    return split.withColumns(values).withColumn("reason", failure_reason())


ACCEPTED, QUARANTINED = "accepted", "quarantined"


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its `status` (accepted or quarantined), its `reason`, its
    typed fields, and its text when quarantined.

    No line is filtered out; writers partition the result by `status` to fill
    the action table and the quarantine in a single pass.
    """
    reason = F.col("reason")
    return validated_lines(lines).select(
        "file_name",
        "line_no",
        *keep,
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        reason,
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        *typed_fields(),
    )


def read_log_lines(lines: DataFrame, few_files: int = FEW_FILES) -> DataFrame:
    """Every line as `value`, untouched, with `seq`: a unique BIGINT position
    that increases with `file_name` (by code point) and then `line_no`.

    A file's positions follow those of the files before it.  Up to `few_files`
    files, their offsets are sent to every task and no line moves; beyond that
    lines and offsets meet by shuffle.
    """
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("last"))
    offsets = totals_before(files, "file_name", "last", "offset").select("file_name", "offset").checkpoint()
    if offsets.count() <= few_files:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, "file_name").select(
        "file_name", "line_no", F.col("line").alias("value"), (F.col("offset") + F.col("line_no")).alias("seq"))


PARSED_COLUMNS = ("file_name", "line_no", *ACTION_FIELDS)


def parse_actions(lines: DataFrame) -> DataFrame:
    """All lines as typed rows, failing the whole job on a malformed line.

    The check is a filter, so it runs on every line even when later steps read
    only a few fields (column pruning cannot drop a filter).  The error names
    the file, line number and reason of the first malformed line a task meets.
    """
    checked = validated_lines(lines)
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed log line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(" ("),
                F.col("reason"),
                F.lit(")"),
            )
        )
    )
    return checked.where(guard).select("file_name", "line_no", *typed_fields())


def valid_actions(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid lines as typed rows; malformed lines are left out."""
    checked = validated_lines(lines)
    return checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *typed_fields(), *keep
    )


def malformed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The malformed lines with their file, number, exact text and reason."""
    checked = validated_lines(lines)
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", *keep)


def malformed_line_reasons(lines: DataFrame) -> DataFrame:
    """Malformed lines per file and first failure reason."""
    return malformed_lines(lines).groupBy("file_name", "reason").agg(F.count("*").alias("lines"))


def ingest_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: its arrival time, its lines and its malformed lines."""
    checked = validated_lines(lines)
    return checked.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )


# DuckDB statements stating the same rules over the `action_log_lines` table.
VALIDATED_LINES_CTE = """
split_lines AS (
  SELECT *, string_split(line, '_') AS parts FROM action_log_lines
),
validated AS (
  SELECT *,
    CASE
      WHEN len(parts) < 13 THEN 'fields'
      WHEN NOT coalesce(regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL, false) THEN 'user_id'
      WHEN NOT coalesce(regexp_full_match(parts[4], '[+-]?[0-9]+') AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL, false) THEN 'page_id'
      WHEN NOT coalesce(regexp_full_match(parts[7], '[+-]?[0-9]+') AND TRY_CAST(parts[7] AS BIGINT) IS NOT NULL, false) THEN 'click_category_id'
      WHEN NOT coalesce(regexp_full_match(parts[8], '[+-]?[0-9]+') AND TRY_CAST(parts[8] AS BIGINT) IS NOT NULL, false) THEN 'click_product_id'
      WHEN NOT coalesce(regexp_full_match(parts[13], '[+-]?[0-9]+') AND TRY_CAST(parts[13] AS BIGINT) IS NOT NULL, false) THEN 'city_id'
    END AS reason
  FROM split_lines
),
valid_actions AS (
  SELECT file_name, line_no,
    parts[1] AS date, CAST(parts[2] AS BIGINT) AS user_id, parts[3] AS session_id,
    CAST(parts[4] AS BIGINT) AS page_id, parts[5] AS action_time, parts[6] AS search_keyword,
    CAST(parts[7] AS BIGINT) AS click_category_id, CAST(parts[8] AS BIGINT) AS click_product_id,
    parts[9] AS order_category_ids, parts[10] AS order_product_ids,
    parts[11] AS pay_category_ids, parts[12] AS pay_product_ids, CAST(parts[13] AS BIGINT) AS city_id
  FROM validated WHERE reason IS NULL
)
"""

MALFORMED_LINES_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT file_name, line_no, line FROM validated WHERE reason IS NOT NULL
"""

MALFORMED_LINE_REASONS_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT file_name, reason, count(*) AS lines FROM validated WHERE reason IS NOT NULL GROUP BY 1, 2
"""

INGEST_QUALITY_BY_FILE_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS malformed
FROM validated GROUP BY file_name
"""

VALID_ACTIONS_SQL = "WITH " + VALIDATED_LINES_CTE + " SELECT * FROM valid_actions"

PARSE_ACTIONS_SQL = VALID_ACTIONS_SQL.replace("action_log_lines", "clean_log_lines")

READ_LOG_LINES_SQL = """
WITH files AS (
  SELECT file_name, coalesce(sum(last) OVER (
    ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT file_name, max(line_no) AS last FROM action_log_lines GROUP BY file_name)
)
SELECT file_name, line_no, line AS value, CAST(before + line_no AS BIGINT) AS seq
FROM action_log_lines JOIN files USING (file_name)
"""
