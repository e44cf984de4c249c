"""Batch ingest of the raw log into a typed action table with a quarantine.

Valid lines go to an action table partitioned by their log date; malformed
lines go, with their file name, line number, text and reason, to a quarantine
table.  Both come from one pass: every line is classified in one projection
and the result is written once, partitioned by status, so the action table is
the `status=accepted` folder and the quarantine the `status=quarantined` one.
Together they cover every input line exactly once, which the ingest checks
before it returns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clicktrail.functions.fields import calendar_date
from clicktrail.sources.log_lines import ACCEPTED, PARSED_COLUMNS, QUARANTINED, classify_lines

# Partition column of the action table: the log date field without a byte-order
# mark.  A valid line may hold any text there, too long or odd for a folder name,
# so lines without a calendar date share one folder; `date` keeps the exact text.
PARTITION_COLUMN = "log_date"
NO_DATE = "other"

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


@dataclass(frozen=True)
class IngestResult:
    """The tables read back, and how many lines each has; either may be empty."""

    actions: DataFrame
    quarantine: DataFrame
    accepted: int
    quarantined: int
    lines: int


def order_key() -> Column:
    """Orders rows with equal action time by their place in the log."""
    return F.struct("file_name", "line_no")


def ingest_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All lines classified, with `seq` (file, line), the partition value and the columns in `keep`."""
    log_date = F.replace("date", F.lit("\ufeff"), F.lit(""))
    rows = classify_lines(lines, keep).withColumns({"seq": order_key(), PARTITION_COLUMN: log_date})
    folder = F.when(calendar_date(PARTITION_COLUMN).isNotNull(), F.col(PARTITION_COLUMN)).otherwise(F.lit(NO_DATE))
    return rows.withColumn(PARTITION_COLUMN, F.when(F.col("status") == ACCEPTED, folder))


def typed_rows(lines: DataFrame) -> DataFrame:
    """The valid lines only, as typed rows with `seq` and the partition value."""
    return ingest_rows(lines).where(F.col("status") == ACCEPTED).drop("status", "reason", "line")


def write_ingest(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes all classified lines to `path`, partitioned by status and log date.

    Lines of one folder are gathered before the write, in partitions of even
    size, so a date makes as many files as its data needs.
    """
    rows = ingest_rows(lines).hint("rebalance", "status", PARTITION_COLUMN)
    rows.write.mode(mode).partitionBy("status", PARTITION_COLUMN).parquet(path)


def accepted_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("status") == ACCEPTED).drop("status", "reason", "line")


def quarantined_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("status") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def written_rows(lines: DataFrame, path: str) -> DataFrame:
    """What `write_ingest` wrote, with its schema declared: a log without lines leaves no file to infer it from."""
    return lines.sparkSession.read.schema(ingest_rows(lines).schema).parquet(path)


def ingest_action_log(lines: DataFrame, out_dir: str) -> IngestResult:
    """Loads all lines below `out_dir`: the action table at
    `out_dir/lines/status=accepted`, the quarantine at
    `out_dir/lines/status=quarantined`; raises if together they miss a line."""
    path = os.path.join(out_dir, "lines")
    seen = Observation("lines read")
    write_ingest(lines.observe(seen, F.count(F.lit(1)).alias("lines")), path)
    written = written_rows(lines, path)
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}
    accepted, quarantined = counts.get(ACCEPTED, 0), counts.get(QUARANTINED, 0)
    # Spark may drop the observed plan of an empty log, so an empty result is checked by a count.
    total = seen.get["lines"] if accepted + quarantined else lines.count()
    if accepted + quarantined != total:
        raise RuntimeError(f"ingest lost lines: {accepted} accepted + {quarantined} quarantined != {total}")
    return IngestResult(accepted_rows(written).drop(PARTITION_COLUMN), quarantined_rows(written), accepted, quarantined, total)


def ingested_rows(result: IngestResult) -> DataFrame:
    return result.actions.select(*PARSED_COLUMNS)
