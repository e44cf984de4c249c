"""Delivered log files read straight from text, as a lines table.

`read_text_log` turns a folder of `_`-separated text log files into the same
`(file_name, line_no, line, arrived_at)` table the ingest jobs take, so a
shop can point the jobs at the files as they land.

Only `\\n` ends a line, so a stray carriage return stays part of the line (and
makes it malformed) instead of being dropped silently.  Spark's line reader
removes a UTF-8 byte-order mark at the very start of a file; every other byte
of a line is kept.  Line numbers are exact
and found without sending a whole file to one task: Spark reads each file in
splits, the lines of each split are counted (one small row per split), the
counts are summed per file in split order to give each split's first line
number, and each line adds its position inside its split.  A split's lines
are contiguous and in file order within one task, so that position is the
difference of the row ids Spark assigns while reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under `path`: file name, 1-based line number,
    exact text and the file's modification time as its arrival time."""
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "_split").agg(
        F.count("*").alias("_lines"), F.min("_row").alias("_first_row")
    )
    in_file = Window.partitionBy("file_name").orderBy("_split")
    splits = splits.withColumn(
        "_offset",
        F.coalesce(F.sum("_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = lines.join(splits.select("file_name", "_split", "_first_row", "_offset"), ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
        "arrived_at",
    )
