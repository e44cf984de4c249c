"""Streaming readers with their schemas declared up front (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schema import ACTIONS, LOG_LINES


def action_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed action rows arriving as Parquet files under `path`."""
    reader = spark.readStream.schema(ACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def log_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered log lines `(file_name, line_no, line, arrived_at)` arriving as Parquet files."""
    reader = spark.readStream.schema(LOG_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
