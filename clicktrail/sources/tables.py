"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads, each one Parquet file or folder named `<table>.parquet`.
VISIT_ACTIONS = "visit_actions"
ACTION_LOG_LINES = "action_log_lines"
CLEAN_LOG_LINES = "clean_log_lines"
PAGE_FUNNELS = "page_funnels"
TRACKED_CATEGORIES = "tracked_categories"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of `data_dir` as a lazy DataFrame; filters and column choices
    reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VISIT_ACTIONS)


def action_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTION_LOG_LINES)


def page_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGE_FUNNELS)


def tracked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKED_CATEGORIES)
