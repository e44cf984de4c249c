"""The physical plans have the shape the reports are designed for."""

from __future__ import annotations

import pytest

from clicktrail.plans import reports
from clicktrail.plans.ingest import ingest_rows
from clicktrail.schema import INTEGER_FIELDS

from .conftest import data_dir
from .logs import golden_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "name",
    ["top_categories", "top_sessions_per_category", "page_conversion", "page_conversion_per_funnel",
     "session_steps", "malformed_line_reasons"],
)
def test_no_python_in_batch_plans(no_aqe, name):
    text = plan(getattr(reports, name)(no_aqe, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_categories_scans_once_and_only_needed_columns(no_aqe):
    text = plan(reports.top_categories(no_aqe, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in text
    assert "TakeOrderedAndProject" in text


def test_top_sessions_limit_runs_before_and_after_the_shuffle(no_aqe):
    text = plan(reports.top_sessions_per_category(no_aqe, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_single_category_filter_reaches_the_scan(no_aqe):
    text = plan(reports.top_sessions_for_category(no_aqe, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(click_category_id), EqualTo(click_category_id,1)]" in text


def test_session_order_never_windows_a_whole_session_over_rows(no_aqe):
    text = plan(reports.page_conversion(no_aqe, data_dir("sf0.001")))
    # The only row-level window is partitioned by session and minute chunk.
    row_windows = [line for line in text.splitlines() if "Window [" in line and "lead(page_id" in line]
    assert row_windows and all("_chunk" in line.split("windowspecdefinition(")[1].split(",")[1] for line in row_windows)


def test_page_conversion_scans_and_shuffles_the_rows_once(no_aqe):
    text = plan(reports.page_conversion(no_aqe, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1
    assert "ReusedExchange" in text


def test_ingest_splits_a_line_and_checks_each_field_once(no_aqe):
    text = plan(ingest_rows(golden_lines(no_aqe)))
    assert text.count("split(") == 1
    assert text.count("RLIKE(") == len(INTEGER_FIELDS) + 1  # and the date
    assert "regexp_replace(" not in text


def test_unusable_funnels_are_reported(spark, caplog):
    reports.funnel_steps(spark, data_dir("sf0.001"))
    (message,) = [r.getMessage() for r in caplog.records if "funnels can't be used" in r.getMessage()]
    reported = spark.read.parquet(message.split("see ")[1])
    invalid = reports.invalid_funnels(spark, data_dir("sf0.001"))
    assert sorted(map(str, reported.collect())) == sorted(map(str, invalid.collect())) != []
