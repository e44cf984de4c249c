"""The three analyses over a hand-written log, from text lines to results."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail.operators.categories import top_categories
from clicktrail.operators.funnel import page_conversion, page_conversion_composed
from clicktrail.operators.sessions import top_sessions_per_category
from clicktrail.plans.jobs import category_session_top10_job, category_top10_job, page_conversion_job

from .logs import golden_actions, golden_lines


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_categories(spark):
    got = top_categories(golden_actions(spark), 10)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (1, "7", 4, 2, 1),
        (2, "8", 2, 1, 1),
        (3, "9", 2, 1, 0),
        (4, "4", 2, 0, 2),
        (5, "6", 0, 0, 1),
    ]


def test_top_sessions_per_category(spark):
    actions = golden_actions(spark)
    leaders = top_categories(actions, 10).select("category_id")
    got = top_sessions_per_category(actions, leaders, 10)
    assert rows(got, "category_id", "rank", "session_id", "click_count") == [
        (4, 1, "f", 2),
        (7, 1, "a", 2),
        (7, 2, "b", 1),
        (7, 3, "d", 1),
        (8, 1, "b", 2),
        (9, 1, "c", 2),
    ]
    # With two sessions per category, d loses the tie with b on session id.
    two = top_sessions_per_category(actions, leaders, 2).where(F.col("category_id") == 7)
    assert rows(two, "session_id") == [("a",), ("b",)]


def test_page_conversion(spark):
    got = page_conversion(golden_actions(spark))
    expected = [
        ("1->2", 2, 4, "50.00%"),
        ("2->3", 1, 4, "25.00%"),
        ("3->4", 1, 2, "50.00%"),
        ("7->8", 1, 1, "100.00%"),
    ]
    assert rows(got, "flow", "transitions", "views", "rate_pct") == expected
    composed = page_conversion_composed(golden_actions(spark))
    assert rows(composed, "flow", "transitions", "views", "rate_pct") == expected


def test_jobs_write_and_read_back(spark, tmp_path):
    lines = golden_lines(spark)
    top = category_top10_job(lines, str(tmp_path / "top"))
    assert rows(top, "rank", "category_id")[:2] == [(1, "7"), (2, "8")]
    sessions = category_session_top10_job(lines, str(tmp_path / "sessions"))
    assert sessions.count() == 6
    conversion = page_conversion_job(lines, str(tmp_path / "conversion"))
    assert rows(conversion, "flow", "rate_pct") == [
        ("1->2", "50.00%"), ("2->3", "25.00%"), ("3->4", "50.00%"), ("7->8", "100.00%"),
    ]
    assert (tmp_path / "conversion" / "report").is_dir()
