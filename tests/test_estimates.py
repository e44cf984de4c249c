"""Sketch-based estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clicktrail.plans import reports

from .conftest import data_dir


def test_distinct_sessions_per_category_within_ten_percent(spark):
    where = data_dir("sf0.01")
    estimated = {r["category_id"]: r["sessions"] for r in reports.approx_distinct_sessions_per_category(spark, where).collect()}
    actions = spark.read.parquet(f"{where}/visit_actions.parquet")
    exact = {
        r[0]: r[1]
        for r in actions.where(F.col("click_category_id") != -1)
        .groupBy("click_category_id").agg(F.countDistinct("session_id")).collect()
    }
    assert set(estimated) == set(exact)
    assert all(abs(estimated[c] - exact[c]) <= 0.1 * exact[c] for c in exact)


def test_page_visitors_within_ten_percent(spark):
    where = data_dir("odd")
    estimated = {r["page_id"]: r["users"] for r in reports.approx_page_visitors(spark, where).collect()}
    actions = spark.read.parquet(f"{where}/visit_actions.parquet")
    exact = {r[0]: r[1] for r in actions.groupBy("page_id").agg(F.countDistinct("user_id")).collect()}
    assert set(estimated) == set(exact)
    assert all(abs(estimated[p] - exact[p]) <= 0.1 * exact[p] for p in exact)


def test_session_length_quantiles_within_rank_bound(spark):
    where = data_dir("sf0.01")
    got = {r["quantile"]: r["actions"] for r in reports.approx_session_length_quantiles(spark, where).collect()}
    actions = spark.read.parquet(f"{where}/visit_actions.parquet")
    lengths = sorted(r[0] for r in actions.groupBy("session_id").count().select("count").collect())
    n = len(lengths)
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(lengths) if v == got[q]]
        assert any(abs(p - target) <= 0.01 * n for p in positions)
