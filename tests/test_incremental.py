"""Incremental loads survive stops and reruns without losing or repeating lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from clicktrail.plans.incremental import DailyCategoryMetrics, IncrementalIngest, runs_within
from clicktrail.schema import LOG_LINES
from clicktrail.sources.log_lines import valid_actions

from .logs import GOLDEN_LOG, action_line


def delivered(spark):
    """Three files arriving on two days; the third is a late delivery."""
    golden = GOLDEN_LOG.splitlines()
    files = [
        ("logs/dt=2024-03-01/web-000-00.log", dt.datetime(2024, 3, 2, 1), golden[:8] + ["", "bad_line"]),
        ("logs/dt=2024-03-02/web-000-00.log", dt.datetime(2024, 3, 3, 1), golden[8:]),
        ("logs/dt=2024-03-01/web-001-00.log", dt.datetime(2024, 3, 3, 5),
         [action_line(session="late", click=7, time="2024-03-01 09:00:00")]),
    ]
    rows = [(name, i + 1, line, at) for name, at, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES)


def keyed(df):
    return sorted((r["file_name"], r["line_no"]) for r in df.collect())


def test_every_valid_line_once_after_a_cut_run(spark, tmp_path):
    lines = delivered(spark)
    loader = IncrementalIngest(spark, str(tmp_path))
    assert loader.run_once(lines, 1) == 1
    assert loader.run_once(lines, 1, record=False) == 1  # stops before its record
    assert loader.run(lines, 1) == 2
    assert loader.run(lines, 1) == 0  # nothing left: loaded files are skipped
    assert keyed(loader.actions()) == keyed(valid_actions(lines))
    assert len(keyed(loader.actions())) == len(set(keyed(loader.actions())))
    quarantined = loader.quarantine().select("file_name", "line_no", "line").collect()
    assert sorted(r["line"] for r in quarantined) == ["", "bad_line"]


def test_files_are_taken_in_arrival_order(spark, tmp_path):
    loader = IncrementalIngest(spark, str(tmp_path))
    loader.run(delivered(spark), 1)
    order = loader.loaded_files().orderBy("run_id").select("file_name").collect()
    assert [r[0] for r in order] == [
        "logs/dt=2024-03-01/web-000-00.log", "logs/dt=2024-03-02/web-000-00.log", "logs/dt=2024-03-01/web-001-00.log",
    ]


def test_runs_are_bounded_by_bytes(spark, tmp_path):
    files = [Row(file_name=str(i), bytes=n) for i, n in enumerate([5, 5, 1, 30, 2, 2, 2, 2])]
    runs = [[f.bytes for f in run] for run in runs_within(files, files_per_run=3, bytes_per_run=10)]
    assert runs == [[5, 5], [1], [30], [2, 2, 2], [2]]
    loader = IncrementalIngest(spark, str(tmp_path))
    assert loader.run(delivered(spark), bytes_per_run=1) == 3 and loader.run(delivered(spark)) == 0


def test_the_record_keeps_recent_files_only(spark, tmp_path):
    """Old files leave the record and are still neither lost nor loaded again."""
    lines = delivered(spark)
    loader = IncrementalIngest(spark, str(tmp_path), settle=dt.timedelta(hours=5))
    loader.run(lines, 1)
    assert {r.file_name for r in loader.loaded_files().collect()} == {
        "logs/dt=2024-03-02/web-000-00.log", "logs/dt=2024-03-01/web-001-00.log"}
    assert loader.run(lines, 1) == 0
    assert keyed(loader.actions()) == keyed(valid_actions(lines))


def test_daily_metrics_merge_late_lines_and_ignore_reruns(spark, tmp_path):
    lines = delivered(spark)
    metrics = DailyCategoryMetrics(spark, str(tmp_path))
    metrics.run_all(lines, runs=["2024-03-02"])
    first = {(r["day"], r["category_id"]): r["click_count"] for r in metrics.table().collect()}
    assert first[("2024-03-01", "7")] == 3
    metrics.run_all(lines)  # the late file (arrived 2024-03-03) updates 2024-03-01
    metrics.run_all(lines, runs=["2024-03-03"])  # a rerun changes nothing
    final = {(r["day"], r["category_id"]): tuple(r)[2:] for r in metrics.table().collect()}
    assert final[("2024-03-01", "7")] == (4, 2, 1)
    assert final[("2024-03-02", "9")] == (1, 1, 0)
    assert metrics.table().where(F.col("day") == "2024-03-02").count() == 4
