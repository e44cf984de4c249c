"""Rows with missing or unusual values are neither lost nor invented."""

from __future__ import annotations

from clicktrail.operators.paths import next_actions, page_transitions
from clicktrail.plans.incremental import DailyCategoryMetrics
from clicktrail.plans.ingest import ingest_action_log, ingested_rows
from clicktrail.plans.sinks import write_report
from clicktrail.runtime import work_folder
from clicktrail.sources.log_lines import read_log_lines

ACTION = "session_id string, action_time string, seq long, page_id long"
LINE = "file_name string, line_no long, line string"
# Made up for the tests: a click on category 5 without a time.
UNTIMED = "2024-03-01_1_s_2__null_5_9_null_null_null_null_3"


def test_a_missing_page_is_no_later_page(spark):
    rows = spark.createDataFrame([
        ("s", "2024-03-01 10:00:00", 1, 1), ("s", "2024-03-01 10:00:05", 2, None), ("s", "2024-03-01 10:01:00", 3, 7),
        (None, "2024-03-01 10:00:00", 4, 2), (None, "2024-03-01 10:02:00", 5, 3), ("", "2024-03-01 10:01:00", 6, 4),
    ], ACTION)
    got = {r.seq: (r.step, r.to_page, r.is_last) for r in next_actions(rows).collect()}
    assert got == {1: (1, None, False), 2: (2, 7, False), 3: (3, None, True),
                   4: (1, 3, False), 5: (2, None, True), 6: (1, None, True)}
    assert page_transitions(rows).count() == 3


def test_positions_of_files_with_many_lines_do_not_meet(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", (1 << 32) + 5, "y"), ("b", 1, "z"), ("b", 2, "z")], LINE)
    ordered = [(r.file_name, r.line_no) for r in read_log_lines(rows).orderBy("seq").collect()]
    assert ordered == [("a", 1), ("a", (1 << 32) + 5), ("b", 1), ("b", 2)]
    assert read_log_lines(rows).select("seq").distinct().count() == 4


def test_logs_without_a_valid_line_give_empty_results(spark):
    for rows, bad in (([], 0), ([("a", 1, "broken"), ("a", 2, "")], 2)):
        result = ingest_action_log(spark.createDataFrame(rows, LINE), work_folder(spark, "no-valid-line"))
        assert (result.accepted, result.quarantined) == (0, bad)
        assert ingested_rows(result).count() == 0 and result.quarantine.count() == bad


def test_lines_without_a_time_are_counted_under_their_own_day(spark):
    metrics = DailyCategoryMetrics(spark, work_folder(spark, "untimed"))
    lines = spark.createDataFrame([("a", 1, UNTIMED), ("a", 2, UNTIMED)], LINE)
    for _ in range(2):  # a rerun changes nothing
        metrics.apply_run(lines, "2024-03-02")
        assert [tuple(r) for r in metrics.table().collect()] == [("", "5", 2, 0, 0)]


def test_reports_keep_text_that_looks_like_a_marker(spark):
    rows = spark.createDataFrame([("\\N",), ("\\\\N",), ("\\",), ("",), (None,), ("a\\N",)], "text string")
    for fmt in ("csv", "json", "parquet"):
        back = write_report(rows, work_folder(spark, f"markers-{fmt}"), fmt)
        assert sorted(str(r.text) for r in back.collect()) == sorted(str(r.text) for r in rows.collect())
