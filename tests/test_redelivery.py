"""Of lines delivered more than once, only the latest delivery counts."""

from __future__ import annotations

import datetime as dt

from clicktrail.plans.ingest import ingest_action_log
from clicktrail.plans.redelivery import deduplicated_action_log_job
from clicktrail.schema import LOG_LINES

from .logs import action_line, lines_frame


def test_latest_delivery_wins(spark, tmp_path):
    day = [dt.datetime(2024, 3, d) for d in range(10)[1:]]
    deliveries = [
        ("a.log", day[0], [action_line(page=1), action_line(page=2), action_line(page=3), ""]),
        ("a.log.retry", day[3], [action_line(page=11), "malformed"]),
        ("a.log.retry.retry", day[1], [action_line(page=21)]),
        ("b.log", day[2], [action_line(page=31), action_line(page=31)]),
        ("b.log.retry", day[2], [action_line(page=32)]),  # together with the first: the greater name counts
        ("c.retry.log", day[2], [action_line(page=41)]),
    ]
    lines = [(name, i + 1, line, at) for name, at, texts in deliveries for i, line in enumerate(texts)]
    lines.append(lines[-1])  # a copy of a row is no delivery
    loaded = deduplicated_action_log_job(spark.createDataFrame(lines, LOG_LINES), str(tmp_path))
    assert sorted((r.log_file, r.line_no, r.page_id) for r in loaded.actions.collect()) == [
        ("a.log", 1, 11), ("a.log", 3, 3), ("b.log", 1, 32), ("b.log", 2, 31), ("c.retry.log", 1, 41)]
    assert sorted((r.file_name, r.line_no, r.line) for r in loaded.quarantine.collect()) == [
        ("a.log", 4, ""), ("a.log.retry", 2, "malformed")]
    assert {r.file_name: r.replaced_lines for r in loaded.replaced.collect()} == {"a.log": 2, "a.log.retry.retry": 1, "b.log": 1}


def test_a_date_field_may_hold_any_text(spark, tmp_path):
    """Texts that no folder could be named after."""
    dates = ["x" * 300, "", ".", "a/b=c", "2024-02-30", "2024-03-01", "﻿2024-03-01"]
    lines = lines_frame(spark, [action_line().replace("2024-03-01", date, 1) for date in dates])
    result = ingest_action_log(lines, str(tmp_path))
    assert sorted(r.date for r in result.actions.collect()) == sorted(dates)
    folders = {p.name for p in (tmp_path / "lines" / "status=accepted").iterdir() if p.is_dir()}
    assert folders == {"log_date=other", "log_date=2024-03-01"}
