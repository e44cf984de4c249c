"""Line positions increase with file name (by code point) and line number."""

from __future__ import annotations

import datetime as dt

from clicktrail.schema import LOG_LINES
from clicktrail.sources.log_lines import ingest_quality_by_file, malformed_line_reasons, read_log_lines

from .logs import action_line

AT = dt.datetime(2024, 3, 2, 1, 0, 0)


def delivered(spark):
    # Made-up file names: a delivery, its repeated `.retry` copy, an upper-case
    # name (sorts first by code point) and one past ASCII (sorts last).
    files = {
        "logs/dt=2024-03-01/web-000-00.log": [action_line(), "", action_line(city="x")],
        "logs/dt=2024-03-01/web-000-00.log.retry": [action_line(), "", action_line(city="x")],
        "logs/dt=2024-03-01/Web-000-00.log": [action_line(page=3)],
        "logs/dt=2024-03-01/wéb-000-00.log": [action_line(page=4), action_line(keyword="a_b")],
    }
    rows = [(name, i + 1, line, AT) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES)


def test_positions_are_unique_and_ordered(spark):
    got = [(r["file_name"], r["line_no"], r["seq"]) for r in read_log_lines(delivered(spark)).collect()]
    by_key = sorted(got, key=lambda r: (r[0].encode("utf-8"), r[1]))
    by_seq = sorted(got, key=lambda r: r[2])
    assert by_key == by_seq
    assert len({r[2] for r in got}) == len(got) == 9


def test_retry_files_count_as_their_own_files(spark):
    lines = delivered(spark)
    quality = {r["file_name"]: (r["lines"], r["malformed"]) for r in ingest_quality_by_file(lines).collect()}
    assert quality["logs/dt=2024-03-01/web-000-00.log"] == (3, 2)
    assert quality["logs/dt=2024-03-01/web-000-00.log.retry"] == (3, 2)
    assert quality["logs/dt=2024-03-01/Web-000-00.log"] == (1, 0)
    reasons = sorted(tuple(r) for r in malformed_line_reasons(lines).collect())
    assert reasons == [
        ("logs/dt=2024-03-01/web-000-00.log", "city_id", 1),
        ("logs/dt=2024-03-01/web-000-00.log", "fields", 1),
        ("logs/dt=2024-03-01/web-000-00.log.retry", "city_id", 1),
        ("logs/dt=2024-03-01/web-000-00.log.retry", "fields", 1),
        ("logs/dt=2024-03-01/wéb-000-00.log", "click_category_id", 1),
    ]
