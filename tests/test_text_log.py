"""Text log files read back as numbered lines, exactly as written."""

from __future__ import annotations

from clicktrail.sources.log_lines import malformed_lines, valid_actions
from clicktrail.sources.text_log import read_text_log

from .logs import GOLDEN_LOG, action_line


def test_lines_and_numbers_survive_splits(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up log files: one large enough to be read in several splits, one with
    # a byte-order mark, a carriage return and a blank line.
    big = [action_line(session=f"s{i % 97}", page=i % 9 + 1, click=i % 13) for i in range(6000)]
    (folder / "web-000.log").write_text("\n".join(big) + "\n", encoding="utf-8")
    odd = ["﻿" + GOLDEN_LOG.splitlines()[0], GOLDEN_LOG.splitlines()[1] + "\r", "", GOLDEN_LOG.splitlines()[2]]
    (folder / "web-001.log").write_text("\n".join(odd) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = read_text_log(spark, str(folder))
        got = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 6004
    assert all(got[("web-000.log", i + 1)] == line for i, line in enumerate(big))
    # The reader drops the byte-order mark at the start of a file, nothing else.
    assert [got[("web-001.log", i + 1)] for i in range(4)] == [odd[0][1:], *odd[1:]]
    assert lines.where(lines.line_no.isNull()).count() == 0


def test_text_lines_feed_the_ingest_rules(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_text("\n".join([action_line(), action_line(city="x"), action_line() + "\r"]) + "\n")
    lines = read_text_log(spark, str(folder))
    assert valid_actions(lines).count() == 1
    assert sorted(r["reason"] for r in malformed_lines(lines).collect()) == ["city_id", "city_id"]
