"""Loads by arrival day and compaction keep every line exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicktrail.plans.action_table import ActionTable, compact_action_table_job, day_rows
from clicktrail.sources.log_lines import valid_actions

from .test_incremental import delivered, keyed


def test_compaction_keeps_every_row(spark, tmp_path):
    lines = delivered(spark)
    lines = lines.unionAll(lines.limit(2))  # repeated lines stay repeated
    table = ActionTable(spark, str(tmp_path))
    assert table.rows().count() == table.files().count() == 0
    table.load_by_arrival_day(lines)
    want = keyed(valid_actions(lines))
    assert keyed(table.rows()) == want and table.quarantine().count() == 2
    reader = table.rows()
    assert table.compact() > 0
    assert keyed(reader) == keyed(table.rows()) == want  # the earlier contents can still be read
    table.remove_replaced()
    assert keyed(table.rows()) == want and table.quarantine().count() == 2
    assert {r.files for r in table.files().collect()} == {1}
    assert table.compact() == 0
    assert not os.path.exists(tmp_path / "data" / "run=0" / "status=accepted" / "action_day=2024-03-01")


def test_a_cut_run_is_done_again(spark, tmp_path):
    lines = delivered(spark)
    table = ActionTable(spark, str(tmp_path))
    table.load(lines.where(F.col("line_no") <= 3))
    table._write(day_rows(lines))  # stops before its record
    assert keyed(table.rows()) == keyed(valid_actions(lines.where(F.col("line_no") <= 3)))
    ActionTable(spark, str(tmp_path)).load(lines.where(F.col("line_no") > 3))
    assert keyed(table.rows()) == keyed(valid_actions(lines))


def test_report(spark, tmp_path):
    rows = {r.action_day: (r.row_count, r.files_before, r.files_after) for r in compact_action_table_job(delivered(spark), str(tmp_path)).collect()}
    assert rows["2024-03-01"][0] == 10 and rows["2024-03-01"][1] >= 2 and {after for _, _, after in rows.values()} == {1}
