"""Small hand-written action logs for the tests, as delivered-lines frames."""

from __future__ import annotations

import datetime as dt

from clicktrail.plans.ingest import typed_rows
from clicktrail.schema import LOG_LINES

ARRIVED = dt.datetime(2024, 3, 3, 1, 0, 0)

# A small shop log written for the tests: six sessions (a-f) that between them
# touch every counting rule.
GOLDEN_LOG = """\
2024-03-01_1_a_1_2024-03-01 10:00:00_phone_-1_-1_null_null_null_null_3
2024-03-01_1_a_2_2024-03-01 10:00:05_null_7_70_null_null_null_null_3
2024-03-01_1_a_3_2024-03-01 10:00:09_null_7_71_null_null_null_null_3
2024-03-01_1_a_4_2024-03-01 10:00:20_null_-1_-1_7,8,7_70,80,71_null_null_3
2024-03-01_1_a_9_2024-03-01 10:00:30_null_-1_-1_null_null_7,8_70,80_3
2024-03-01_2_b_2_2024-03-01 11:00:20_null_8_80_null_null_null_null_5
2024-03-01_2_b_1_2024-03-01 11:00:00_null_7_70_null_null_null_null_5
2024-03-01_2_b_9_2024-03-01 11:00:10_null_8_81_null_null_null_null_5
2024-03-01_1_c_1_2024-03-01 23:59:58_null_9_90_5_50_null_null_3
2024-03-02_1_c_2_2024-03-02 00:00:01_null_-1_-1_9_90_9_90_3
2024-03-02_1_c_2_2024-03-02 00:00:04_null_9_91_null_null_null_null_3
2024-03-02_3_d_1_2024-03-02 08:00:00_null_7_72_null_null_null_null_1
2024-03-02_4_e_3_2024-03-02 09:00:00_null_-1_-1_null_null_6,4,4_60,40,41_2
2024-03-02_4_e_5_2024-03-02 09:00:07_null_-1_-1_null_null_null_null_2
2024-03-02_5_f_7_2024-03-02 12:00:00_null_4_40_null_null_null_null_2
2024-03-02_5_f_8_2024-03-02 12:00:00_null_4_41_null_null_null_null_2
"""


def lines_frame(spark, text_lines, file_name: str = "logs/dt=2024-03-01/web-000-00.log", arrived=ARRIVED):
    rows = [(file_name, i + 1, line, arrived) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, LOG_LINES)


def golden_lines(spark):
    return lines_frame(spark, GOLDEN_LOG.splitlines())


def actions_from_lines(spark, text_lines):
    """Typed action rows of valid lines, in log order."""
    return typed_rows(lines_frame(spark, text_lines))


def golden_actions(spark):
    return actions_from_lines(spark, GOLDEN_LOG.splitlines())


def action_line(session="s", page=1, time="2024-03-01 10:00:00", click=-1, orders="null", pays="null",
                keyword="null", user=1, city=1, product=-1):
    """One log line with the given fields and plain values elsewhere."""
    return "_".join(
        ["2024-03-01", str(user), session, str(page), time, keyword, str(click), str(product),
         orders, "null", pays, "null", str(city)]
    )
