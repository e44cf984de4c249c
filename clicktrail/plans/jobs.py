"""The end-to-end jobs, each with a written report.

The three over raw log lines validate every line, quarantines the malformed ones, loads the valid
ones into the typed action table, runs its analysis over that table with one
scan, and writes the report.  The report is returned as read back from its
folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.categories import top_categories
from clicktrail.operators.funnel import DEFAULT_FUNNEL, page_conversion, parse_funnel
from clicktrail.operators.progress import session_depths, sessions_reaching
from clicktrail.operators.sessions import top_sessions_per_category
from clicktrail.plans.ingest import ingest_action_log
from clicktrail.plans.sinks import write_report, write_result

TOP_N = 10


def _load(lines: DataFrame, out_dir: str) -> DataFrame:
    result = ingest_action_log(lines, os.path.join(out_dir, "ingest"))
    return result.actions


def category_top10_job(lines: DataFrame, out_dir: str, n: int = TOP_N, fmt: str = "parquet") -> DataFrame:
    """Raw lines to the `n` leading categories, written to `out_dir/report`."""
    report = top_categories(_load(lines, out_dir), n)
    return write_report(report, os.path.join(out_dir, "report"), fmt)


def category_session_top10_job(lines: DataFrame, out_dir: str, n: int = TOP_N, fmt: str = "parquet") -> DataFrame:
    """Raw lines to the `n` most-clicking sessions of each of the `n` leading
    categories; the leaders are computed in the same job."""
    actions = _load(lines, out_dir)
    leaders = top_categories(actions, n).select("category_id")
    report = top_sessions_per_category(actions, leaders, n, bounded=True)
    return write_report(report, os.path.join(out_dir, "report"), fmt)


def page_conversion_job(
    lines: DataFrame, out_dir: str, pages: str | Sequence[int] = DEFAULT_FUNNEL, fmt: str = "parquet"
) -> DataFrame:
    """Raw lines to the single-hop conversion rates of a funnel; rows with equal
    action time keep their log order (file, then line)."""
    report = page_conversion(_load(lines, out_dir), pages)
    return write_report(report, os.path.join(out_dir, "report"), fmt)


def session_funnel_progress_job(actions: DataFrame, out_dir: str, pages: str | Sequence[int] = DEFAULT_FUNNEL) -> DataFrame:
    """Every session's depth in a funnel, with the sessions that get at least so far.

    Writes the sessions to `out_dir/sessions` and, for each depth from 1 on, how
    many sessions reach it to `out_dir/depths`.
    """
    spark = actions.sparkSession
    sessions_path, depths_path = os.path.join(out_dir, "sessions"), os.path.join(out_dir, "depths")
    write_result(session_depths(actions, pages), sessions_path)
    sessions = spark.read.parquet(sessions_path)
    reaching = sessions_reaching(sessions, len(parse_funnel(pages)))
    write_result(reaching.where("depth > 0"), depths_path)
    # One row for each page of the funnel.
    return sessions.join(F.broadcast(reaching), "depth").select("session_id", "depth", "sessions_reaching")


def _job_sources() -> str:
    from clicktrail.sources.log_lines import VALIDATED_LINES_CTE

    return VALIDATED_LINES_CTE + ", job_actions AS (SELECT *, line_no AS seq FROM valid_actions)"


def _category_top10_job_sql() -> str:
    from clicktrail.operators.categories import top_categories_sql

    return top_categories_sql("job_actions").replace("WITH ", "WITH " + _job_sources() + ",", 1)


def _category_session_top10_job_sql() -> str:
    from clicktrail.operators.sessions import top_sessions_per_category_sql

    return top_sessions_per_category_sql("job_actions").replace("WITH ", "WITH " + _job_sources() + ",", 1)


def _page_conversion_job_sql() -> str:
    from clicktrail.operators.funnel import conversion_sql

    return "WITH " + _job_sources() + "," + conversion_sql("job_actions", "action_time, file_name, line_no")


# DuckDB statements over `action_log_lines` stating what each job reports.
CATEGORY_TOP10_JOB_SQL = _category_top10_job_sql()
CATEGORY_SESSION_TOP10_JOB_SQL = _category_session_top10_job_sql()
PAGE_CONVERSION_JOB_SQL = _page_conversion_job_sql()
