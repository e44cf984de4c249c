"""Reports over the tables of one data folder.

Every function here takes a session and the folder that holds the tables and
returns a lazy DataFrame; nothing is collected.  They fix the parameters the
shop's standing reports use (ten categories, ten sessions, the checkout funnel
1..8, category 1 for single-category views) and leave the work to the
operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import actions as act
from clicktrail.operators import categories as cat
from clicktrail.operators import (
    affinity, cohorts, customers, estimates, pagerank, paths, products, progress, quality, searches, traffic, trends, walks,
)
from clicktrail.operators import funnel as fun
from clicktrail.operators import sessions as ses
from clicktrail.plans import action_table, incremental, ingest, jobs, redelivery, sinks, visits
from clicktrail.runtime import work_folder
from clicktrail.sources import log_lines, tables

LOG = logging.getLogger(__name__)

TOP_N = 10
SINGLE_CATEGORY = 1
ODD_INPUTS_LIST = "odd_inputs"


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.visit_actions(spark, data_dir)


# Category reports -------------------------------------------------------------------


def decode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.decode_actions(_actions(spark, data_dir)).select(*act.DECODE_ACTIONS_COLUMNS)


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.classify_actions(_actions(spark, data_dir)).select("seq", "action")


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.category_events(_actions(spark, data_dir))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_action_counts(_actions(spark, data_dir))


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_metrics(_actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_categories(_actions(spark, data_dir), TOP_N)


def top_categories_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_categories_by(_actions(spark, data_dir), "date", TOP_N)


def top_categories_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_categories_by(_actions(spark, data_dir), "city_id", TOP_N)


def category_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_conversion_ratios(_actions(spark, data_dir))


# Session reports --------------------------------------------------------------------


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.category_clicks(_actions(spark, data_dir), SINGLE_CATEGORY)


def clicks_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = tables.tracked_categories(spark, data_dir)
    wanted = lists.where(F.col("list_name") == ODD_INPUTS_LIST).select("category_id")
    return ses.clicks_in_categories(_actions(spark, data_dir), wanted).select("seq", "session_id", "click_category_id")


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.category_session_clicks(ses.clicks(_actions(spark, data_dir)))


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = _actions(spark, data_dir)
    leaders = cat.top_categories(actions, TOP_N).select("category_id")
    return ses.top_sessions_per_category(actions, leaders, TOP_N, bounded=True)


def top_sessions_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.top_sessions_every_category(_actions(spark, data_dir), TOP_N)


def top_sessions_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.top_sessions_for_category(_actions(spark, data_dir), SINGLE_CATEGORY, TOP_N)


def top_sessions_for_tracked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = tables.tracked_categories(spark, data_dir)
    return ses.top_sessions_for_lists(_actions(spark, data_dir), lists, TOP_N)


def ranked_session_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.ranked_session_lists(top_sessions_per_category(spark, data_dir))


def session_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_sizes(_actions(spark, data_dir))


# Page and funnel reports ------------------------------------------------------------


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.session_steps(_actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.page_transitions(_actions(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.transition_counts(_actions(spark, data_dir))


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.page_transition_matrix(_actions(spark, data_dir))


def page_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.page_exit_rates(_actions(spark, data_dir))


def page_entry_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.page_entry_rates(_actions(spark, data_dir))


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_page_views(_actions(spark, data_dir))


def funnel_page_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.funnel_page_actions(_actions(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.page_views(_actions(spark, data_dir))


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.funnel_transitions(_actions(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.conversion_rates(_actions(spark, data_dir))


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.page_conversion(_actions(spark, data_dir))


def page_conversion_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.page_conversion_per_day(_actions(spark, data_dir))


def _usable_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel table.  Definitions that can't be used are written to a folder of
    their own, with their ids and bad entries, and a warning names it."""
    funnels = tables.page_funnels(spark, data_dir)
    path = work_folder(spark, "invalid-funnels")
    sinks.write_result(fun.invalid_funnels(funnels), path)
    invalid = spark.read.parquet(path).count()
    if invalid:
        LOG.warning("%d funnels can't be used; see %s", invalid, path)
    return funnels


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.funnel_steps(_usable_funnels(spark, data_dir))


def invalid_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnels that `funnel_steps` and `page_conversion_per_funnel` leave out, and why."""
    return fun.invalid_funnels(tables.page_funnels(spark, data_dir))


def page_conversion_per_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.page_conversion_per_funnel(_actions(spark, data_dir), _usable_funnels(spark, data_dir))


def session_funnel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each session gets along the checkout funnel, to see where shoppers give up."""
    return jobs.session_funnel_progress_job(_actions(spark, data_dir), work_folder(spark, "funnel-progress"))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paths that sessions really walk, to choose the funnels worth measuring."""
    return walks.frequent_page_paths(_actions(spark, data_dir))


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories lose their shoppers between click, order and payment."""
    return progress.category_purchase_funnel(_actions(spark, data_dir))


# Products, searches, data quality and estimates -------------------------------------


def top_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_clicked_products(_actions(spark, data_dir), TOP_N)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = _actions(spark, data_dir)
    leaders = cat.top_categories(actions, TOP_N).select("category_id")
    return products.top_products_per_category(actions, leaders, TOP_N, bounded=True)


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_search_keywords(_actions(spark, data_dir), TOP_N)


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which searches fail: few of them lead to a click."""
    return searches.search_click_through(_actions(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories sell together."""
    return affinity.category_pair_affinity(_actions(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What else people looked at who clicked a product."""
    return affinity.similar_products(_actions(spark, data_dir), TOP_N)


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories rise and fall from week to week."""
    return trends.category_trends(_actions(spark, data_dir))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best customers, and those drifting away."""
    return customers.user_value_scores(_actions(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users come back after their first day."""
    return cohorts.user_retention_cohorts(_actions(spark, data_dir))


def late_rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_by_date(_actions(spark, data_dir))


def page_rank_from_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank.page_rank_from_transitions(_actions(spark, data_dir))


def approx_distinct_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_sessions_per_category(_actions(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_session_length_quantiles(_actions(spark, data_dir))


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_page_visitors(_actions(spark, data_dir))


# The raw log ------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.action_log_lines(spark, data_dir)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.read_log_lines(_lines(spark, data_dir))


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of the hosts that check their lines.  Fails on a malformed one, as the strict parse must."""
    return log_lines.parse_actions(tables.read_table(spark, data_dir, tables.CLEAN_LOG_LINES))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.malformed_lines(_lines(spark, data_dir)).select("file_name", "line_no", "line")


def malformed_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.malformed_line_reasons(_lines(spark, data_dir))


def ingest_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.ingest_quality_by_file(_lines(spark, data_dir))


def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the log into a new folder below the shared checkpoint folder and
    returns the action table read back."""
    result = ingest.ingest_action_log(_lines(spark, data_dir), work_folder(spark, "ingest"))
    return ingest.ingested_rows(result)


def deduplicated_action_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every log line once, although some files were delivered again."""
    return redelivery.deduplicated_action_log_job(_lines(spark, data_dir), work_folder(spark, "deduplicated-log")).actions


def user_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits split by inactivity, since session ids can be shared by users or stay open for weeks."""
    return visits.user_visits_job(_lines(spark, data_dir), work_folder(spark, "user-visits")).visits


def compact_action_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What daily loads leave in a table by action day, and what its compaction saves."""
    return action_table.compact_action_table_job(_lines(spark, data_dir), work_folder(spark, "action-table"))


def category_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.category_top10_job(_lines(spark, data_dir), work_folder(spark, "category-top10"))


def category_session_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.category_session_top10_job(_lines(spark, data_dir), work_folder(spark, "category-session-top10"))


def page_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.page_conversion_job(_lines(spark, data_dir), work_folder(spark, "page-conversion"))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category ranking written as CSV, the format with the most ways to
    change text, and read back."""
    report = cat.top_categories(_actions(spark, data_dir), TOP_N)
    return sinks.write_report(report, work_folder(spark, "report"), "csv")


def incremental_ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the delivered files in arrival order, in runs of bounded size, until
    all are loaded, and returns the action table of the recorded runs."""
    loader = incremental.IncrementalIngest(spark, work_folder(spark, "incremental-ingest"))
    loader.run(_lines(spark, data_dir))
    return loader.actions()


def upsert_daily_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivered files run by run (one run per arrival day) into the
    per-day category table and returns the table."""
    metrics = incremental.DailyCategoryMetrics(spark, work_folder(spark, "daily-category-metrics"))
    metrics.run_all(_lines(spark, data_dir))
    return metrics.table()
