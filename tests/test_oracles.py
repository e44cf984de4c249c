"""Each report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from clicktrail.operators import (
    actions, affinity, categories, cohorts, customers, funnel, paths, products, progress, quality, sessions, traffic, trends,
    walks,
)
from clicktrail.plans import incremental, jobs, redelivery, reports, visits
from clicktrail.sources import log_lines

from .compare import assert_same_rows
from .conftest import data_dir, duck

CASES = {
    "decode_actions": actions.DECODE_ACTIONS_SQL,
    "classify_actions": actions.CLASSIFY_ACTIONS_SQL,
    "category_events": actions.CATEGORY_EVENTS_SQL,
    "category_action_counts": categories.CATEGORY_ACTION_COUNTS_SQL,
    "category_metrics": categories.CATEGORY_METRICS_SQL,
    "top_categories": categories.TOP_CATEGORIES_SQL,
    "top_categories_per_day": categories.TOP_CATEGORIES_PER_DAY_SQL,
    "top_categories_per_city": categories.TOP_CATEGORIES_PER_CITY_SQL,
    "category_conversion_ratios": categories.CATEGORY_CONVERSION_RATIOS_SQL,
    "top_search_keywords": products.TOP_SEARCH_KEYWORDS_SQL,
    "top_clicked_products": products.TOP_CLICKED_PRODUCTS_SQL,
    "top_products_per_category": products.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "late_rows_by_date": quality.LATE_ROWS_BY_DATE_SQL,
    "category_clicks": sessions.CATEGORY_CLICKS_SQL,
    "clicks_in_categories": sessions.CLICKS_IN_CATEGORIES_SQL,
    "category_session_clicks": sessions.CATEGORY_SESSION_CLICKS_SQL,
    "top_sessions_every_category": sessions.TOP_SESSIONS_EVERY_CATEGORY_SQL,
    "top_sessions_for_category": sessions.TOP_SESSIONS_FOR_CATEGORY_SQL,
    "top_sessions_per_category": sessions.TOP_SESSIONS_PER_CATEGORY_SQL,
    "top_sessions_for_tracked_categories": sessions.TOP_SESSIONS_FOR_TRACKED_CATEGORIES_SQL,
    "ranked_session_lists": sessions.RANKED_SESSION_LISTS_SQL,
    "session_sizes": sessions.SESSION_SIZES_SQL,
    "session_steps": paths.SESSION_STEPS_SQL,
    "page_transitions": paths.PAGE_TRANSITIONS_SQL,
    "transition_counts": paths.TRANSITION_COUNTS_SQL,
    "page_transition_matrix": paths.PAGE_TRANSITION_MATRIX_SQL,
    "page_exit_rates": paths.PAGE_EXIT_RATES_SQL,
    "funnel_page_actions": funnel.FUNNEL_PAGE_ACTIONS_SQL,
    "page_views": funnel.PAGE_VIEWS_SQL,
    "funnel_transitions": funnel.FUNNEL_TRANSITIONS_SQL,
    "conversion_rates": funnel.CONVERSION_RATES_SQL,
    "page_conversion": funnel.PAGE_CONVERSION_SQL,
    "page_conversion_per_day": funnel.PAGE_CONVERSION_PER_DAY_SQL,
    "funnel_steps": funnel.FUNNEL_STEPS_SQL,
    "page_conversion_per_funnel": funnel.PAGE_CONVERSION_PER_FUNNEL_SQL,
    "read_log_lines": log_lines.READ_LOG_LINES_SQL,
    "malformed_lines": log_lines.MALFORMED_LINES_SQL,
    "malformed_line_reasons": log_lines.MALFORMED_LINE_REASONS_SQL,
    "ingest_quality_by_file": log_lines.INGEST_QUALITY_BY_FILE_SQL,
    "ingest_action_log": log_lines.VALID_ACTIONS_SQL,
    "category_top10_job": jobs.CATEGORY_TOP10_JOB_SQL,
    "category_session_top10_job": jobs.CATEGORY_SESSION_TOP10_JOB_SQL,
    "page_conversion_job": jobs.PAGE_CONVERSION_JOB_SQL,
    "write_report": categories.TOP_CATEGORIES_SQL,
    "session_funnel_progress": progress.SESSION_FUNNEL_PROGRESS_SQL,
    "category_purchase_funnel": progress.CATEGORY_PURCHASE_FUNNEL_SQL,
    "deduplicated_action_log_job": redelivery.DEDUPLICATED_ACTION_LOG_SQL,
    "category_pair_affinity": affinity.CATEGORY_PAIR_AFFINITY_SQL,
    "user_retention_cohorts": cohorts.USER_RETENTION_COHORTS_SQL,
    "parse_actions": log_lines.PARSE_ACTIONS_SQL,
    "frequent_page_paths": walks.FREQUENT_PAGE_PATHS_SQL,
    "similar_products": affinity.SIMILAR_PRODUCTS_SQL,
    "category_trends": trends.CATEGORY_TRENDS_SQL,
    "user_value_scores": customers.USER_VALUE_SCORES_SQL,
    "user_visits_job": visits.USER_VISITS_SQL,
    "page_entry_rates": traffic.PAGE_ENTRY_RATES_SQL,
    "hourly_page_views": traffic.HOURLY_PAGE_VIEWS_SQL,
}

# Slower runs of many small jobs: checked on one folder only.
RUNS = {
    "incremental_ingest_action_log": log_lines.VALID_ACTIONS_SQL,
    "upsert_daily_category_metrics": incremental.UPSERT_DAILY_CATEGORY_METRICS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    where = data_dir(folder)
    assert_same_rows(getattr(reports, name)(spark, where), duck(where).sql(CASES[name]).fetchall())


@pytest.mark.parametrize("name", sorted(RUNS))
def test_incremental_report_matches_sql(spark, name):
    where = data_dir("odd")
    assert_same_rows(getattr(reports, name)(spark, where), duck(where).sql(RUNS[name]).fetchall())
