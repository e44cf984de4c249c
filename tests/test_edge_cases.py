"""Rules the golden log does not reach, one small log each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.categories import category_metrics, top_categories
from clicktrail.operators.funnel import funnel_steps, page_conversion, parse_funnel
from clicktrail.operators.sessions import top_sessions_per_category
from clicktrail.schema import ACTIONS
from clicktrail.sources.log_lines import malformed_lines, parse_actions, valid_actions

from .logs import GOLDEN_LOG, action_line, actions_from_lines, golden_actions, lines_frame

GOOD = action_line(page=2, click=7, city=3)


def reasons(spark, text_lines):
    return [r["reason"] for r in malformed_lines(lines_frame(spark, text_lines)).orderBy("line_no").collect()]


def test_extra_field_and_quote_are_accepted(spark):
    quoted = GOOD.replace("_null_7_", '_"tv_7_', 1)
    assert reasons(spark, [GOOD + "_x", quoted]) == []
    parsed = valid_actions(lines_frame(spark, [quoted])).first()
    assert parsed["search_keyword"] == '"tv'


def test_malformed_lines_and_their_reasons(spark):
    shifted = action_line(keyword="smart_tv")
    short = "_".join(GOOD.split("_")[:12])
    empty_last = GOOD.rsplit("_", 1)[0] + "_"
    assert reasons(spark, [shifted, "", short, empty_last]) == ["click_category_id", "fields", "fields", "city_id"]


@pytest.mark.parametrize("city", ["x", "1.0", "9223372036854775808", " 1", "1 ", "1\r", "١"])
def test_bad_integers_are_malformed(spark, city):
    assert reasons(spark, [action_line(city=city)]) == ["city_id"]


@pytest.mark.parametrize("city", ["+1", "01", "-0"])
def test_signed_and_padded_integers_are_values(spark, city):
    row = valid_actions(lines_frame(spark, [action_line(city=city)])).first()
    assert row["city_id"] == int(city)


def test_strict_parse_fails_even_when_fields_are_unused(spark):
    lines = lines_frame(spark, [GOOD, action_line(city="x")])
    with pytest.raises(Exception, match="malformed log line .*:2 \\(city_id\\)"):
        parse_actions(lines).select("page_id").collect()
    assert parse_actions(lines_frame(spark, [GOOD])).count() == 1


def counts(spark, text_lines):
    got = category_metrics(actions_from_lines(spark, text_lines)).collect()
    return {r["category_id"]: (r["click_count"], r["order_count"], r["pay_count"]) for r in got}


def test_click_category_zero_is_a_click(spark):
    assert counts(spark, [action_line(click=0)]) == {"0": (1, 0, 0)}


def test_empty_list_entries_are_dropped(spark):
    assert counts(spark, [action_line(orders="1,2,"), action_line(orders="1,,2")]) == {
        "1": (0, 2, 0), "2": (0, 2, 0),
    }


def test_an_order_with_no_entries_still_outranks_its_payment(spark):
    assert counts(spark, [action_line(orders=",", pays="3")]) == {}


def test_entries_stay_text(spark):
    assert counts(spark, [action_line(orders="01,1, 1")]) == {"01": (0, 1, 0), "1": (0, 1, 0), " 1": (0, 1, 0)}


def test_ties_rank_by_category_text(spark):
    got = top_categories(actions_from_lines(spark, [action_line(click=10), action_line(click=2)]), 10)
    assert [r["category_id"] for r in got.orderBy("rank").collect()] == ["10", "2"]


def test_unusable_category_texts_match_nothing(spark):
    actions = golden_actions(spark)
    wanted = spark.createDataFrame([("abc",), ("-1",), (" 7",), ("",)], "category_id string")
    assert top_sessions_per_category(actions, wanted, 10).count() == 0
    padded = spark.createDataFrame([("07",), ("+7",)], "category_id string")
    assert top_sessions_per_category(actions, padded, 10).count() == 3


def test_ten_smallest_session_ids_win_ties(spark):
    sessions = [f"s{i:02d}" for i in range(12)]
    log = [action_line(session=s, click=5) for s in reversed(sessions)]
    got = top_sessions_per_category(actions_from_lines(spark, log), spark.createDataFrame([("5",)], "category_id string"))
    assert [r["session_id"] for r in got.orderBy("rank").collect()] == sessions[:10]


def test_any_number_of_categories_is_ranked(spark):
    log = [action_line(session="s", click=c) for c in range(11)]
    wanted = spark.createDataFrame([(str(c),) for c in range(11)], "category_id string")
    assert top_sessions_per_category(actions_from_lines(spark, log), wanted).select("category_id").distinct().count() == 11


def conversion(spark, pages):
    return sorted((r["flow"], r["rate_pct"]) for r in page_conversion(golden_actions(spark), pages).collect())


def test_one_page_funnel_is_empty(spark):
    assert conversion(spark, "1") == []


def test_repeated_steps_count_once(spark):
    assert conversion(spark, "1,2,1,2") == [("1->2", "50.00%")]


def test_self_step(spark):
    assert conversion(spark, [2, 2]) == [("2->2", "25.00%")]


@pytest.mark.parametrize("pages", ["1,x", " 1,2", "1,,2", ""])
def test_bad_funnel_text_raises(pages):
    with pytest.raises(ValueError):
        parse_funnel(pages)


def test_funnel_table_steps(spark):
    funnels = spark.createDataFrame(
        [(1, "a", "1,2,1,2"), (2, "b", "+4,05,6"), (3, "c", "1, 2"), (4, "d", "7"), (5, "e", "")],
        "funnel_id bigint, funnel_name string, pages string",
    )
    got = sorted(tuple(r) for r in funnel_steps(funnels).collect())
    assert got == [(1, 1, 1, 2), (1, 2, 2, 1), (2, 1, 4, 5), (2, 2, 5, 6)]


def test_empty_log_gives_empty_results_with_schemas(spark):
    empty = spark.createDataFrame([], ACTIONS)
    top = top_categories(empty, 10)
    assert top.count() == 0
    assert top.columns == ["rank", "category_id", "click_count", "order_count", "pay_count"]
    conv = page_conversion(empty)
    assert conv.count() == 0 and conv.columns[0] == "flow"


def test_golden_log_has_no_malformed_line(spark):
    assert malformed_lines(lines_frame(spark, GOLDEN_LOG.splitlines())).count() == 0
    assert valid_actions(lines_frame(spark, GOLDEN_LOG.splitlines())).where(F.col("session_id") == "c").count() == 3


def test_percent_text_rounds_half_even_without_leading_zero(spark):
    from clicktrail.functions.fields import percent_text

    rates = [0.005, 0.03125, 0.09375, 0.5, 1.0, 1 / 3]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rates], "rate double").select(percent_text("rate")).collect()]
    assert got == [".50%", "3.12%", "9.38%", "50.00%", "100.00%", "33.33%"]


def test_invalid_funnels_are_reported_by_id(spark):
    from clicktrail.operators.funnel import invalid_funnels
    from clicktrail.sources.tables import page_funnels

    from .conftest import data_dir

    funnels = page_funnels(spark, data_dir("sf0.01"))
    bad = {r["funnel_id"]: r["pages"] for r in invalid_funnels(funnels).collect()}
    texts = {r["funnel_id"]: r["pages"] for r in funnels.collect()}
    expected = {
        i: t for i, t in texts.items()
        if any(not (e.lstrip("+-").isdigit() and e.lstrip("+-").isascii() and e[:1] not in (" ",)) for e in t.split(","))
    }
    assert bad == expected and bad
    steps = {r["funnel_id"] for r in funnel_steps(funnels).collect()}
    assert not steps & set(bad)
