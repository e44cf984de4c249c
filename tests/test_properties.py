"""Properties over small random logs, checked against plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktrail.operators.categories import top_categories
from clicktrail.operators.funnel import page_conversion, page_conversion_composed
from clicktrail.operators.paths import next_actions, page_transitions
from clicktrail.operators.sessions import top_sessions_for_category, top_sessions_per_category
from clicktrail.schema import ACTIONS

SESSIONS = ["a", "b", "c", "crawler"]
TIMES = [f"2024-03-0{d} 10:{m:02d}:{s:02d}" for d in (1, 2) for m in (0, 1, 59) for s in (0, 30)]

row = st.tuples(st.sampled_from(SESSIONS), st.sampled_from(TIMES), st.integers(1, 5), st.integers(-1, 4))


@st.composite
def logs(draw):
    base = draw(st.lists(row, min_size=0, max_size=40))
    rows = [(s, t, i, p, c) for i, (s, t, p, c) in enumerate(base)]
    copies = draw(st.lists(st.sampled_from(rows), max_size=5)) if rows else []
    return rows + copies


def frame(spark, rows, partitions=3):
    data = [
        ("2024-03-01", 1, s, p, t, "null", c, -1, "null", "null", "null", "null", 1, seq)
        for s, t, seq, p, c in rows
    ]
    return spark.createDataFrame(data, ACTIONS).repartition(partitions)


def brute_steps(rows):
    by_session = {}
    for s, t, seq, p, _ in rows:
        by_session.setdefault(s, []).append((t, seq, p))
    steps = Counter()
    pairs = Counter()
    for s, items in by_session.items():
        items.sort()
        for i, (t, seq, p) in enumerate(items):
            nxt = items[i + 1][2] if i + 1 < len(items) else None
            steps[(s, i + 1, seq, p, nxt)] += 1
            if nxt is not None:
                pairs[(p, nxt)] += 1
    return steps, pairs


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=logs(), chunk=st.sampled_from([13, 15, 16, 19]), partitions=st.sampled_from([1, 4]))
def test_session_order_matches_plain_sort(spark, rows, chunk, partitions):
    got = next_actions(frame(spark, rows, partitions), chunk_chars=chunk).collect()
    steps, _ = brute_steps(rows)
    assert Counter((r["session_id"], r["step"], r["seq"], r["page_id"], r["to_page"]) for r in got) == steps


@SETTINGS
@given(rows=logs())
def test_a_session_of_k_rows_has_k_minus_1_transitions(spark, rows):
    got = page_transitions(frame(spark, rows)).groupBy("session_id").count().collect()
    sizes = Counter(s for s, *_ in rows)
    assert {r["session_id"]: r["count"] for r in got} == {s: k - 1 for s, k in sizes.items() if k > 1}


@SETTINGS
@given(rows=logs())
def test_one_scan_conversion_equals_composed(spark, rows):
    actions = frame(spark, rows)
    one = sorted(tuple(r) for r in page_conversion(actions, [1, 2, 3, 2, 4]).collect())
    two = sorted(tuple(r) for r in page_conversion_composed(actions, [1, 2, 3, 2, 4]).collect())
    assert one == two


@SETTINGS
@given(rows=logs())
def test_per_category_ranking_equals_union_of_single_rankings(spark, rows):
    actions = frame(spark, rows)
    leaders = top_categories(actions, 10).select("category_id")
    together = sorted(tuple(r) for r in top_sessions_per_category(actions, leaders, 3).collect())
    apart = []
    for r in leaders.collect():
        if r["category_id"].lstrip("-").isdigit() and r["category_id"] != "-1":
            apart += [tuple(x) for x in top_sessions_for_category(actions, int(r["category_id"]), 3).collect()]
    assert together == sorted(apart)


@SETTINGS
@given(rows=logs(), partitions=st.sampled_from([1, 2, 7]))
def test_results_do_not_depend_on_partitioning(spark, rows, partitions):
    one = sorted(tuple(r) for r in top_categories(frame(spark, rows, 1), 10).collect())
    many = sorted(tuple(r) for r in top_categories(frame(spark, rows, partitions), 10).collect())
    assert one == many
