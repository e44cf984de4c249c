"""Funnel depth, purchases and search success of sessions, against plain Python over whole sessions."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.operators.affinity import BLOCK, category_pair_affinity, count_meetings, similar_products
from clicktrail.operators.cohorts import user_retention_cohorts
from clicktrail.operators.progress import category_purchase_funnel, session_depths, sessions_reaching
from clicktrail.operators.searches import keyword_key, search_click_through
from clicktrail.plans.jobs import session_funnel_progress_job
from clicktrail.schema import ACTIONS

from .logs import action_line, actions_from_lines


def walk(spark, pages: list[int], session: str = "s"):
    """One session's rows on these pages, a second apart from just before midnight on."""
    lines = [action_line(session=session, page=p, time=f"2024-03-0{1 + (i > 2)} {23 if i <= 2 else 0}:59:{57 + i if i <= 2 else i:02d}")
             for i, p in enumerate(pages)]
    return actions_from_lines(spark, lines)


@pytest.mark.parametrize("pages, depth", [
    ([1, 2, 3], 3), ([1, 9, 2], 1), ([1, 2, 2, 3], 2), ([2, 3, 4], 0), ([1, 2, 1, 2, 3], 3), ([1, 2, 3, 4, 5, 6, 7, 8, 9], 8), ([5], 0),
])
def test_depth_counts_adjacent_pages(spark, pages, depth):
    assert [tuple(r) for r in session_depths(walk(spark, pages)).collect()] == [("s", depth)]


def test_depth_in_a_funnel_that_repeats_a_page(spark):
    assert session_depths(walk(spark, [3, 3, 4, 3, 4, 5]), (3, 4, 3, 4)).first().depth == 4
    with pytest.raises(ValueError):
        session_depths(walk(spark, [1]), range(63))


def test_every_depth_is_reported(spark, tmp_path):
    actions = walk(spark, [1, 2]).unionByName(walk(spark, [4], "t"))
    rows = {r.session_id: (r.depth, r.sessions_reaching) for r in session_funnel_progress_job(actions, str(tmp_path)).collect()}
    assert rows == {"s": (2, 1), "t": (0, 2)}
    depths = {r.depth: r.sessions_reaching for r in spark.read.parquet(str(tmp_path / "depths")).collect()}
    assert depths == {1: 1, 2: 1} | dict.fromkeys(range(3, 9), 0)
    assert {r.sessions_reaching for r in sessions_reaching(session_depths(actions.limit(0)), 8).collect()} == {0}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up actions with ties in time, repeated rows and one session that holds a third of all."""
    rng, out = random.Random(4), []
    for seq in range(900):
        session = "hot" if seq % 3 == 0 else f"s{rng.randrange(60)}"
        time = f"2024-03-01 10:{rng.randrange(8):02d}:{rng.randrange(0, 60, 20):02d}"
        click = rng.choice([-1, -1, 1, 2])
        ids = [rng.choice([None, "null", "1", "2,1", " 2,,1,1,", ",", "3"]) for _ in range(2)]
        keyword = rng.choice([None, "null", "Shoe", "shoe ", "ｓｈｏｅ", "café", "café", " \t", "NULL"])
        row = ("2024-03-01", seq % 9, session, 1, time, keyword, click, -1, ids[0], None, ids[1], None, None, seq)
        out += [row] * (2 if seq % 50 == 0 else 1)
    return out


@pytest.fixture(scope="module")
def actions(spark, rows):
    return spark.createDataFrame(rows, ACTIONS).repartition(4)


def in_sessions(rows: list[tuple]) -> dict[str, list[tuple]]:
    sessions = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[4], r[13])):
        sessions[row[2]].append(row)
    return sessions


def test_purchases(actions, rows):
    want = defaultdict(lambda: [0, 0, 0])
    for session in in_sessions(rows).values():
        reached = defaultdict(int)
        for row in session:
            if row[6] != -1:
                stage, ids = 0, [str(row[6])]
            elif row[8] not in (None, "null"):
                stage, ids = 1, row[8].split(",")
            elif row[10] not in (None, "null"):
                stage, ids = 2, row[10].split(",")
            else:
                continue
            for category in {i for i in ids if i}:
                reached[category] += reached[category] == stage
        for category, stages in reached.items():
            for stage in range(stages):
                want[category][stage] += 1
    got = {r.category_id: r for r in category_purchase_funnel(actions).collect()}
    assert {c: [r.clicked_sessions, r.ordered_sessions, r.paid_sessions] for c, r in got.items()} == dict(want)
    for r in got.values():
        assert r.order_rate == r.ordered_sessions / r.clicked_sessions
        assert r.pay_rate == (r.paid_sessions / r.ordered_sessions if r.ordered_sessions else None)


def test_searches(actions, rows):
    want = defaultdict(lambda: [0, 0])
    for session in in_sessions(rows).values():
        session = [r for r in session if r[5] not in (None, "null") or r[6] != -1]
        for at, row in enumerate(session):
            if row[5] not in (None, "null"):
                later = next((r for r in session[at:] if r[13] != row[13]), None)
                want[keyword_key(row[5])][0] += 1
                want[keyword_key(row[5])][1] += later is not None and later[6] != -1
    got = {r.keyword: [r.searches, r.clicked_searches] for r in search_click_through(actions).collect()}
    assert got == dict(want) and set(got) == {"shoe", "café", "", "null"}


def test_search_text_key():
    assert keyword_key("  Ｒｅｄ　  SHOES\n") == "red shoes" and keyword_key("é") == "é"
    assert keyword_key("\x1fa") == "\x1fa"  # a control character, not white space


def test_pairs_of_a_very_long_order(spark):
    n = 2 * BLOCK + 3
    orders = [",".join(str(1000 + i) for i in range(n)), "1000,1001,1001", "1000", "null", ","]
    actions = actions_from_lines(spark, [action_line(orders=o) for o in orders] + [action_line(orders="1000,1001", click=5)])
    got = {(r.category_a, r.category_b): r for r in category_pair_affinity(actions).collect()}
    assert len(got) == n * (n - 1) // 2 and all(a < b for a, b in got)
    assert [got["1000", "1001"][k] for k in ("baskets", "support", "lift")] == [2, 2 / 3, 2 * 3 / (3 * 2)]


@pytest.mark.parametrize("few", [0, 2, 6, 100])
def test_similar_products_with_busy_users(spark, few):
    """The same result wherever busy users begin."""
    rng = random.Random(7)
    clicked = {(user, product) for user in range(25) for product in rng.sample(range(30), rng.choice([1, 2, 3, 5, 28]))}
    users = defaultdict(set)
    for user, product in clicked:
        users[product].add(user)
    want = set()
    for a in users:
        common = {b: len(users[a] & users[b]) for b in users if b != a and users[a] & users[b]}
        order = sorted(common, key=lambda b: (-common[b] / len(users[a] | users[b]), b))
        want |= {(a, rank, b, common[b]) for rank, b in enumerate(order[:3], 1)}
    actions = actions_from_lines(spark, [action_line(user=u, click=1, product=p) for u, p in sorted(clicked)])
    assert {tuple(r)[:4] for r in similar_products(actions, 3, few).collect()} == want


def test_similar_products_counts_pairs_where_they_meet():
    """Products dealt into groups are counted in a table; only partners that can be among the best go on."""
    baskets = [[0, 1, 2, 3], [0, 1], [0, 1, 3], [2, 4]]
    users = [sum(i in b for b in baskets) for i in range(5)]
    batch = pa.RecordBatch.from_pydict({
        "numbers": pa.array(baskets[:3], pa.list_(pa.int32())), "users": [[users[i] for i in b] for b in baskets[:3]],
        "crowd": [[0] * len(b) for b in baskets[:3]]})
    found = [tuple(r.values()) for b in count_meetings(5, 2, 0, 1)((pa.scalar(1),), iter([batch])) for r in b.to_pylist()]
    assert found == [(1, 0, 3), (3, 0, 2)]


def test_retention_leaves_out_what_is_no_date(spark):
    actions = actions_from_lines(spark, [
        action_line(user=u, time=t) for u, t in [
            (1, "2024-02-28 10:00:00"), (1, "2024-03-01 10:00:00"), (1, "2024-03-01 10:00:00"), (2, "2024-02-28 00:00:00"),
            (2, "2024-02-30 00:00:00"), (3, "2024"), (4, "")]])
    got = sorted(tuple(r)[1:] for r in user_retention_cohorts(actions).collect())
    assert got == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]


def test_nothing_to_report(actions):
    none = actions.where(F.lit(False))
    for report in (session_depths, category_purchase_funnel, search_click_through, category_pair_affinity, user_retention_cohorts):
        assert report(none).collect() == []
