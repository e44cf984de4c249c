"""Page scores equal the fixed point computed by plain power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from clicktrail.operators.pagerank import page_rank_from_transitions
from clicktrail.plans import reports

from .conftest import data_dir
from .test_properties import frame


def brute_force(pairs, pages, damping=0.85, iterations=2000):
    index = {p: i for i, p in enumerate(sorted(pages))}
    n = len(index)
    w = np.zeros((n, n))
    for (a, b), count in pairs.items():
        w[index[a], index[b]] += count
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(iterations):
        follow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                follow += s[a] * w[a] / out[a]
            else:
                follow += s[a] / n
        s = (1 - damping) / n + damping * follow
    return {p: s[i] for p, i in index.items()}


def check(got_rows, expected):
    got = {r["page_id"]: r["score"] for r in got_rows}
    assert set(got) == set(expected)
    for page, score in expected.items():
        assert got[page] == pytest.approx(score, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_small_graph_with_a_dead_end(spark):
    # a: 1 -> 2 -> 3 -> 1 -> 2 ; b: 2 -> 4 ; page 4 never leads anywhere.
    rows = [("a", "2024-03-01 10:00:00", 1, 1, -1), ("a", "2024-03-01 10:00:01", 2, 2, -1),
            ("a", "2024-03-01 10:00:02", 3, 3, -1), ("a", "2024-03-01 10:00:03", 4, 1, -1),
            ("a", "2024-03-01 10:00:04", 5, 2, -1), ("b", "2024-03-01 10:00:00", 6, 2, -1),
            ("b", "2024-03-01 10:00:05", 7, 4, -1)]
    pairs = {(1, 2): 2, (2, 3): 1, (3, 1): 1, (2, 4): 1}
    check(page_rank_from_transitions(frame(spark, rows)).collect(), brute_force(pairs, {1, 2, 3, 4}))


def test_on_the_small_tables(spark):
    where = data_dir("sf0.001")
    transitions = reports.transition_counts(spark, where).collect()
    pairs = {(r["from_page"], r["to_page"]): r["transitions"] for r in transitions}
    pages = {r["page_id"] for r in reports.page_exit_rates(spark, where).collect()}
    check(reports.page_rank_from_transitions(spark, where).collect(), brute_force(pairs, pages, iterations=400))
