"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from clicktrail.llm import phrases
from clicktrail.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows: list[tuple[str | None, str | None]], min_count: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= min_count}
        inside = {q[i:i + k] for q, n in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if n >= own[q[i:i + k]]}
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, left, right = min(
                    (1000 * a * total // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                    for k in range(1, len(phrase)))
                out.add((lang, " ".join(phrase), a, left, right, total, score))
    return out


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(11)
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), (" ", "xx"), ("é" * 20_000, "en")]
    for i in range(300):
        words = [rng.choice(["a", "B", "b", "çe", "of", "New", "York", "x-y"]) + rng.choice([" ", " ", " \t", ", ", "\n", ""])
                 for _ in range(rng.randrange(60))]
        rows.append(("".join(words) + rng.choice(["", " salt and pepper", "in the long run", "K"]), [None, "en", "de"][i % 3]))
    return rows + rows[:50]


def test_same_as_counting_everything(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LOT_BYTES", 700)
    monkeypatch.setattr(phrases, "PHRASE_ROWS", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(None, t, lang, "clashing", 1) for t, lang in rows], SCHEMA).repartition(4)
    got = collocations(docs, min_count=12)
    assert got.columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(rows, 12)
    assert len(want) > 50 and {tuple(r) for r in got.collect()} == want


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_numbers_beyond_64_bits(spark, monkeypatch):
    """Counts as in a very large corpus, where the products need more than 64 bits."""
    a, left, right, total = 7 * 10**9, 9 * 10**10 + 7, 8 * 10**10 + 1, 10**13 + 3
    rows = [("en", "", total, 0), ("en", "long", left, 1), ("en", "run", right, 1), ("en", "long run", a, 2)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(
        rows, "lang string, phrase string, n long, words int"))
    row, = collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert row.score == 1000 * a * total // (left * right)
