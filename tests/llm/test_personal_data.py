"""Personal data, plain and disguised.  All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from clicktrail.llm.personal_data import DETECTORS, KINDS, find_personal_data, passes_luhn, spans_in


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
}


def test_detectors_find_what_simple_patterns_find():
    rng = random.Random(2)
    for alphabet in ("a.@- ", "12. ", "10 -", "+12( )-."):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(45)))
            for kind, detect in zip(KINDS, DETECTORS):
                pattern, valid = PLAIN[kind]
                assert list(detect(text)) == [m.span() for m in re.finditer(pattern, text) if valid(m[0])], (kind, text)


def test_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text, kind, found", [
    ("write to john (at) mail dot example dot com now", "email", "john (at) mail dot example dot com"),
    ("john dot doe at example dot org", "email", "john dot doe at example dot org"),
    ("ana arroba ejemplo punto es", "email", "ana arroba ejemplo punto es"),
    ("me[at]example.org!", "email", "me[at]example.org"),
    ("me＠exаmple.com", "email", "me＠exаmple.com"),
    ("jo​hn@example.com", "email", None),  # the plain pattern finds a part of it
    ("at 192[.]0[.]2[.]7 now", "ip", "192[.]0[.]2[.]7"),
    ("one nine two dot zero dot two dot seven", "ip", "one nine two dot zero dot two dot seven"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("call plus four four 7700 nine zero zero one two three", "phone", "plus four four 7700 nine zero zero one two three"),
    ("look at example.com", "email", None),
    ("they met at home. dot com was over", "email", None),
    ("one two three, four five", "card", None),
])
def test_disguises(text, kind, found):
    spans = [(k, f"first line\n{text}"[a:b]) for k, a, b, disguised in spans_in(f"first line\n{text}", True) if disguised]
    assert spans == ([(kind, found)] if found else [])


def test_column_of_texts(spark):
    texts = [None, "", "no data", "b@example.com a@example.com, +44 20 7946 0018", "+44 20 7946 0018", "c (at) example dot com",
             "1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" * 100_000, "a dot " * 20_000]
    docs = spark.createDataFrame([(i, t, "clashing") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[3] == [("email", 0, 13, False), ("email", 14, 27, False), ("phone", 29, 45, False)]
    assert got[4] == [("phone", 0, 16, False)] and got[5] == [("email", 0, 22, True)]
    assert not any(got[i] for i in (0, 1, 2, 6, 7, 9, 10)) and len(got[8]) == 25_000
    assert find_personal_data(docs.limit(0)).collect() == []
