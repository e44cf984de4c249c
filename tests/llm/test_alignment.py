"""Token alignment against a plain version that compares the places where tokens end."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from clicktrail.llm import alignment

SCHEMA = "doc_id long, text string, links string, groups string"
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "Ünïcödé ß 日本語 🙂 text", "tab\t and\r\n\nlines  ",
    "a ▁ mark that pieces can't spell", "<|endoftext|> and </s> are text here", "\u0000 zero", "x" * 5000, "12345 " * 300,
]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.TokenizerPair.read(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(text: str | None, tools: alignment.Tokenizers, reference: tokenizers.Tokenizer) -> list[tuple[list, list]]:
    """Groups of token ids, found by walking both sequences."""
    if not text:
        return []
    first = reference.encode(" " + text, add_special_tokens=False).ids
    second = tools.second.encode(text)
    if b"".join(tools.second_bytes[i] for i in second) != (" " + text).encode():
        return []
    groups, sides, reached = [], ([], []), [0, 0]
    todo = [(tools.first_bytes, first[::-1]), (tools.second_bytes, second[::-1])]
    while todo[0][1] or todo[1][1]:
        side = 0 if reached[0] <= reached[1] else 1
        token = todo[side][1].pop()
        sides[side].append(token)
        reached[side] += len(todo[side][0][token])
        if reached[0] == reached[1]:
            groups.append(sides)
            sides = ([], [])
    return groups


def test_groups_and_links(spark, pair):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab \n.é9") for _ in range(rng.randrange(200))) for _ in range(60)]
    tools = alignment.tokenizers_of(pair)
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    want = [plain_groups(text, tools, reference) for text in texts]
    links = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)

    docs = spark.createDataFrame([(i, t, "clashing", "names") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in alignment.rate_links(alignment.align_tokens(docs, pair, lot_bytes=900), pair).collect()}
    for i, groups in enumerate(want):
        row = got[i]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in sides) for sides in groups)
        assert (row.n_first, row.n_second) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row.n_groups == len(row.links) == len(groups)
        assert row.count_sum == sum(links[a[-1], b[-1]] for a, b in groups)
        assert row.n_best == sum(links[a[-1], b[-1]] == highest[b[-1]] for a, b in groups)
    assert any(want[6]) and not want[8]


def test_no_documents(spark, pair):
    aligned = alignment.align_tokens(spark.createDataFrame([], SCHEMA), pair)
    assert alignment.rate_links(aligned, pair).collect() == []
