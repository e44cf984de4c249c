"""The whole corpus pipeline on made-up documents with clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder aspen beech holly ivy".split()
SLURS = "grobnik zarkle plooth vexnar".split()  # stand for toxic words


def sentence(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, rows, labels = random.Random(3), [], []
    base = sentence(rng, 300)
    for i in range(240):
        toxic = i % 6 == 0
        text = sentence(rng, 60) + (" " + " ".join(rng.choices(SLURS, k=30)) if toxic else "")
        rows.append((i, text, "xx", "big" if i % 4 else "small", len(text)))
        labels.append((i, 1, int(toxic)))
    for i in range(5):
        rows.append((300 + i, base + " " * i, "xx", "big", 0))
        rows.append((400 + i, base.replace(" ", f" end{i} ", 1), "xx", "big", 0))
    rows += [(500, None, "xx", None, 0), (None, "without an id", None, "big", None), (501, "", "xx", "small", 0)]
    path = tmp_path_factory.mktemp("tables")
    clashing = [(*row, f"r{i}", "k", "s", "t", "c") for i, row in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " \
             "row string, key string, size string, target string, copy string"
    spark.createDataFrame(clashing, schema).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder)
        assert set(docs.columns) == set(columns), name
        assert {(r.row[0], r.key, r.size, r.target) for r in docs.select("row", "key", "size", "target").collect()} == {("r", "k", "s", "t")}
    ids = [r.doc_id for r in docs.collect()]
    assert len({i for i in ids if i is not None and i >= 300 and i < 500}) == 1 and {0, 1, 239} <= set(ids)


def test_run(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "lang", "source", "pieces"]
    ids = {r.doc_id for r in encoded.select("doc_id").collect()}
    toxic = set(range(0, 240, 6))
    assert len(ids & toxic) < 5 and len(ids & (set(range(240)) - toxic)) > 190


def test_run_without_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
