"""The corpus queries over a folder of tables: their columns, one row per document, and held-out folds."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from clicktrail.llm import queries

COLUMNS = {
    queries.document_fingerprints: "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next",
    queries.source_mix: "doc_id size source_size target taken",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.license_mentions: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.copy_groups: "doc_id keep_id group_size kept text_sha256",
    queries.encoded_documents: "doc_id pieces restored",
    queries.repeated_strings: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.near_copy_groups: "doc_id n_shingles component_id",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.aligned_tokens: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents in two invented languages; those with `grob` are toxic."""
    rng = random.Random(12)
    syllables = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["schu", "gen", "tz", "ope"]}
    out = []
    for i in range(80):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(60)] + ["grob"] * (12 if i % 5 == 0 else 0)
        out.append((i, " ".join(words), lang, f"s{i % 3}", 0))
    return out + [(90, None, None, None, None), (91, "", "aa", "s0", 0), (92, out[3][1], "aa", "s1", 0),
                  (93, "mail jo@example.com or (at) jo at example dot com, mit license", "aa", "s1", 0)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(path / "documents.parquet"))
    labels = [(i, 1, int("grob" in (text or ""))) for i, text, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_one_row_per_document(spark, folder, rows, query):
    found = query(spark, folder)
    assert set(COLUMNS[query].split()) <= set(found.columns)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == [r[0] for r in rows]


def test_folds_and_what_is_learnt_without_them(spark, folder, rows):
    texts = {r[0]: r for r in rows}
    for row in queries.document_languages(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.lang_pred == texts[row.doc_id][2] if row.doc_id < 80 else True
    for row in queries.toxicity_scores(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == int(row.score >= 0.3) and 0 <= row.score <= 1


def test_targets_of_sources(spark, folder, rows):
    """Weights 1, 2, 3, 1 for s0, s1, s2 and no source; a target stops at three times the source."""
    sizes: dict = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    total, weights = sum(sizes.values()), {"s0": 1, "s1": 2, "s2": 3, None: 1}
    capped: set = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        scale = rest / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and w * scale > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    want = {s: 3 * sizes[s] if s in capped else w * scale for s, w in weights.items()}
    got = {r.source: (r.source_size, r.target) for r in queries.source_mix(spark, folder).collect()}
    assert got == {s: (sizes[s], pytest.approx(want[s])) for s in sizes}


def test_spans_as_text(spark, folder):
    row = queries.personal_data_spans(spark, folder).where("doc_id = 93").first()
    assert (row.n_email, row.spans) == (1, "email:5:19,email:28:49")
    assert row.base_sha256 == hashlib.sha256(b"email:5:19").hexdigest()


def test_columns_of_top_phrases(spark, folder):
    assert queries.top_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
