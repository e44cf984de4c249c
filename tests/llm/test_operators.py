"""The corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from clicktrail.llm import (
    anchor_dedup, exact_dedup, fingerprints, language, licenses, mixing, near_dedup, pieces, repeats, suffix_dedup, toxicity,
)
from clicktrail.llm.columns import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ior", "u", "é")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, short, long and repeated texts, shared passages and near copies."""
    rng = random.Random(5)
    passage, base = sentence(rng, 60), sentence(rng, 200)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "a", 4: "A b", 5: "a\nB", 6: sentence(rng, 9000)}
    for i in range(10, 30):
        out[i] = f"{sentence(rng, rng.randrange(50))}  {passage}\n{sentence(rng, rng.randrange(50))}"
    for i in range(30, 60):  # a family of near copies with up to 15 changed words
        words = base.split()
        for _ in range(rng.randrange(16)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out[i] = " ".join(words)
    for i in range(60, 70):
        out[i] = out[i - 50]
    out[70] = out[6] + " end"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", 0, "clashing name") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, texts):
    words = {i: words_of(t) for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    got = by_id(anchor_dedup.remove_repeated_passages(docs))
    for i, w in words.items():
        out = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(out))
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in out)


def test_repeated_strings(docs, texts):
    got, seen = by_id(suffix_dedup.remove_repeated_strings(docs)), set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        out = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                out[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(out))
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(out)))
        assert bytes(got[i].kept) == bytes(b for b, o in zip(data, out) if not o)


@pytest.mark.parametrize("small_group", [1, 24])
def test_near_duplicates(docs, texts, monkeypatch, small_group):
    monkeypatch.setattr(near_dedup, "SMALL_GROUP", small_group)
    sets = {}
    for i, text in texts.items():
        w = words_of((text or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, s in sets.items():
            for b, t in sets.items():
                if s & t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    got = by_id(near_dedup.near_duplicates(docs))
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == group


def test_similar_sets_meet_often_enough():
    """Sets that are just similar enough share the promised number of signatures."""
    rng = np.random.default_rng(0)
    for size in (4, 9, 20, 57, 130, 300, 700):
        for other in {size, size + size // 9, size * 5 // 4}:
            changed = int(near_dedup.most_differences(np.array(size + other), 80)) - (other - size)
            if changed < 0:
                continue
            pool = rng.integers(0, 2**63, size + other, dtype=np.uint64)
            common = size - changed // 2
            a, b = np.sort(pool[:size]), np.sort(np.append(pool[:common], pool[size:size + other - common]))
            sizes = np.array([size, other])
            text, sign = near_dedup.signatures(np.repeat([0, 1], sizes), np.concatenate([a, b]), sizes, 80)
            shared = set(sign[text == 0] & ~np.uint64(1)) & set(sign[text == 1] & ~np.uint64(1))
            least = near_dedup.least_meetings(sizes[:1], sizes[1:], 80)[0]
            assert len(shared) >= least or any(int(s) & 2 for s in shared)


def test_exact_copies(docs, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]+", "", t or "") for i, t in texts.items()}
    got = by_id(exact_dedup.find_owners(docs))
    for i, text in bare.items():
        same = [j for j in bare if bare[j] == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size) == (keep, len(same)) and got[i].kept == (i == keep)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_document_of_each_text_stays(spark):
    """Also where ids are missing or repeated."""
    rows = [(None, "one  text", "b"), (None, "one text", "a"), (None, "alone", "a"), (4, "twice", "a"), (4, "twice", "a"),
            (4, "same id", "a"), (7, "with id", "a"), (None, "with id", "a"), (5, "with id", "a"), (8, None, "a"), (9, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for parts in (1, 7):
        kept = exact_dedup.drop_copies(docs.repartition(parts))
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([
            (None, "one  text", "b"), (None, "alone", "a"), (4, "twice", "a"), (4, "same id", "a"), (5, "with id", "a"),
            (9, " ", "a")], key=str)


def test_near_copies_without_ids(spark):
    base = sentence(random.Random(8), 200)
    rows = [(None, base), (None, base + " end"), (None, sentence(random.Random(9), 50)), (3, base + " stop"), (6, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[3], rows[4]], key=str)


def test_trie_keeps_the_least_owner():
    trie = exact_dedup.PatriciaTrie()
    rng = random.Random(1)
    entered = [(bytes(rng.choices(b"ab", k=rng.randrange(6))), (0, False, i)) for i in range(300)]
    for text, owner in entered:
        trie.insert(text, owner)
    want = {t: (min(o for u, o in entered if u == t), sum(u == t for u, _ in entered)) for t, _ in entered}
    assert {t: (o, n) for t, o, n in trie.items()} == want


def test_mix_takes_each_target(docs):
    from pyspark.sql import functions as F

    sized = docs.withColumn("size", word_count(F.col("text")))
    targets = mixing.source_targets(mixing.cyclic_weights(mixing.source_sizes(sized)))
    rows = mixing.mix_sources(sized, targets).collect()
    sources = {r.source: r for r in rows}
    assert len(rows) == docs.count() and len(sources) == 4
    for source, one in sources.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == one.source_size and sum(r.taken for r in own) == int(one.target)
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(sized.repartition(3), targets).collect(), key=str)


def test_licenses(spark):
    rows = [(1, "Released under the MIT License."), (2, "licensed under\nCC BY-NC 4.0"), (3, None), (4, "the license"),
            (5, "x GNU General-Public LICENSE, apache license"), (6, "permitted under the law")]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].labels) for i in range(1, 7)] == [
        (1, 3, 3, ["mit"]), (0, None, None, ["cc-by-nc"]), (0, None, None, []), (0, None, None, []),
        (2, 2, 5, ["apache", "gpl"]), (0, None, None, [])]


def test_licenses_that_differ_in_a_word(spark):
    notices = {
        "Licensed under the Mozilla Public License, Version 2.0": ["mpl"],
        "The tool is released under the BSD license": ["bsd"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "CC BY-NC-SA 4.0, and parts under CC-BY": ["cc-by", "cc-by-nc-sa"],
        "under the GNU Lesser General Public License": ["gpl", "lgpl"],
        "Released under the permit license": [],
    } | {f"Some words before. {text}. And after.": [label] for label, text in licenses.LICENSE_TEMPLATES}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = by_id(licenses.scan_licenses(docs))
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())


def test_fingerprints(docs, texts):
    got = by_id(fingerprints.edit_resistance(docs))
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, third = texts[i] or "", len(texts[i] or "") // 3
        edited = text[:len(text) - third] + (texts[following] or "")[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[60].fingerprint == got[10].fingerprint


def test_texts_without_lexicon_terms_differ(spark):
    rows = [(i, "common words in most texts here") for i in range(20)]
    rows += [(30, "rare alpha"), (31, "rare beta gamma"), (32, "rare alpha"), (33, ""), (34, None), (35, "...")]
    got = by_id(fingerprints.edit_resistance(spark.createDataFrame(rows, "doc_id long, text string"), min_share=0.5, max_share=0.6))
    prints = {i: r.fingerprint for i, r in got.items()}
    assert prints[30] == prints[32] != prints[31] and prints[0] not in (prints[30], prints[33])
    assert prints[33] == prints[34] == prints[35] and got[31].near_next == 0


def test_languages_below_a_shared_header(spark):
    rng = random.Random(6)
    tongues = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "gen", "tz"]}
    header = "zzyx quorum vobis legalia nota " * 14  # longer than the stretch that is learnt of a text

    def text(lang):
        return " ".join("".join(rng.choices(tongues[lang], k=3)) for _ in range(300))

    known = spark.createDataFrame([(i, header + text(lang), lang) for i in range(20) for lang in tongues], "doc_id long, text string, lang string")
    identify = language.identify_language(language.language_samples(known))
    new = spark.createDataFrame([(lang, text(lang)[:300]) for lang in tongues for _ in range(10)], "lang string, text string")
    assert new.where(identify(new["text"])["lang"] != new["lang"]).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    tongues = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "gen", "tz"], "cc": ["éa", "oux", "çi"]}

    def text(lang):
        return " ".join("".join(rng.choices(tongues[lang], k=3)) for _ in range(40))

    known = spark.createDataFrame([(i, text(lang), lang) for i in range(20) for lang in tongues], "doc_id long, text string, lang string")
    identify = language.identify_language(language.language_samples(known))
    rows = spark.createDataFrame([(text(lang), lang) for lang in tongues] + [("12 !", "und"), (None, "und"), ("", "und")], "text string, lang string")
    assert all(r.found.lang == r.lang for r in rows.select("lang", identify(rows.text).alias("found")).collect())


def test_toxicity_of_held_out_texts(spark):
    """The word `grumbold` stands for an insult here."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, 30) + (" Grumbold!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learn = docs.where("doc_id < 300")
    model = toxicity.train(learn, learn.where("toxic = 1"), 0.2)
    for row in docs.where("doc_id >= 300").select("toxic", toxicity.toxicity_score(model)("text").alias("score")).collect():
        assert (row.score >= toxicity.THRESHOLD) == (row.toxic == 1)
    assert toxicity.fit([], [], 0.0).bias < 0


def test_pieces_match_the_library_and_decode(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    samples = [t or "" for t in texts.values()] + ["  two  ", "漢字\n\tx", "loooo" * 30, "▁"]
    for dropout in (0.0, 0.3):
        ids, ends = pieces.encode_texts(samples, np.arange(len(samples), dtype=np.uint64), model, dropout, 0, {})
        for text, begin, end in zip(samples, [0, *ends], ends):
            if "▁" not in text:
                assert library.decode(ids[begin:end].tolist()) == text
                assert dropout or ids[begin:end].tolist() == library.encode(text)
    encoded = docs.select("doc_id", "text", pieces.encode(model)("text", "doc_id").alias("pieces"))
    for row in encoded.select("text", pieces.decode(model)("pieces").alias("back")).collect():
        assert row.back == (row.text or "")


def test_every_occurrence_is_cut_anew(spark):
    """As if each had been merged by itself, also where the usual pieces are taken from the list of known words."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [" ".join(["international"] * 3000)]
    ids, _ = pieces.encode_texts(texts, np.array([7], dtype=np.uint64), model, 0.1, 0, {})
    cuts = Counter("|".join(model.pieces[i] for i in ids.tolist()).split("|▁")[1:])
    assert len(cuts) > 10

    merges, word = pieces.merges_of(model), " international"
    chars = merges.char_ids[np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)]
    places = pieces.mix(np.uint64(7) + np.arange(3000, dtype=np.uint64) * np.uint64(len(word)), 0)
    alone = [pieces.merge_long_word(chars, place, merges, 0.1) for place in places]
    assert np.concatenate(alone).tolist() == ids.tolist()

    docs = spark.createDataFrame([(1, texts[0], "en", "s", copy) for copy in (1, 2)],
                                 "doc_id long, text string, lang string, source string, copy int")
    first, second = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert first.pieces != second.pieces


def test_empty_tables(no_docs):
    for operator in (anchor_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
                     near_dedup.near_duplicates, exact_dedup.find_owners, licenses.scan_licenses,
                     fingerprints.edit_resistance):
        assert operator(no_docs).count() == 0
    assert language.language_samples(no_docs) == ()


def test_ranges_of_least_hashes_are_even():
    """Cores are the least of many hashes; no range may get much more than its share of them."""
    rng = np.random.default_rng(1)
    cores = rng.integers(0, 2**64, (40_000, 51), dtype=np.uint64).min(axis=1)
    for n_ranges in (16, 102):
        shares = np.bincount(repeats.range_of(cores, n_ranges), minlength=n_ranges) / len(cores)
        assert len(shares) == n_ranges and shares.max() < 2 / n_ranges


def test_decoding_in_lots(spark, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_PIECES", 50)
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", "one", " two  words ", "ünï 日本 ▁", "x" * 900, "end"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    restored = docs.select("doc_id", pieces.decode(model)(pieces.encode(model)("text", "doc_id")).alias("text"))
    assert [r.text for r in restored.orderBy("doc_id").collect()] == texts
