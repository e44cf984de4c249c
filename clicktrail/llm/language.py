"""Language identification by cross-parsing.

Each language is represented by a sample of its texts, held as a suffix
automaton, which recognises every substring of the sample.  A text is cut
greedily into the longest phrases that occur in a sample.  The language whose
sample needs the fewest phrases for the text is the one it is written in: this
number, times the logarithm of the sample's length and by the text's length,
estimates the cross entropy between the two.

Letters are compared as UTF-8 bytes, A-Z as a-z, and everything else in ASCII
as a space.  Long texts are parsed in stretches side by side, all languages at
once; a stretch starts a new phrase, for every language alike.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.text_hashes import text_pieces

# The sample of a language: so many texts, and so many characters from anywhere in each.
SAMPLE_TEXTS = 60
SAMPLE_CHARS = 400
STRETCH = 512
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start.  A sequence can be
    followed from there exactly if it occurs in `codes`."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in codes:
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and code not in edges[p]:
            edges[p][code] = state
            p = link[p]
        if p >= 0:
            q = edges[p][code]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = clone
                while p >= 0 and edges[p].get(code) == q:
                    edges[p][code] = clone
                    p = link[p]
        last = state
    return edges


def plain_bytes() -> np.ndarray:
    """A-Z as a-z, other ASCII characters that are no letters as a space, the rest as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[c for c in range(128) if not (97 <= table[c] <= 122)]] = 32
    return table


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A class for each byte, the states' transitions by class for all samples in
    one table, and each sample's first state.

    Where a state has no transition, the table holds the complement of the state
    that a new phrase with this byte leads to.  Class 0 pads short stretches:
    it leads to the start and ends no phrase.
    """
    plain = plain_bytes()
    texts = [plain[np.frombuffer(text, dtype=np.uint8)] for _, text in samples]
    known = np.unique(np.concatenate(texts))
    classes = np.ones(256, dtype=np.int32)  # 1: in no sample
    classes[known] = np.arange(2, len(known) + 2)
    classes = classes[plain]
    width = len(known) + 2
    tables, roots, base = [], [], 0
    for text in texts:
        edges = suffix_automaton(classes[text].tolist())
        new_phrase = np.full(width, base, dtype=np.int32)
        for code, state in edges[0].items():
            new_phrase[code] = base + state
        table = np.tile(~new_phrase, (len(edges), 1))
        for state, out in enumerate(edges):
            table[state, list(out)] = [base + s for s in out.values()]
        table[:, 0] = base
        tables.append(table)
        roots.append(base)
        base += len(edges)
    return classes, np.concatenate(tables), np.array(roots, dtype=np.int32)


def phrase_counts(data: np.ndarray, bounds: np.ndarray, samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """For each text and sample, the number of phrases after the first."""
    classes, table, roots = parser(samples)
    width = table.shape[1]
    table = table.ravel()
    stretches = -(-np.diff(bounds) // STRETCH)
    owner = np.repeat(np.arange(len(stretches)), stretches)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    starts = bounds[owner] + number * STRETCH
    lengths = np.minimum(STRETCH, bounds[owner + 1] - starts)
    # Long stretches first: each step works on those that still go on.
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, owner = starts[order], lengths[order], owner[order]
    codes = classes[data]
    state = np.repeat(roots[:, None], len(starts), axis=1)
    counts = np.zeros(state.shape, dtype=np.int32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active):
        to = table[state[:, :n] * width + codes[starts[:n] + step]]
        ended = to >> 31  # -1 where a phrase ended
        counts[:, :n] -= ended
        state[:, :n] = to ^ ended
    return np.stack([np.bincount(owner, weights=c, minlength=len(stretches)) for c in counts], axis=1)


def language_samples(docs: DataFrame, seed: int = 0, texts: int = SAMPLE_TEXTS,
                     chars: int = SAMPLE_CHARS) -> tuple[tuple[str, bytes], ...]:
    """The sample of each `lang` in `docs` (doc_id, text, lang): a stretch of each of
    the texts with the least hash of their id.

    Where in its text a stretch lies is chosen by hash too, so that headers and
    notices, perhaps in another language, count no more than their share of the
    texts.  Rows without a text or language are left out; repeated rows count each time.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "sample")
    places = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.lit(seed), "text"), places).cast("int") + 1
    rows = (
        docs.where("lang is not null and text is not null")
        .select("doc_id", "lang", F.substring("text", place, F.lit(chars)).alias("sample"))
        .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= texts)
        .groupBy("lang").agg(F.array_sort(F.collect_list("sample")).alias("samples"))
    )
    return tuple(sorted((r.lang, "\n".join(r.samples).encode()) for r in rows.collect() if any(r.samples)))


def identify_language(samples: tuple[tuple[str, bytes], ...]):
    """A function from a text column to a struct of `lang` and `score`.

    The score is the share of phrases that the best language saves over the
    second best, 0 to 1 (1 if there is only one).  Of equally good languages the
    first by name wins.  Null texts and texts without a letter are `und`, score 0.
    Repeated rows get the same result.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        names = [name for name, _ in samples]
        langs, scores = [], []
        for _, data, bounds in text_pieces(texts):
            lengths = np.array([len(text) for _, text in samples])
            cost = (phrase_counts(data, bounds, samples) + 1) * np.log2(lengths + 2)
            first = np.argmin(cost, axis=1)
            ranked = np.sort(cost, axis=1)
            langs.extend(names[i] for i in first)
            scores.append(1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(cost)))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"])

    def identify(text):
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(has_letter, best(text)).otherwise(nothing) if samples else nothing

    return identify
