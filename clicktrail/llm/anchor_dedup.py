"""Removing repeated passages, found by difference-cover anchors.

Only words at certain places are looked at: place i of a text is an anchor if i
modulo 21 is in a difference cover, a set in which every difference modulo 21
occurs.  Wherever two equal passages begin, there is then a shift below 21 at
which both have an anchor.  The words from there on, as many as a passage of
full length still has after any such shift, are hashed.  Equal hashes mark the
candidates, which are then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.repeats import NO_ID, Sites, chosen_windows, covered_units, repeated_windows, spans_of
from clicktrail.llm.text_hashes import byte_values, mix, prefix_sums, span_hashes, text_of, text_pieces, word_spans

WINDOW = 35
PERIOD = 21
# Every number modulo 21 is a difference of two of these.
COVER = (3, 6, 7, 12, 14)


def word_sums(data: np.ndarray, bounds: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over word hashes, and the word bounds of the texts."""
    starts, ends, words = word_spans(data, bounds)
    return prefix_sums(span_hashes(prefix_sums(byte_values(seed)[data]), starts, ends)), words


def anchor_sites(window: int):
    """Each anchor with the windows that it may lie in."""
    core = window - PERIOD + 1

    def find(data: np.ndarray, bounds: np.ndarray) -> Sites:
        sums, words = word_sums(data, bounds)
        text = text_of(words)
        at = np.arange(len(text)) - words[text]
        size = np.diff(words)[text]
        anchors = np.flatnonzero(np.isin(at % PERIOD, COVER) & (at + core <= size) & (size >= window))
        text, at, size = text[anchors], at[anchors], size[anchors]
        first = np.maximum(at - (PERIOD - 1), 0)
        last = np.minimum(at, size - window)
        base = words[text]
        stretch = span_hashes(sums, base + first, base + last + window, 1) ^ mix(
            ((at - first) * PERIOD + last - first).astype(np.uint64), 2)
        return Sites(span_hashes(sums, anchors, anchors + core), stretch, text, first,
                     (last - first + 1).astype(np.int32), np.zeros(len(at), dtype=bool))

    return find


def word_windows(window: int):
    def find(data, bounds, text, start, count) -> Sites:
        sums, words = word_sums(data, bounds)
        others, _ = word_sums(data, bounds, 1)
        owner, at = chosen_windows(words, text, start, count, window)
        return Sites(span_hashes(sums, at, at + window), span_hashes(others, at, at + window),
                     owner, at - words[owner], np.ones(len(at), dtype=np.int32), np.zeros(len(at), dtype=bool))

    return find


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes each word that lies in `window` consecutive words which also start
    anywhere else, in the same document or another.

    docs: doc_id, text.  Words are what white space separates.  Gives doc_id,
    n_words, n_removed and kept, the other words joined by single spaces.  A null
    text has no words.  A repeated row is the same document and gets the same
    result.  Ids must differ between different texts.  `window` is at least 21.
    """
    if window < PERIOD:
        raise ValueError(f"a passage needs at least {PERIOD} words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_pieces(batch.column(1)):
                n = len(bounds) - 1
                starts, ends, words = word_spans(data, bounds)
                out = covered_units(words, *spans_of(batch.column(2).slice(first, n)), window)
                # Each kept word with one space after it.
                kept = ~out
                sizes = (ends - starts)[kept] + 1
                to = np.append(0, np.cumsum(sizes))
                take = np.repeat(starts[kept] - to[:-1], sizes) + np.arange(to[-1])
                text = np.append(data, 32).astype(np.uint8)[take]
                text[to[1:] - 1] = 32
                text = text.tobytes()
                left = np.append(0, np.cumsum(kept))[words]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(words)), pa.array(np.diff(words) - np.diff(left)),
                    pa.array([text[a:max(a, b - 1)].decode() for a, b in zip(to[left[:-1]], to[left[1:]])], pa.string()),
                ], ["doc", "n_words", "n_removed", "kept"])

    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    found = repeated_windows(keyed, anchor_sites(window), word_windows(window), keep_first=False)
    return found.mapInArrow(cut, "doc long, n_words long, n_removed long, kept string").select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept")
