"""Removing byte strings that occur before, found by the hashes of anchored stretches.

Two texts share a string of `window` bytes exactly if two of their suffixes
agree that far.  Sorting the suffixes by their bytes would send every one of
them through the shuffle, `window` times the text.  Here suffixes are grouped
by hashes instead, in three steps, each over what the one before left undecided.

The first step compares anchors: of the short strings in a suffix's first
`window` bytes, the one with the least hash.  Equal strings have equal anchors
at the same place, and neighbouring suffixes mostly have theirs in common, so
they travel as one row.  The second compares all bytes that such neighbours
cover, and the last one the first `window` bytes of each suffix that is still
undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.repeats import NO_ID, Sites, chosen_windows, covered_units, repeated_windows, spans_of
from clicktrail.llm.text_hashes import byte_values, mix, prefix_sums, span_hashes, text_pieces

WINDOW = 100


def core_length(window: int) -> int:
    return max(1, window // 2)


def least_from(values: np.ndarray, width: int) -> np.ndarray:
    """For each place the least of `width` values from there on."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def suffix_sites(window: int):
    """First and second step: neighbouring suffixes with the same anchor are one site."""
    core = core_length(window)

    def find(data: np.ndarray, bounds: np.ndarray) -> Sites:
        if len(data) < window:
            return Sites.joined([])
        sums = prefix_sums(byte_values()[data])
        at = np.arange(len(data) - core + 1)
        grams = span_hashes(sums, at, at + core)
        # Hash above, place below: the first of equal ones is the least.
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        chosen = (least_from(ranked, window - core + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.searchsorted(bounds, np.arange(len(chosen)), side="right") - 1
        whole = np.arange(len(chosen)) + window <= bounds[text + 1]
        new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]) & whole
        starts = np.flatnonzero(new)
        last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
        stretch = span_hashes(sums, starts, last + window, 1) ^ mix((last - starts).astype(np.uint64), 2)
        return Sites(grams[chosen[starts]], stretch, text[starts], starts - bounds[text[starts]],
                     (last - starts + 1).astype(np.int32), np.zeros(len(starts), dtype=bool))

    return find


def suffix_starts(window: int):
    """Last step: the first `window` bytes of each suffix."""

    def find(data, bounds, text, start, count) -> Sites:
        owner, at = chosen_windows(bounds, text, start, count, window)
        return Sites(
            span_hashes(prefix_sums(byte_values()[data]), at, at + window),
            span_hashes(prefix_sums(byte_values(1)[data]), at, at + window),
            owner, at - bounds[owner], np.ones(len(at), dtype=np.int32), np.zeros(len(at), dtype=bool))

    return find


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes each byte that lies in a string of `window` bytes which also starts
    earlier: in a document with a smaller id, or before it in the same one.

    docs: doc_id, text.  Gives doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept, the other bytes; they may end inside a character.
    A null text is an empty one; a null id comes before all others.  A repeated
    row is the same document and gets the same result.  Ids must differ between
    different texts.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_pieces(batch.column(1)):
                n = len(bounds) - 1
                out = covered_units(bounds, *spans_of(batch.column(2).slice(first, n)), window)
                removed = np.append(0, np.cumsum(out))[bounds]
                begins = out.copy()
                begins[1:] &= ~out[:-1]
                texts_begin = bounds[:-1][np.diff(bounds) > 0]
                begins[texts_begin] = out[texts_begin]
                kept = data[~out].tobytes()
                ends = bounds - removed
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds)), pa.array(np.diff(removed)),
                    pa.array(np.diff(np.append(0, np.cumsum(begins))[bounds])),
                    pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    found = repeated_windows(keyed, suffix_sites(window), suffix_starts(window), keep_first=True)
    return found.mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
