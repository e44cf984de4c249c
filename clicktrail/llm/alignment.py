"""Aligning the tokens that two tokenizers cut from the same text.

Both tokenizers cover the bytes of a text without gaps, so the places where a
token of each ends cut the text into groups: the smallest stretches that both
cut alike.  What one model learnt about the tokens of a group can be carried
over to the other model's tokens in it.

The groups are the components of overlapping tokens, found by pointer jumping.
Every token points to the token of the other tokenizer that covers its last
byte, the one that reaches farthest to the right of all it overlaps.  Doubling
the pointers leads each token to the last one of its group in a few vectorised
steps, however long the group is.

The last two tokens of a group end together; such a pair is a link.  In a link
the bytes of one token are the end of the other's, so the two vocabularies
alone bound how many different links there can be, at any size of the corpus.
Their counts are therefore held whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# How byte-level vocabularies split texts before merging: endings, words, numbers, symbols, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
LOT_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers, as the contents of their files: a byte-level JSON vocabulary and a piece model."""

    byte_level: bytes
    pieces: bytes

    @staticmethod
    def read(byte_level_path: str, piece_path: str) -> TokenizerPair:
        with open(byte_level_path, "rb") as a, open(piece_path, "rb") as b:
            return TokenizerPair(a.read(), b.read())


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    characters of Latin-1 mean themselves, the other bytes follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers ready for use, with the bytes of their tokens by id and all possible links."""

    def __init__(self, pair: TokenizerPair):
        import sentencepiece
        import tiktoken

        vocabulary = json.loads(pair.byte_level)
        symbols = byte_symbols()
        special = {t["id"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_sizes = np.array([len(t) for t in self.first_bytes])
        self.second_sizes = np.array([len(t) for t in self.second_bytes])
        self.links = self._possible_links()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes.fromhex(BYTE_PIECE.fullmatch(piece)[1])
        if self.second.is_control(i) or self.second.is_unknown(i):
            return b""
        return piece.replace(SPACE_MARK, " ").encode()

    def link_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.second_bytes) + second

    def _possible_links(self) -> np.ndarray:
        """The sorted keys of all pairs in which one token is the end of the other."""
        ids: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = {}, {}
        for known, tokens in zip(ids, (self.first_bytes, self.second_bytes)):
            for i, token in enumerate(tokens):
                if token:
                    known.setdefault(token, []).append(i)
        found = {(a, b) for token, firsts in ids[0].items() for cut in range(len(token))
                 for b in ids[1].get(token[cut:], ()) for a in firsts}
        found |= {(a, b) for token, seconds in ids[1].items() for cut in range(len(token))
                  for a in ids[0].get(token[cut:], ()) for b in seconds}
        pairs = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
        return self.link_keys(pairs[:, 0], pairs[:, 1])

    @property
    def second_of_link(self) -> np.ndarray:
        return self.links % len(self.second_bytes)


@lru_cache(maxsize=2)
def tokenizers_of(pair: TokenizerPair) -> Tokenizers:
    return Tokenizers(pair)


def last_of_group(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the last token of its group, as a number in the second sequence.

    The arguments are where the tokens end; both sequences end at the same place.
    """
    n = len(first_ends)
    over_first = np.searchsorted(second_ends, first_ends)
    over_second = np.searchsorted(first_ends, second_ends)
    together = first_ends[np.minimum(over_second, n - 1)] == second_ends if n else np.zeros(0, dtype=bool)
    farthest = np.concatenate([n + over_first, np.where(together, n + np.arange(len(second_ends)), over_second)])
    while True:
        jumped = farthest[farthest]
        if np.array_equal(jumped, farthest):
            return farthest[:n] - n, farthest[n:] - n
        farthest = jumped


@dataclass
class Aligned:
    """The tokens of several texts in a row.

    ids and ends: the tokens' ids and last bytes; text_ends: where each text's
    tokens end, by number; group: the number of every token's group.
    """

    ids: tuple[np.ndarray, np.ndarray]
    text_ends: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]
    links: np.ndarray
    group_ends: np.ndarray


def tokenize(texts: list[str], tools: Tokenizers) -> tuple[list[list[int]], list[list[int]]]:
    """The token ids of every text by both tokenizers; none where they don't restore the text."""
    whole = [(" " + text).encode() if text else b"" for text in texts]
    first = [tools.first.encode_ordinary(" " + text) if text else [] for text in texts]
    second = tools.second.encode(texts, num_threads=1)
    for i, data in enumerate(whole):
        if data != b"".join(map(tools.first_bytes.__getitem__, first[i])) or \
                data != b"".join(map(tools.second_bytes.__getitem__, second[i])):
            first[i], second[i] = [], []
    return first, second


def align(texts: list[str], tools: Tokenizers) -> Aligned:
    ids, ends, text_ends = [], [], []
    for tokens, sizes in zip(tokenize(texts, tools), (tools.first_sizes, tools.second_sizes)):
        flat = np.fromiter(chain.from_iterable(tokens), dtype=np.int64, count=sum(map(len, tokens)))
        ids.append(flat)
        ends.append(np.cumsum(sizes[flat]))
        text_ends.append(np.cumsum([len(some) for some in tokens], dtype=np.int64))
    last_first, last_second = last_of_group(*ends)
    ends_group = np.flatnonzero(last_second == np.arange(len(last_second)))
    group = np.searchsorted(ends_group, last_first), np.searchsorted(ends_group, last_second)
    partner = np.searchsorted(ends[0], ends[1][ends_group])
    links = np.searchsorted(tools.links, tools.link_keys(ids[0][partner], ids[1][ends_group]))
    return Aligned(tuple(ids), tuple(text_ends), group, links, np.searchsorted(ends_group, text_ends[1]))


# What stands before a token in the written groups: nothing, or the sign for the next token,
# the next group, or the other tokenizer's side.
SIGNS = (b"", b",", b";", b"|")


@lru_cache(maxsize=1)
def written_ids(n: int) -> tuple[list[bytes], np.ndarray]:
    written = [sign + str(i).encode() for sign in SIGNS for i in range(n)]
    return written, np.array([len(w) for w in written])


def written_groups(found: Aligned, n_ids: int) -> list[str]:
    """The groups of every text as `a1,a2|b1;a3|b2,b3`: the ids of both tokenizers in order."""
    first, second = found.group
    n_groups = len(found.links)
    per_group = np.bincount(first, minlength=n_groups), np.bincount(second, minlength=n_groups)
    before = [np.cumsum(n) - n for n in per_group]
    # Each group lists its first tokens, then its second ones.
    at_first = np.arange(len(first)) + before[1][first]
    at_second = np.arange(len(second)) + (before[0] + per_group[0])[second]
    codes = np.zeros(len(first) + len(second), dtype=np.int64)
    codes[at_first], codes[at_second] = found.ids[0] + n_ids, found.ids[1] + n_ids
    codes[at_first[before[0]]] += n_ids
    codes[at_second[before[1]]] += 2 * n_ids
    total = found.text_ends[0] + found.text_ends[1]
    begins = np.append(0, total[:-1])
    codes[begins[total > begins]] %= n_ids
    written, sizes = written_ids(n_ids)
    data = b"".join(map(written.__getitem__, codes.tolist())).decode()
    cuts = np.append(0, np.cumsum(sizes[codes]))[np.append(0, total)].tolist()
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


ALIGNED = "doc_id long, n_first long, n_second long, n_groups long, groups string, links array<int>"


def align_tokens(docs: DataFrame, pair: TokenizerPair, lot_bytes: int = LOT_BYTES) -> DataFrame:
    """Cuts every text with both tokenizers and groups the tokens that cover the same bytes.

    docs: doc_id, text; other columns are ignored.  Gives doc_id, the numbers of
    tokens and groups, `groups` written as `a1,a2|b1;a3|b2,b3`, and `links`, the
    pair that ends each group, as its place among all possible links.  A space
    is put before every text.  A null or empty text, and one that a tokenizer
    doesn't restore byte by byte, has no tokens.  Repeated rows and null ids stay.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers_of(pair)
        n_ids = max(len(tools.first_bytes), len(tools.second_bytes))
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(sizes):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + lot_bytes, side="right")))
                texts = batch.column(1).slice(first, last - first).fill_null("").to_pylist()
                found = align(texts, tools)
                n_first, n_second, n_groups = (
                    np.diff(ends, prepend=0) for ends in (*found.text_ends, found.group_ends))
                links = pa.ListArray.from_arrays(
                    pa.array(np.append(0, found.group_ends), pa.int32()), pa.array(found.links, pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(n_first), pa.array(n_second), pa.array(n_groups),
                    pa.array(written_groups(found, n_ids), pa.string()), links,
                ], ["doc_id", "n_first", "n_second", "n_groups", "groups", "links"])
                first = last

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def count_links(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often every possible link occurs.  Each task sends one row for a link that it meets."""
    n_links = len(tokenizers_of(pair).links)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_links, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=n_links)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met])], ["link", "n"])

    sums = aligned.select("links").mapInArrow(counted, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    counts = np.zeros(n_links, dtype=np.int64)
    counts[table["link"].to_numpy()] = table["n"].to_numpy()
    return counts


def rate_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Adds to stored results of `align_tokens` how common their links are in the whole corpus.

    n_best: the links that are the most frequent of all with the same second
    token, ties included; count_sum: the sum of all links' counts.
    """
    counts = count_links(aligned, pair)
    second = tokenizers_of(pair).second_of_link
    highest = np.zeros(second.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def rated(links: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        flat = links.flatten().to_numpy(zero_copy_only=False)
        sums = [np.diff(np.append(0, np.cumsum(values[flat]))[ends]) for values in (best.astype(np.int64), counts)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn("_rated", rated("links")).select(*aligned.columns, "_rated.n_best", "_rated.count_sum")
