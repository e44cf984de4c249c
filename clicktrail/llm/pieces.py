"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model cuts a text into pieces by merging neighbours, best merge
first.  With dropout some merges are skipped, so that the same word appears in
different segmentations and a language model learns from all of them.  Whether
a merge is skipped depends on a hash of the seed, the document, the word's place
in it and the merge's place in the word.  Every occurrence of a word is
therefore cut anew, while reruns, retried tasks and other partitionings give the
same pieces.

The texts can be restored exactly from the pieces, with any dropout.
Characters without a piece of their own, and the character that stands for a
space inside pieces, are written as byte pieces.

Merges never cross from a word to the next space, so texts are cut there.  Each
distinct word is merged once without dropout, and the merges made are noted.  An
occurrence that skips none of them has the same pieces: a skipped merge that
wasn't the best one at any time changes nothing.  Only the other occurrences are
merged one by one.  Words of similar length are merged side by side; long ones
take an agenda each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from clicktrail.llm.text_hashes import MULTIPLIER, mix, prefix_sums, span_hashes

SPACE = "▁"
# Characters that are encoded, and pieces that are decoded, at a time.
BATCH_CHARS = 1 << 19
BATCH_PIECES = 1 << 19
# Upper word lengths, in characters, of the groups that are merged side by side.
GROUP_LENGTHS = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 48)
KNOWN_WORDS = 400_000
# Rows that are merged side by side at a time.
MERGED_ROWS = 1 << 14
NO_MERGE = np.int32(2**31 - 1)


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a byte-pair model in the order of their ids, their scores,
    and the id of the piece for byte 0 (those of the other bytes follow it)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    special: frozenset[int]
    first_byte: int


def load_model(path: str) -> PieceModel:
    """Reads a SentencePiece model file of byte-pair type with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    bytes_ = [i for i in ids if model.is_byte(i)]
    if len(bytes_) != 256 or bytes_ != list(range(bytes_[0], bytes_[0] + 256)):
        raise ValueError(f"{path} has no piece for every byte")
    special = frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    return PieceModel(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), special, bytes_[0])


@dataclass(frozen=True)
class Merges:
    """Lookup tables of a model.

    char_ids: piece of each code point, -1 without one.  pairs: sorted, left id
    times the number of pieces plus right id; merged and ranks: what such a pair
    becomes and its rank, best first.
    """

    char_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    size: int
    first_byte: int

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.merged[at], -1), np.where(found, self.ranks[at], NO_MERGE)


@lru_cache(maxsize=2)
def merges_of(model: PieceModel) -> Merges:
    ids = {piece: i for i, piece in enumerate(model.pieces) if i not in model.special}
    char_ids = np.full(0x110000, -1, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1 and piece != SPACE:
            char_ids[ord(piece)] = i
    char_ids[ord(" ")] = ids[SPACE]
    rank_of = {score: r for r, score in enumerate(sorted({model.scores[i] for i in ids.values()}, reverse=True))}
    rows = sorted(
        (ids[piece[:cut]] * len(model.pieces) + ids[piece[cut:]], i, rank_of[model.scores[i]])
        for piece, i in ids.items() for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids)
    pairs, merged, ranks = map(np.array, zip(*rows))
    return Merges(char_ids, pairs, merged.astype(np.int32), ranks.astype(np.int32), len(model.pieces), model.first_byte)


def merge_places(left: np.ndarray, right: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the merge of the characters [left, right) and [right, end) of a word."""
    return mix((left.astype(np.uint64) << np.uint64(42)) ^ (right.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64))


def skipped(keys: np.ndarray, places: np.ndarray, dropout: float) -> np.ndarray:
    """Whether merges are skipped, by the keys of the words' occurrences and `merge_places`."""
    return mix(keys ^ places) < np.uint64(int(dropout * (2**64 - 1)))


def merge_words(ids: np.ndarray, keys: np.ndarray, merges: Merges, dropout: float,
                made: np.ndarray | None = None) -> np.ndarray:
    """Merges each row of character ids as far as it goes; rows are filled with -1.

    Each round makes the best merge of every row, the leftmost of equal ones.
    made: takes the `merge_places` of each row's merges, one column per round.
    """
    done = np.full(ids.shape, -1, dtype=np.int32)
    rows = np.arange(len(ids))
    places = np.tile(np.arange(ids.shape[1] + 1, dtype=np.int32), (len(ids), 1))  # first character of each piece
    length = (ids >= 0).sum(axis=1)
    places = np.minimum(places, length[:, None].astype(np.int32))

    def candidates(left, right, key, start, middle, end):
        into, rank = merges.look_up(left, right)
        if dropout > 0:
            rank = np.where(skipped(key, merge_places(start, middle, end), dropout), NO_MERGE, rank)
        return into, rank

    key_grid = np.repeat(keys[:, None], ids.shape[1] - 1, axis=1)
    into, rank = candidates(ids[:, :-1], ids[:, 1:], key_grid, places[:, :-2], places[:, 1:-1], places[:, 2:])
    while len(rows):
        best = rank.argmin(axis=1)
        here = np.arange(len(rows))
        live = rank[here, best] != NO_MERGE
        if not live.all():
            done[rows[~live], :ids.shape[1]] = ids[~live]
            rows, ids, keys, places, into, rank, best = (
                a[live] for a in (rows, ids, keys, places, into, rank, best))
            here = np.arange(len(rows))
            if not len(rows):
                break
        if made is not None:
            made[rows, made.shape[1] - ids.shape[1] + 1] = merge_places(
                places[here, best], places[here, best + 1], places[here, best + 2])
        ids[here, best] = into[here, best]
        if ids.shape[1] == 2:
            done[rows, 0] = ids[:, 0]
            break
        # Close the gap that the right-hand piece leaves.
        kept = np.ones(ids.shape, dtype=bool)
        kept[here, best + 1] = False
        ids = ids[kept].reshape(len(rows), -1)
        places = places[np.concatenate([kept, np.ones((len(rows), 1), dtype=bool)], axis=1)].reshape(len(rows), -1)
        kept = np.ones(rank.shape, dtype=bool)
        kept[here, best] = False
        into, rank = into[kept].reshape(len(rows), -1), rank[kept].reshape(len(rows), -1)
        # Only the pairs beside the new piece have changed.
        for at in (best - 1, best):
            beside = np.flatnonzero((at >= 0) & (at < ids.shape[1] - 1))
            at = at[beside]
            into[beside, at], rank[beside, at] = candidates(
                ids[beside, at], ids[beside, at + 1], keys[beside],
                places[beside, at], places[beside, at + 1], places[beside, at + 2])
    return done


def merge_long_word(ids: np.ndarray, key: np.uint64, merges: Merges, dropout: float) -> np.ndarray:
    """The same merges for one word, by an agenda of candidates."""
    piece = ids.tolist()
    n = len(piece)
    after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(lefts: list[int]) -> None:
        lefts = [i for i in lefts if i >= 0 and after[i] < n]
        if not lefts:
            return
        rights = [after[i] for i in lefts]
        into, rank = merges.look_up(np.array([piece[i] for i in lefts]), np.array([piece[i] for i in rights]))
        if dropout > 0:
            keys = np.full(len(lefts), key, dtype=np.uint64)
            out = skipped(keys, merge_places(np.array(lefts), np.array(rights), np.array([end[i] for i in rights])), dropout)
            rank = np.where(out, NO_MERGE, rank)
        for i, j, to, r in zip(lefts, rights, into.tolist(), rank.tolist()):
            if r != NO_MERGE:
                heapq.heappush(agenda, (r, i, j, end[j], to))

    propose(list(range(n)))
    while agenda:
        _, i, j, stop, to = heapq.heappop(agenda)
        if piece[i] < 0 or after[i] != j or end[i] != j or end[j] != stop:
            continue
        piece[i], piece[j], end[i], after[i] = to, -1, stop, after[j]
        if after[i] < n:
            before[after[i]] = i
        propose([before[i], i])
    return np.array([p for p in piece if p >= 0], dtype=np.int32)


def word_groups(lengths: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    """Words of similar length: the greatest length, and at most `MERGED_ROWS` words; None and the long ones last."""
    group = np.searchsorted(GROUP_LENGTHS, lengths)
    for number, upper in enumerate((*GROUP_LENGTHS, None)):
        words = np.flatnonzero(group == number)
        for first in range(0, len(words), MERGED_ROWS):
            yield upper, words[first:first + MERGED_ROWS]


def word_grid(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, upper: int) -> np.ndarray:
    """The character ids of each word as a row, filled with -1."""
    at = starts[:, None] + np.arange(upper)
    return np.where(np.arange(upper) < lengths[:, None], ids[np.minimum(at, len(ids) - 1)], -1)


def spread(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of `values` with these begins and lengths, one after another."""
    return values[np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def encode_texts(texts: list[str], salts: np.ndarray, model: PieceModel, dropout: float, seed: int,
                 known: dict[int, tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts in a row, and where each text's pieces end.

    salts: a number per text that varies its segmentations.  known: for words
    met before, by hash, their pieces without dropout and the merges that led
    there; the call adds to it.
    """
    merges = merges_of(model)
    chars = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), dtype=np.uint32)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ids = merges.char_ids[chars]
    alone = ids < 0
    space = chars == 32
    starts = alone.copy()
    starts[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
    starts[bounds[:-1][sizes > 0]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(chars))[:len(starts)]
    lengths = ends - starts

    words = span_hashes(prefix_sums(mix(chars.astype(np.uint64))), starts, ends, seed)
    keys, first, which = np.unique(words, return_index=True, return_inverse=True)
    if len(known) > KNOWN_WORDS:
        known.clear()
    key_list = keys.tolist()
    # With dropout hardly a long word skips nothing, so each is merged where it stands.
    plain = (lengths[first] <= GROUP_LENGTHS[-1]) | (dropout == 0)
    new = np.array([i for i, k in enumerate(key_list) if plain[i] and k not in known], dtype=np.int64)
    for upper, group in word_groups(lengths[first[new]]):
        group = new[group]
        at = first[group]
        no_keys = np.zeros(len(group), dtype=np.uint64)
        if upper is None:
            for i, word in zip(group.tolist(), at.tolist()):
                known[key_list[i]] = merge_long_word(ids[starts[word]:ends[word]], no_keys[0], merges, 0).tobytes(), b""
            continue
        made = np.zeros((len(group), upper - 1), dtype=np.uint64)
        merged = merge_words(word_grid(ids, starts[at], lengths[at], upper), no_keys, merges, 0, made)
        n_pieces = (merged >= 0).sum(axis=1)
        for i, row, n, path, n_made in zip(group.tolist(), merged, n_pieces.tolist(), made, (lengths[at] - n_pieces).tolist()):
            known[key_list[i]] = row[:n].tobytes(), path[:n_made].tobytes()
    # A character without a piece is a word of its own here: its UTF-8 bytes follow instead.
    for i in new[alone[starts[first[new]]]].tolist():
        spelled = np.frombuffer(chr(chars[starts[first[i]]]).encode(), dtype=np.uint8).astype(np.int32)
        known[key_list[i]] = (spelled + merges.first_byte).tobytes(), b""

    found = [known[k] if p else (b"", b"") for k, p in zip(key_list, plain.tolist())]
    pools = [np.frombuffer(b"".join(f[0] for f in found), dtype=np.int32)]
    counts = np.array([len(f[0]) // 4 for f in found], dtype=np.int64)
    begins, per_word = (np.cumsum(counts) - counts)[which], counts[which]
    if dropout > 0:
        text = np.searchsorted(bounds, starts, side="right") - 1
        places = mix(salts[text] + (starts - bounds[text]).astype(np.uint64), seed)
        path = np.frombuffer(b"".join(f[1] for f in found), dtype=np.uint64)
        steps = np.array([len(f[1]) // 8 for f in found], dtype=np.int64)
        n_steps = steps[which]
        out = skipped(np.repeat(places, n_steps), spread(path, (np.cumsum(steps) - steps)[which], n_steps), dropout)
        differs = ~plain[which]
        differs[np.repeat(np.arange(len(which)), n_steps)[out]] = True
        differs = np.flatnonzero(differs)
        offset = len(pools[0])
        for upper, group in word_groups(lengths[differs]):
            group = differs[group]
            if upper is None:
                rows = [merge_long_word(ids[starts[i]:ends[i]], places[i], merges, dropout) for i in group]
                pool, n_pieces = np.concatenate(rows), np.array([len(row) for row in rows], dtype=np.int64)
            else:
                merged = merge_words(word_grid(ids, starts[group], lengths[group], upper), places[group], merges, dropout)
                pool, n_pieces = merged[merged >= 0], (merged >= 0).sum(axis=1)
            begins[group], per_word[group] = offset + np.cumsum(n_pieces) - n_pieces, n_pieces
            pools.append(pool)
            offset += len(pool)
    total = np.concatenate([[0], np.cumsum(per_word)])
    return spread(np.concatenate(pools), begins, per_word), total[np.searchsorted(starts, bounds[1:])]


def encode(model: PieceModel, dropout: float = 0.1, seed: int = 0):
    """A function from a text column and a column of numbers (the documents'
    ids, or hashes of id and copy) to the text's piece ids.

    dropout: the share of merges that are skipped, 0 to below 1.  Null and empty
    texts have no pieces; a null id counts as 0.
    """
    known: dict[int, tuple[bytes, bytes]] = {}

    @F.arrow_udf("array<int>")
    def pieces_of(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        salts = mix(numbers.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64), seed)
        sizes = np.cumsum(pc.utf8_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64))
        parts, ends, first, offset = [], [np.zeros(1, dtype=np.int64)], 0, 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_CHARS, side="right")))
            some = texts.slice(first, last - first).fill_null("").to_pylist()
            pieces, stops = encode_texts(some, salts[first:last], model, dropout, seed, known)
            parts.append(pieces)
            ends.append(stops + offset)
            offset, first = offset + len(pieces), last
        flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(flat, pa.int32()))

    return pieces_of


def decode(model: PieceModel):
    """A function from a column of piece ids to the text; null and empty lists give an empty one."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        spelled = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
        for i in model.special:
            byte = i - model.first_byte
            spelled[i] = bytes([byte]) if 0 <= byte < 256 else b""
        sizes = np.array([len(s) for s in spelled])
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
        parts, first = [pa.array([], pa.string())], 0
        while first < len(lists):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BATCH_PIECES, side="right")) - 1)
            some = flat[bounds[first]:bounds[last]]
            data = b"".join(map(spelled.__getitem__, some.tolist()))
            cuts = np.append(0, np.cumsum(sizes[some]))[bounds[first:last + 1] - bounds[first]].tolist()
            # Without the space put before every text.
            parts.append(pa.array([data[a + 1:b].decode() for a, b in zip(cuts, cuts[1:])], pa.string()))
            first = last
        return pa.concat_arrays(parts)

    return text_of
