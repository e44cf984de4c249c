"""Hashes of words, byte strings and their windows, computed over Arrow text columns.

All hashes here come from prefix sums.  With byte values v and an odd
multiplier m, P[i] = v[0] m^0 + ... + v[i-1] m^(i-1) modulo 2^64, so the hash
of bytes [a, b) is (P[b] - P[a]) m^-a: one subtraction and one product for any
length.  A final mix spreads the result over all 64 bits.  The same sums over
word hashes give the hash of any run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
MULTIPLIER = 6364136223846793005
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1), base, dtype=np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = held
    return held[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values, another one for each seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int = 0, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z as a-z if `lower`."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes, seed + 1000)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(MULTIPLIER, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes of the spans [start, end) of the values that `sums` was made from."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts], seed)


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in pieces of whole texts, about `limit` bytes each: the number
    of the first text, the bytes, and where each text starts and the last ends.

    A null text is an empty one.  A text longer than `limit` is a piece alone.
    """
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, a run of bytes outside SPACES within one
    text, and for each text the number of words before it (one more at the end)."""
    is_space = np.zeros(256, dtype=bool)
    is_space[list(SPACES)] = True
    inside = ~is_space[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    after = np.append(inside, False)
    edges = bounds[bounds < len(data)]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[edges] = True
    starts_text[len(data)] = True
    starts = np.flatnonzero(inside & (~before[:-1] | starts_text[:-1]))
    ends = np.flatnonzero(inside & (~after[1:] | starts_text[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def text_of(bounds: np.ndarray) -> np.ndarray:
    """For each item between the bounds, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
