"""Finding repeated windows: runs of a fixed number of units (bytes or words).

A corpus has a window for every unit, too many to shuffle.  Two steps keep the
shuffles small, and give the same result as comparing all windows.

First each text is cut into sites.  A site is a stretch of neighbouring windows
with one short run of units in common, its core, chosen so that equal windows
always lie in sites with equal cores.  A site sends the hash of its core and
the hash of its whole stretch.  Cores that occur once rule out their windows.
Sites with equal stretches are repeated as a whole.  Where a core is shared by
different stretches, which happens at the ends of repeated passages, the
windows themselves are compared in the second step; of equal stretches one
takes part.

Hashes travel as arrays, one row per task and range of hash values.  A passage
in a third of all texts would still crowd into one range, so each task first
compares its own sites, settles what it can, and sends on one or two of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text_hashes import mix, text_pieces

# Ranges of hash values for each shuffle partition; a task holds one at a time.
RANGES_PER_PARTITION = 2
# A task compares and passes on its sites when it holds so many.
HELD_SITES = 300_000
# So many settled sites travel together.
SETTLED_ROWS = 1 << 15
# Null ids take this one while documents are matched.
NO_ID = -(1 << 63)


@dataclass
class Sites:
    """Sites as columns: the hashes of core and stretch, the document, its first
    window and the number of windows, and whether the stretch is known to be repeated."""

    core: np.ndarray
    stretch: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    repeated: np.ndarray

    TYPES = {"core": np.uint64, "stretch": np.uint64, "doc": np.int64, "start": np.int32,
             "count": np.int32, "repeated": np.bool_}

    # What of a core travels.  Two cores that agree there have different stretches, so
    # their windows are compared one by one, and the result stays the same.
    SENT_CORE_BYTES = 6

    @staticmethod
    def to_bytes(name: str, values: np.ndarray) -> bytes:
        if name == "core":
            return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :Sites.SENT_CORE_BYTES].tobytes()
        return values.tobytes()

    @staticmethod
    def from_bytes(name: str, data: bytes) -> np.ndarray:
        if name == "core":
            sent = np.frombuffer(data, np.uint8).reshape(-1, Sites.SENT_CORE_BYTES)
            return np.pad(sent, ((0, 0), (0, 8 - Sites.SENT_CORE_BYTES))).view("<u8").ravel()
        return np.frombuffer(data, Sites.TYPES[name])

    def __getitem__(self, rows) -> Sites:
        return Sites(*(getattr(self, f.name)[rows] for f in fields(self)))

    def __len__(self) -> int:
        return len(self.core)

    @staticmethod
    def joined(parts: list[Sites]) -> Sites:
        return Sites(*(
            np.concatenate([getattr(p, name) for p in parts] or [np.zeros(0)]).astype(kind, copy=False)
            for name, kind in Sites.TYPES.items()))


def compare(sites: Sites, keep_first: bool) -> tuple[Sites, np.ndarray, np.ndarray, np.ndarray]:
    """The sites sorted by core, and three flags for each of them.

    covered: all its windows are repeats.  With `keep_first`, a repeat is what
    occurs before, by document and place; without, what occurs anywhere else.
    open: its windows have to be compared one by one, as other stretches have
    the same core.  sample: the first of its stretch, for two stretches of each core.
    """
    order = np.argsort(sites.core, kind="stable")
    core = sites.core[order]
    lone = np.ones(len(core), dtype=bool)
    lone[1:] &= core[1:] != core[:-1]
    lone[:-1] &= core[1:] != core[:-1]
    at = np.flatnonzero(~lone)
    rows = order[at]
    order[at] = rows[np.lexsort((sites.start[rows], sites.doc[rows], sites.stretch[rows], sites.core[rows]))]
    sites = sites[order]
    if not len(sites):
        none = np.zeros(0, dtype=bool)
        return sites, none, none, none
    new_core = np.append(True, sites.core[1:] != sites.core[:-1])
    first = new_core | np.append(True, sites.stretch[1:] != sites.stretch[:-1])
    # A repeated row of the table is no repeat.
    same_place = ~first & np.append(False, (sites.doc[1:] == sites.doc[:-1]) & (sites.start[1:] == sites.start[:-1]))
    core_of, stretch_of = np.cumsum(new_core) - 1, np.cumsum(first) - 1
    stretches = np.bincount(core_of[first])
    places = np.bincount(stretch_of, weights=~same_place)
    known = np.bincount(stretch_of, weights=sites.repeated) > 0
    nth = stretch_of - stretch_of[np.flatnonzero(new_core)][core_of]
    covered = ~first & ~same_place if keep_first else ((places > 1) | known)[stretch_of]
    return sites, covered, first & (stretches[core_of] > 1), first & (nth < 2)


PACKED = "range int, settled boolean, core binary, stretch binary, doc binary, start binary, count binary, repeated binary"
FOUND = "doc long, start long, count int, covered boolean"


def packed(sites: Sites, ranges: np.ndarray, settled: bool) -> Iterator[dict]:
    """One row for each run of equal `ranges`; for settled sites `repeated` says if they are covered."""
    cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else []
    for begin, end in zip(cuts, [*cuts[1:], len(ranges)]):
        yield {"range": int(ranges[begin]), "settled": settled} | {
            name: b"" if settled and name in ("core", "stretch") else Sites.to_bytes(name, getattr(sites, name)[begin:end])
            for name in Sites.TYPES}


def range_of(core: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range that each core belongs to.  Cores may be chosen for their small hashes, so these are mixed once more."""
    return ((mix(core, 3) >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)


def compare_in_task(parts: list[Sites], n_ranges: int, keep_first: bool) -> pa.RecordBatch:
    """What a task knows after comparing its own sites, and what it has to send on."""
    sites, covered, open_, sample = compare(Sites.joined(parts), keep_first)
    sent = sites[sample]
    if not keep_first:
        sent.repeated = covered[sample]
    ranges = range_of(sent.core, n_ranges)
    order = np.lexsort((sent.start, sent.doc, ranges))  # neighbours of one document compress well
    rows = list(packed(sent[order], ranges[order], False))
    # Settled sites go anywhere, so a frequent core doesn't fill one range.
    done = covered & ~(sample & ~np.bool_(keep_first))
    settled = Sites.joined([sites[done], sites[open_ & ~sample]])
    settled.repeated = np.arange(len(settled)) < done.sum()
    somewhere = int(sent.core[0] % np.uint64(n_ranges)) if len(sent) else 0
    rows.extend(packed(settled, (somewhere + np.arange(len(settled)) // SETTLED_ROWS) % n_ranges, True))
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("range", pa.int32()), ("settled", pa.bool_()), *((name, pa.binary()) for name in Sites.TYPES)]))


def compare_range(table: pa.Table, keep_first: bool) -> pa.Table:
    """Compares all sites of one range of core hashes: PACKED rows to FOUND rows."""
    settled = table["settled"].to_numpy()
    columns = {name: table[name].to_pylist() for name in Sites.TYPES}

    def read(name: str, which: bool) -> np.ndarray:
        return Sites.from_bytes(name, b"".join(v for v, s in zip(columns[name], settled) if s == which))

    sites, covered, open_, _ = compare(Sites(*(read(name, False) for name in Sites.TYPES)), keep_first)
    out = {name: np.concatenate([getattr(sites, name)[covered], getattr(sites, name)[open_], read(name, True)])
           for name in ("doc", "start", "count")}
    out["start"] = out["start"].astype(np.int64)
    state = np.concatenate([np.ones(covered.sum(), bool), np.zeros(open_.sum(), bool), read("repeated", True)])
    return pa.table({**out, "covered": state}, schema=pa.schema(
        [("doc", pa.int64()), ("start", pa.int64()), ("count", pa.int32()), ("covered", pa.bool_())]))


def found_sites(packed_rows: DataFrame, keep_first: bool) -> DataFrame:
    return packed_rows.groupBy("range").applyInArrow(lambda table: compare_range(table, keep_first), FOUND)


# From bytes and text bounds to sites, whose `doc` is the number of the text.
SiteFinder = Callable[[np.ndarray, np.ndarray], Sites]
# From bytes, text bounds and, for each text, the first windows and numbers of windows to compare, to
# sites of one window each.
WindowFinder = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Sites]


def repeated_windows(docs: DataFrame, find_sites: SiteFinder, find_windows: WindowFinder,
                     keep_first: bool) -> DataFrame:
    """`docs` (doc, text) with `repeats`, the repeated windows of each text: a list
    of numbers, first window times 2^20 plus the number of windows from there on.

    Documents are known by `doc`; a repeated row of the table is the same document.
    """
    n_ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sites_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for first, data, bounds in text_pieces(batch.column(1)):
                sites = find_sites(data, bounds)
                sites.doc = ids[first + sites.doc]
                parts.append(sites)
                if sum(map(len, parts)) > HELD_SITES:
                    yield compare_in_task(parts, n_ranges, keep_first)
                    parts = []
            yield compare_in_task(parts, n_ranges, keep_first)

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for first, data, bounds in text_pieces(batch.column(1)):
                text, start, count = spans_of(batch.column(2).slice(first, len(bounds) - 1))
                sites = find_windows(data, bounds, text, start, count)
                sites.doc = ids[first + sites.doc]
                parts.append(sites)
                if sum(map(len, parts)) > HELD_SITES:
                    yield compare_in_task(parts, n_ranges, keep_first)
                    parts = []
            yield compare_in_task(parts, n_ranges, keep_first)

    def by_document(found: DataFrame, name: str) -> DataFrame:
        span = F.shiftleft("start", 20) + F.col("count")
        return found.groupBy("doc").agg(F.collect_list(span).alias(name))

    found = found_sites(docs.mapInArrow(sites_of, PACKED), keep_first)
    opened = docs.join(by_document(found.where("not covered"), "windows"), "doc", "left")
    compared = found_sites(opened.mapInArrow(windows_of, PACKED), keep_first).where("covered")
    return docs.join(by_document(found.where("covered").unionAll(compared), "repeats"), "doc", "left")


def spans_of(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first window and number of windows of each span in a column of `repeated_windows`."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), flat >> 20, flat & ((1 << 20) - 1)


def covered_units(bounds: np.ndarray, text: np.ndarray, start: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """A flag for each unit: whether one of the windows holds it."""
    edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
    begins = np.minimum(bounds[text] + start, bounds[text + 1])
    np.add.at(edges, begins, 1)
    np.add.at(edges, np.minimum(begins + count + window - 1, bounds[text + 1]), -1)
    return np.cumsum(edges)[:-1] > 0


def chosen_windows(bounds: np.ndarray, text: np.ndarray, start: np.ndarray, count: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of the spans: text number, and place in the piece."""
    at = np.flatnonzero(covered_units(bounds, text, start, count, 1))
    owner = np.searchsorted(bounds, at, side="right") - 1
    whole = at + window <= bounds[owner + 1]
    return owner[whole], at[whole]
