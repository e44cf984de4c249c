"""Near-duplicate documents: an exact Jaccard join on word n-grams by PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in at most
k = (1 - t) / (1 + t) * (sum of their sizes) elements.  If the hash domain is cut
into more parts than that, and enough of them hold elements of a set, one of
these parts holds exactly the same elements in both sets.  So each set is sent
to one place per part, by a hash of what it holds there: its signatures.  The
number of parts depends on the size, so sets are put into bands of similar size.
A set signs for its own band and for the next, since a partner may be up to 1/t
times as large.  A set whose elements happen to fall into too few parts signs
with each element as well.

More follows from the same bound.  A set with p filled parts agrees with a
partner in p - k of them, so pairs that meet less often are no candidates.  Pairs
in a group of many documents aren't counted, as there are too many of them.
There, the parities of the sets' elements by hash are compared: every difference
between two sets changes one bit, so more than k different bits rule a pair out.

What remains is compared element by element.  No link is lost or invented.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.repeats import NO_ID
from clicktrail.llm.text_hashes import (
    byte_values, mix, prefix_sums, span_hashes, text_of, text_pieces, word_spans,
)

WORDS = 5
SIMILARITY = 80  # percent
BAND_RATIO = 1.25
# Mean number of elements in a part, for sets at the top of a band.
PART_ELEMENTS = 2.8
# Groups up to this size are written out as pairs and counted.
SMALL_GROUP = 24


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For pieces of the column: first text, number of texts, and text number
    and hash of each distinct n-gram, sorted.  A text with fewer words has all
    of them as its only one."""
    values = byte_values(lower=True)
    for first, data, bounds in text_pieces(texts):
        starts, ends, word_bounds = word_spans(data, bounds)
        sums = prefix_sums(span_hashes(prefix_sums(values[data]), starts, ends))
        owner = text_of(word_bounds)
        at, begin, end = np.arange(len(owner)), word_bounds[owner], word_bounds[owner + 1]
        at = at[(at + words <= end) | (at == begin)]
        owner, end = owner[at], end[at]
        hashes = span_hashes(sums, at, np.minimum(at + words, end))
        order = np.argsort(hashes)
        order = order[np.argsort(owner[order].astype(np.uint16 if len(bounds) < 1 << 16 else np.int64), kind="stable")]
        owner, hashes = owner[order], hashes[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(owner)]
        yield first, len(bounds) - 1, owner[new], hashes[new]


def band_starts() -> np.ndarray:
    """The least size of each band, up to 2^40."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] * BAND_RATIO))))
    return np.array(starts)


def most_differences(total: np.ndarray, similarity: int) -> np.ndarray:
    """The largest number of differences of two similar sets with `total` elements together."""
    return total * (100 - similarity) // (100 + similarity)


def signatures(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and signature of each part of each set.

    The last bit of a signature is 1 if it was made for the next band; the bit
    before it is 1 if it stands for one element of a set that fills too few parts.
    """
    starts = band_starts()
    band = np.searchsorted(starts, sizes, side="right") - 1
    texts, signs = [], []
    for further in (0, 1):
        # Only sets with room for a larger partner in the next band sign for it.
        signing = (sizes > 0) & ((further == 0) | (sizes * 100 >= starts[band + 1] * similarity))
        largest = starts[band + further + 1] - 1
        fill = least_fill(largest, similarity)
        parts = np.maximum(fill, np.ceil(largest / PART_ELEMENTS).astype(np.int64))
        chosen = signing[owner]
        text, element = owner[chosen], hashes[chosen]
        part = (mix(element, 11) % parts[text].astype(np.uint64)).astype(np.int64)
        place = (np.cumsum(parts) - parts)[text] + part
        order = np.argsort(place)
        place, element = place[order], element[order]
        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        held = np.add.reduceat(mix(element, 13), begins) if len(begins) else np.zeros(0, np.uint64)
        text, part = text[order][begins], part[order][begins]
        few = signing & (np.bincount(text, minlength=len(sizes)) < fill)
        salt = mix((band + further).astype(np.uint64), 17)
        spelled = few[owner]
        texts += [text, owner[spelled]]
        signs += [(mix(held ^ mix(part.astype(np.uint64), 19)) ^ salt[text]) & ~np.uint64(3) | np.uint64(further),
                  (mix(hashes[spelled], 23) ^ salt[owner[spelled]]) & ~np.uint64(3) | np.uint64(2 + further)]
    return np.concatenate(texts), np.concatenate(signs)


def least_fill(largest: np.ndarray, similarity: int) -> np.ndarray:
    """How many parts a set has to fill, in a band with sets of up to `largest` elements.

    One more than two sets can differ in, and some more for large sets: the
    surplus is the number of parts in which similar sets must agree.
    """
    return most_differences(2 * largest, similarity) + 1 + np.where(largest >= 256, largest // 32, 0)


def least_meetings(size: np.ndarray, other: np.ndarray, similarity: int) -> np.ndarray:
    """In how many parts similar sets of these sizes agree at least."""
    starts = band_starts()
    largest = starts[np.searchsorted(starts, np.maximum(size, other), side="right")] - 1
    return least_fill(largest, similarity) - most_differences(size + other, similarity)


def parities(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each text one bit for each hash value modulo a power of two of at least
    four times the set's size: whether an odd number of elements has it."""
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(sizes, 1) * 4)).astype(np.int64))
    begins = np.append(0, np.cumsum(bits))
    at = begins[owner] + (mix(hashes, 29) % bits[owner].astype(np.uint64)).astype(np.int64)
    data = np.packbits(np.bincount(at, minlength=begins[-1]) % 2 == 1).tobytes()
    cuts = begins // 8
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def folded(parity: np.ndarray, n: int) -> np.ndarray:
    """Parities for fewer hash values: n bytes of them."""
    while len(parity) > n:
        parity = parity[:len(parity) // 2] ^ parity[len(parity) // 2:]
    return parity


def not_ruled_out(parity: list[bytes], size: np.ndarray, others: list[bytes], other_size: np.ndarray,
                  similarity: int) -> np.ndarray:
    """Whether the sets may be similar by their sizes and parities, pair by pair."""
    most = most_differences(size + other_size, similarity)
    out = np.abs(size - other_size) <= most
    for i in np.flatnonzero(out):
        a, b = np.frombuffer(parity[i], np.uint8), np.frombuffer(others[i], np.uint8)
        n = min(len(a), len(b))
        out[i] = int(np.bitwise_count(folded(a, n) ^ folded(b, n)).sum()) <= most[i]
    return out


def set_hashes(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's whole set; equal sets have equal ones."""
    sums = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    for k, out in enumerate(sums):
        if len(begins):
            out[owner[begins]] = np.add.reduceat(mix(hashes, 31 + k), begins)
    return sums


SETS = "doc long, size int, parity binary, hash long, hash2 long"
SIGNED = "range int, doc binary, sign binary"
MET = "a long, b long, n int"


def sets_of(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, owner, hashes in shingle_sets(batch.column(1), words):
                sizes = np.bincount(owner, minlength=n)
                sums = set_hashes(owner, hashes, n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(sizes, pa.int32()),
                    pa.array(parities(owner, hashes, sizes), pa.binary()),
                    *(pa.array(s.view(np.int64)) for s in sums)], ["doc", "size", "parity", "hash", "hash2"])

    return measure


def signed_sets(words: int, similarity: int, n_ranges: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts, signs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            sums = np.zeros((2, len(ids)), np.uint64)
            for first, n, owner, hashes in shingle_sets(batch.column(1), words):
                text, sign = signatures(owner, hashes, np.bincount(owner, minlength=n), similarity)
                texts.append(first + text)
                signs.append(sign)
                sums[:, first:first + n] = set_hashes(owner, hashes, n)
            # Of equal sets only the one with the least id signs.
            order = np.lexsort((ids, sums[1], sums[0]))
            signing = np.ones(len(ids), dtype=bool)
            signing[order[1:]] = (np.diff(sums[:, order], axis=1) != 0).any(axis=0)
            texts, signs = np.concatenate(texts), np.concatenate(signs)
            docs, signs = ids[texts[signing[texts]]], signs[signing[texts]]
            ranges = ((signs >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(ranges, kind="stable")
            cuts = np.searchsorted(ranges[order], np.arange(n_ranges + 1))
            rows = [(r, docs[order[a:b]].tobytes(), signs[order[a:b]].astype(np.uint32).tobytes())
                    for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            # Inside a range the lower half of a signature is enough; a chance match only adds a candidate.
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.binary())], ["range", "doc", "sign"])

    return sign


def groups_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents and signatures sorted by signature, and begin and size of each group of at least two."""
    doc = np.frombuffer(b"".join(table["doc"].to_pylist()), np.int64)
    sign = np.frombuffer(b"".join(table["sign"].to_pylist()), np.uint32)
    order = np.lexsort((doc, sign & ~np.uint32(1)))
    doc, sign = doc[order], sign[order]
    begins = np.flatnonzero(np.append(True, (sign[1:] ^ sign[:-1]) > 1)[:len(sign)])
    sizes = np.diff(np.append(begins, len(sign)))
    return doc, sign, begins[sizes > 1], sizes[sizes > 1]


def meetings(table: pa.Table) -> pa.Table:
    """What one range of signatures shows: MET rows.

    For groups of up to SMALL_GROUP documents, each pair (a, b) and how often it
    meets; for larger ones their members, with the group as a, and n = 0.
    """
    doc, sign, begins, sizes = groups_of(table)
    large, large_sizes = begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]
    member = np.repeat(large - (np.cumsum(large_sizes) - large_sizes), large_sizes) + np.arange(large_sizes.sum())
    group = table["range"][0].as_py() * (1 << 32) + np.repeat(large, large_sizes)

    a, b, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    begins, sizes = begins[sizes <= SMALL_GROUP], sizes[sizes <= SMALL_GROUP]
    for apart in range(1, SMALL_GROUP):
        begins, sizes = begins[sizes > apart], sizes[sizes > apart]
        count = sizes - apart
        at = np.repeat(begins - (np.cumsum(count) - count), count) + np.arange(count.sum())
        # Two sets that both sign for the next band meet in their own band too.
        at = at[(sign[at] & sign[at + apart] & 1) == 0]
        a.append(doc[at])
        b.append(doc[at + apart])
        # A common element of two sets that fill too few parts counts as often as is ever asked for.
        n.append(np.where(sign[at] & 2, 1 << 24, 1))
    a, b, n = map(np.concatenate, (a, b, n))
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
    total = np.minimum(np.add.reduceat(n, first), 1 << 24) if len(first) else n
    kept = a[first] != b[first]
    return pa.table({
        "a": np.concatenate([a[first][kept], group.astype(np.int64)]),
        "b": np.concatenate([b[first][kept], doc[member]]),
        "n": pa.array(np.concatenate([total[kept], np.zeros(len(member), np.int64)]), pa.int32())})


def pairs_in_group(similarity: int, known_groups: bool):
    """The pairs of a large group that sizes and parities don't rule out.

    First, without known groups, one pair for each document that has any: the
    partners of the first document, then those that are left of the next one.
    Later, all pairs of documents whose column `component` differs.
    """
    def pairs(table: pa.Table) -> pa.Table:
        doc, size = table["b"].to_numpy(), table["size"].to_numpy().astype(np.int64)
        component = table["component"].to_numpy()
        order = np.lexsort((doc, size))
        doc, size, component = doc[order], size[order], component[order]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if not known_groups or (component != component[0]).any():
            parity = table["parity"].to_pylist()
            n = min(map(len, parity))
            bits = np.stack([folded(np.frombuffer(parity[i], np.uint8), n) for i in order]).view(np.uint64)
            ends = np.searchsorted(size, size * 100 // similarity, side="right")
            free = np.ones(len(doc), dtype=bool)
            for i, end in enumerate(ends):
                if not free[i]:
                    continue
                others = i + 1 + np.flatnonzero(component[i + 1:end] != component[i] if known_groups else free[i + 1:end])
                different = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
                near = others[different <= most_differences(size[others] + size[i], similarity)]
                near = near[doc[near] != doc[i]]
                free[near] = known_groups
                a.append(np.minimum(doc[i], doc[near]))
                b.append(np.maximum(doc[i], doc[near]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return pairs


def similar_texts(words: int, similarity: int):
    """A function from two text columns to whether their sets are similar, counted exactly."""
    def compare(texts: pa.Array, others: pa.Array) -> pa.Array:
        sets = []
        for column in (texts, others):
            found: list[np.ndarray] = []
            for _, n, owner, hashes in shingle_sets(column, words):
                found.extend(np.split(hashes, np.searchsorted(owner, np.arange(1, n))))
            sets.append(found)
        common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], dtype=np.int64)
        total = np.array([len(a) + len(b) for a, b in zip(*sets)], dtype=np.int64)
        return pa.array((common > 0) & (100 * common >= similarity * (total - common)))

    return F.arrow_udf(compare, "boolean")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups documents whose sets of word n-grams have a Jaccard similarity of
    at least `similarity` percent, directly or through others.

    docs: doc_id, text.  Gives doc_id, n_shingles (the size of its set) and
    component_id, the least doc_id of its group.  Words are what white space
    separates, A-Z as a-z.  A text with fewer than `words` words has them all as
    its only n-gram.  One without words, or a null one, is alone in its group.
    Repeated rows are repeated in the result.  Rows without an id count as one
    document.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    sets = docs.mapInArrow(sets_of(words), SETS).checkpoint()

    # Of documents with equal sets, the first stands for all.
    equal = sets.where("size > 0").groupBy("hash", "hash2", "size").agg(F.min("doc").alias("a"), F.count("*").alias("n"))
    copies = sets.join(equal.where("n > 1"), ["hash", "hash2", "size"]).where("doc <> a").select(
        "a", F.col("doc").alias("b")).distinct().checkpoint()
    firsts = sets.dropDuplicates(["doc"]).join(copies.select(F.col("b").alias("doc")), "doc", "left_anti")
    left = firsts.select(F.col("doc").alias("a"), F.col("size").alias("size_a"), F.col("parity").alias("parity_a"))
    right = firsts.select(F.col("doc").alias("b"), "size", "parity")

    met = docs.mapInArrow(signed_sets(words, similarity, n_ranges), SIGNED).groupBy("range").applyInArrow(
        meetings, MET).checkpoint()
    enough = F.arrow_udf(lambda a, b: pa.array(least_meetings(
        a.to_numpy(zero_copy_only=False).astype(np.int64), b.to_numpy(zero_copy_only=False).astype(np.int64), similarity)), "long")
    possible = F.arrow_udf(lambda p, s, q, t: pa.array(not_ruled_out(
        p.to_pylist(), s.to_numpy(zero_copy_only=False).astype(np.int64),
        q.to_pylist(), t.to_numpy(zero_copy_only=False).astype(np.int64), similarity)), "boolean")
    often = (
        met.where("n > 0").groupBy("a", "b").agg(F.sum("n").alias("n"))
        .join(left.drop("parity_a"), "a").join(right.drop("parity"), "b")
        .where(F.col("n") >= enough("size_a", "size")).select("a", "b"))
    small = often.join(left, "a").join(right, "b").where(
        possible("parity_a", "size_a", "parity", "size")).select("a", "b").checkpoint()
    crowds = met.where("n = 0").join(right, "b")
    similar = similar_texts(words, similarity)

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, counted on their texts."""
        pairs = pairs.distinct().checkpoint()
        involved = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
        texts = docs.join(involved, "doc", "left_semi").dropDuplicates(["doc"]).checkpoint()
        return (
            pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc").alias("b"), "text"), "b")
            .where(similar("text_a", "text")).select("a", "b"))

    # One partner per document first.  Most other pairs then lie inside one group and need no check.
    crowd_pairs = "a long, b long"
    links = copies.unionAll(checked(
        small.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").unionAll(
            crowds.withColumn("component", F.lit(0).cast("long")).groupBy("a").applyInArrow(
                pairs_in_group(similarity, False), crowd_pairs)))).checkpoint()
    groups = connected_components(links)

    def grouped(side: str) -> DataFrame:
        return groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))

    apart = small.join(grouped("a"), "a", "left").join(grouped("b"), "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    apart_in_crowds = crowds.join(grouped("b"), "b", "left").withColumn("component", F.coalesce("group_b", "b")).groupBy(
        "a").applyInArrow(pairs_in_group(similarity, True), crowd_pairs)
    groups = connected_components(links.unionAll(checked(apart.unionAll(apart_in_crowds))))
    result = sets.select("doc", "size").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    return result.select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc"), F.lit(NO_ID)).alias("component_id"))
