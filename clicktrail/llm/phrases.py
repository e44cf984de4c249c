"""Phrases whose words stand together more often than chance has it.

The counts of all phrases are kept as sorted streams, and every further figure
comes from walking two streams side by side: in prefix order a phrase meets the
count of its first words and the longer phrases that begin with it, in suffix
order the count of its last words and the longer phrases that end with it.
Both are Spark tables on shared storage joined by sort and merge, so nothing
has to fit into memory.

Only phrases that occur often enough matter, and a frequent phrase has frequent
parts.  So phrases are counted by length, each length only where the phrases
one word shorter may be frequent.  Tasks look that up in a bit set of fixed
size, filled by hash.  A chance hit there costs a row in the shuffle and changes
no count, as phrases are compared by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text_hashes import byte_values, prefix_sums, span_hashes, text_of, text_pieces
from clicktrail.runtime import work_folder

MAX_WORDS = 5
MIN_COUNT = 100
NO_LANGUAGE = "und"

BLANKS = b"\x20\x09"
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
LOT_BYTES = 1 << 21
# Phrases whose text is written out at a time.
PHRASE_ROWS = 1 << 18
# The bit set of frequent phrases: 2^26 bits, 8 MB.
SLOT_BITS = 26
# So many languages are sent to every task; a table with more distinct tags is joined by shuffle.
FEW_LANGUAGES = 20_000
# Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 1 << 15


def byte_classes() -> np.ndarray:
    """For each byte 0 within words, 1 between words, 2 between pieces."""
    classes = np.zeros(256, dtype=np.uint8)
    classes[list(BLANKS)] = 1
    classes[list(PIECE_ENDS)] = 2
    return classes


def lower_bytes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint8)
    codes[65:91] += 32
    return codes


class Words:
    """The words of some texts: lower-case bytes with one blank between words,
    where each word starts and ends there, and the number of its piece and text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        kind = byte_classes()[data]
        inside = kind == 0
        begins_text = np.zeros(len(data) + 1, dtype=bool)
        begins_text[bounds] = True
        before = np.append(False, inside[:-1])[:len(data)] & ~begins_text[:-1]
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & (begins_text[1:] | np.append(~inside[1:], True)[:len(data)])) + 1
        # One byte after a word stays, as the blank; between texts none is needed.
        kept = inside | before
        place = np.append(0, np.cumsum(kept))
        self.data = np.where(inside, lower_bytes()[data], np.uint8(32))[kept]
        self.starts, self.ends = place[starts], place[ends]
        self.text = text_of(np.searchsorted(starts, bounds))
        self.piece = np.cumsum(kind == 2)[starts] + self.text
        self.sums = prefix_sums(byte_values()[self.data])

    def slots(self, order: int) -> np.ndarray:
        """The bit of every run of `order` words."""
        starts, ends = self.starts[:len(self.starts) - order + 1], self.ends[order - 1:]
        return slots_of(self.sums, starts, ends)

    def phrases(self, order: int, frequent: np.ndarray | None) -> np.ndarray:
        """The first words of all phrases of this length whose parts may be frequent."""
        n = len(self.starts) - order + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        whole = self.piece[:n] == self.piece[order - 1:]
        if frequent is not None:
            slots = self.slots(order - 1)
            known = (frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
            whole &= known[:-1] & known[1:]
        return np.flatnonzero(whole)

    def written(self, first: np.ndarray, order: int) -> pa.StringArray:
        starts = self.starts[first]
        sizes = self.ends[first + order - 1] - starts
        offsets = np.append(0, np.cumsum(sizes))
        data = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def slots_of(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (span_hashes(sums, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def phrase_slots(phrases: pa.Array) -> pa.Array:
    """The bit of every phrase, the same as `Words.slots` gives for it."""
    bounds = np.frombuffer(phrases.buffers()[1], dtype=np.int32)[phrases.offset:phrases.offset + len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2] or b"", dtype=np.uint8)
    return pa.array(slots_of(prefix_sums(byte_values()[data]), bounds[:-1], bounds[1:]), pa.int32())


COUNTED = "lang string, phrase string, n long"


def counted(lang: str, phrases: pa.StringArray) -> pa.RecordBatch:
    """Distinct phrases with their number."""
    counts = pc.value_counts(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(counts), pa.string()), counts.field("values"), counts.field("counts")], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, order: int, frequent: np.ndarray | None) -> DataFrame:
    """How often each phrase of `order` words occurs in each language: lang, phrase, n.

    For single words, a row with an empty phrase holds the number of all words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = pc.dictionary_encode(batch.column(0))
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for first, data, bounds in text_pieces(batch.column(1), LOT_BYTES):
                words = Words(data, bounds)
                lang_of_word = codes[first + words.text]
                at = words.phrases(order, frequent)
                for code in np.unique(lang_of_word):
                    own = at[lang_of_word[at] == code]
                    for i in range(0, len(own), PHRASE_ROWS):
                        yield counted(names[code], words.written(own[i:i + PHRASE_ROWS], order))
                    if order == 1:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([names[code]]), pa.array([""]), pa.array([len(own)])], ["lang", "phrase", "n"])

    known = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return known.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_set(phrases: DataFrame) -> np.ndarray:
    """The slots of these phrases as bits; its size doesn't depend on their number."""
    slots = phrases.select(F.arrow_udf(phrase_slots, "int")("phrase").alias("slot"))
    parts = slots.groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg((F.col("slot") % BITMAP_BITS).cast("long")).alias("bits")).toArrow()
    bits = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for part, values in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bits[part * BITMAP_BITS // 8:][:len(values)] = np.frombuffer(values, dtype=np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of up to `max_words` words that occur `min_count` times or more in
    their language: lang, phrase, n, words.  A row of no words holds the number of all words."""
    spark = docs.sparkSession
    folder = work_folder(spark, "phrases")
    frequent = None
    for order in range(1, max_words + 1):
        counts = phrase_counts(docs, order, frequent).where(F.col("n") >= min_count)
        words = F.when(F.col("phrase") == "", 0).otherwise(order)
        counts.withColumn("words", words).write.mode("append").partitionBy("words").parquet(folder)
        stored = spark.read.schema(f"{COUNTED}, words int").parquet(folder)
        if order < max_words:
            frequent = bit_set(stored.where(F.col("words") == order))
    return stored.select("lang", "phrase", "n", "words")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of 2 to `max_words` words with how much oftener they occur than their parts suggest.

    docs: text and lang, other columns are ignored.  Texts are lower-cased (A-Z)
    and cut at punctuation and line ends; no phrase crosses such a place.  Gives
    lang, phrase, a (its occurrences), l and r (those of its first and last words),
    n (all words of the language) and score, the whole part of 1000 a n / (l r).
    Of all places to divide a phrase the one with the least score counts, the
    first of equal ones.  A phrase that occurs only within one longer phrase is
    left out.  Null texts are empty, rows without a language share `und`, and
    repeated rows count each time.
    """
    counts = frequent_phrases(docs, max_words, min_count)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    if totals.count() <= FEW_LANGUAGES:
        totals = F.broadcast(totals)
    counts = counts.where("words > 0")
    words = F.split("phrase", " ")
    divided = counts.where("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
    ).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " ").alias("last"))

    in_prefix_order = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    in_suffix_order = counts.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")).hint("merge")
    whole = "decimal(38,0)"
    parted = divided.join(in_prefix_order, ["lang", "first"]).join(in_suffix_order, ["lang", "last"])
    scored = parted.join(totals, "lang").withColumn(
        "score", F.expr(f"CAST(1000 * a AS {whole}) * total div (CAST(l AS {whole}) * r)"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # A phrase within a longer one of the same count is also within one that is longer by one word.
    longer = divided.where("cut = words - 1").select("lang", F.col("first").alias("phrase"), F.col("a").alias("longer")).unionAll(
        divided.where("cut = 1").select("lang", F.col("last").alias("phrase"), F.col("a").alias("longer")))
    extended = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).hint("merge")
    return best.join(extended, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
