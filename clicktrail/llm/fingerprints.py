"""I-Match fingerprints: hashes of the terms that characterise a text.

Terms that nearly every document holds say nothing, and terms of a few
documents change with every typo.  The lexicon keeps the terms between, by the
share of documents that hold them.  A text's lexicon terms, distinct and
sorted, are hashed once for each of several random parts of the lexicon, so a
change of a term alters only the hashes of the parts that hold it.

The parts come in three sizes.  Large ones tell apart small changes, small ones
still agree after large changes.

The lexicon is small enough to broadcast for a corpus of any size: a term of it
is in at least `min_share` of all documents, so there are at most (mean
distinct terms of a document) / `min_share` of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.columns import alphanumeric_words, full_text

MIN_SHARE = 0.01
MAX_SHARE = 0.2
# How many random lexicon parts there are of each size, a share 1/n of the lexicon.
PARTS = ((4, 8), (12, 64), (32, 256))
# A term is looked up among those with the same remainder modulo this.
BUCKETS = 1024
ID_RANGE_BITS = 10


def term_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of the text; it stands for the term from here on."""
    return F.transform(alphanumeric_words(text), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE, text: str = "text") -> DataFrame:
    """The terms held by between `min_share` and `max_share` of all documents, in
    one row: `lexicon`, an array of `BUCKETS` arrays, each with the terms of one remainder."""
    total = docs.agg(F.count("*")).scalar()
    counts = docs.select(F.explode(F.array_distinct(term_hashes(F.col(text)))).alias("term")).groupBy("term").agg(
        F.count("*").alias("docs"))
    known = counts.where((F.col("docs") >= total * min_share) & (F.col("docs") <= total * max_share))
    return known.agg(F.collect_list("term").alias("terms")).select(F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
        lambda bucket: F.filter("terms", lambda term: bucket_of(term) == bucket)).alias("lexicon"))


def bucket_of(term: Column) -> Column:
    return F.pmod(term, F.lit(BUCKETS))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def part_hashes(terms: Column, how_many: int, size: int, seed: int) -> Column:
    """A hash of the terms in each of `how_many` disjoint parts, each a share 1/size of the lexicon."""
    def part_of(term: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), term), F.lit(size))

    parts = bound(F.filter(terms, lambda term: part_of(term) < how_many), lambda some: F.transform(
        F.sequence(F.lit(0), F.lit(how_many - 1)), lambda part: F.filter(some, lambda term: part_of(term) == part)))
    return F.transform(parts, lambda held: F.when(F.size(held) > 0, F.xxhash64(held)))


def fingerprint(text: Column, known: Column) -> Column:
    """A hash for each lexicon part, null where the text has no term of the part.

    known: the value of a lexicon.  A text without a term of any part is known by
    all its own terms instead: their hash stands for every part.  A text without
    terms, such as a null or empty one, has only nulls.
    """
    def of_parts(terms: Column) -> Column:
        return F.concat(*(part_hashes(terms, how_many, size, seed) for seed, (how_many, size) in enumerate(PARTS)))

    def hashes(own: Column) -> Column:
        held = F.filter(own, lambda term: F.array_contains(F.get(known, bucket_of(term)), term))
        alone = F.when(F.size(own) > 0, F.xxhash64(F.sort_array(F.array_distinct(own))))
        return bound(bound(F.sort_array(F.array_distinct(held)), of_parts), lambda parts: F.when(
            F.exists(parts, lambda h: h.isNotNull()), parts).otherwise(F.transform(parts, lambda _: alone)))

    return bound(term_hashes(text), hashes)


def fingerprint_text(part_hashes: Column) -> Column:
    """The hashes as text: 16 hexadecimal digits each, `-` where there is none."""
    return F.array_join(F.transform(part_hashes, lambda h: F.coalesce(F.lpad(F.hex(h), 16, "0"), F.lit("-"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Of the parts that either text has terms of, the share with equal hashes;
    1 for two texts without any."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(equal / F.size(pairs))


def with_next(rows: DataFrame, value: str, name: str, doc_id: str = "doc_id") -> DataFrame:
    """Adds `name`: `value`, which is never null, of the next row by descending
    `doc_id`, and for the last row that of the first.

    Rows are ordered inside ranges of 1,024 ids, so no task orders the whole
    table; only the first row of each range takes part in a second step.  Rows
    without an id come last, equal ids in the order of their values.
    """
    ranged = rows.withColumn("_range", F.coalesce(F.shiftright(doc_id, ID_RANGE_BITS), F.lit(-(1 << 62))))
    order = Window.partitionBy("_range").orderBy(F.col(doc_id).desc_nulls_last(), value)
    ranged = ranged.withColumns({"_next": F.lead(value).over(order), "_begins": F.lag(F.lit(True)).over(order).isNull()})
    firsts = ranged.where("_begins").select("_range", F.col(value).alias("_first"))
    # One id per range: the range whose last row each first row follows.
    links = firsts.select("_range")
    descending = Window.orderBy(F.col("_range").desc())
    everything = Window.partitionBy()
    links = links.select(
        F.col("_range").alias("_follower"),
        F.coalesce(F.lag("_range").over(descending), F.min("_range").over(everything)).alias("_after"))
    followers = links.join(firsts, F.col("_follower") == F.col("_range")).select(
        F.col("_after").alias("_range"), F.col("_first").alias("_follows"))
    return ranged.join(followers, "_range").withColumn(
        name, F.coalesce("_next", "_follows")).drop("_range", "_next", "_begins", "_follows")


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as many characters of the following one."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))


def edit_resistance(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """How well fingerprints recognise a text after its last third was replaced.

    docs: doc_id, text.  Gives, per document, n_chars, the SHA-256 of the edited
    text, both fingerprints, and the likeness of the document's fingerprint to
    that of the edited text and to that of the next document.
    """
    known = F.broadcast(lexicon(docs, min_share, max_share))  # one row
    text = full_text(F.col("text"))
    own = docs.select("doc_id", text.alias("text")).join(known).select(
        "doc_id", F.struct("text", fingerprint(F.col("text"), F.col("lexicon")).alias("hashes")).alias("own"))
    # Texts move once: a document meets the next one's text and fingerprint together.
    texts = with_next(own, "own", "next")
    edited = texts.select(
        "doc_id", F.length("own.text").cast("long").alias("n_chars"), F.col("own.hashes").alias("_own"),
        F.col("next.hashes").alias("_next"), edited_text(F.col("own.text"), F.col("next.text")).alias("_text"))
    return edited.join(known).withColumn("_edited", fingerprint(F.col("_text"), F.col("lexicon"))).select(
        "doc_id", "n_chars", F.sha2("_text", 256).alias("edited_sha256"),
        fingerprint_text(F.col("_own")).alias("fingerprint"),
        fingerprint_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
