"""Exact duplicate removal with Patricia tries.

Texts are compared without white space.  Each task first enters its own texts
into a trie, so a text with any number of copies leaves the task once.  What is
left is shuffled by length and content hash, sorted by first bytes, and entered
into tries again.  A trie compares whole byte strings, not hashes.  A terminal
node holds the best row of its text and the number of rows that ended there.

A trie is passed on and dropped when it holds more than a set number of bytes.
In the second step this happens only between two texts; equal ones are
neighbours there, so no later row belongs to a text that is gone.

To drop copies, the best row itself travels with its text, so what stays does
not have to be found again by an id that may be missing or repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.columns import full_text

# Bytes of text that a task holds before it passes on its trie and starts a new one.
HELD_BYTES = 32 << 20

# Minus the code points of the original text, whether it has no id, its id: the least one stays.
Owner = tuple[int, bool, int]


class PatriciaTrie:
    """A radix trie over byte strings in which chains of single children are one edge."""

    __slots__ = ("edges", "owner", "rows")

    def __init__(self) -> None:
        self.edges: dict[int, list] = {}  # first byte: [label, node below]
        self.owner: Owner | None = None
        self.rows = 0

    def insert(self, text: bytes, owner: Owner, rows: int = 1) -> bool:
        """Enters a text; True if it is new.  Its terminal node keeps the least owner."""
        node, at = self, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                below = PatriciaTrie()
                node.edges[text[at]] = [text[at:], below]
                node, at = below, len(text)
                continue
            label = edge[0]
            if not text.startswith(label, at):
                same = common_prefix(label, text, at)
                middle = PatriciaTrie()
                middle.edges[label[same]] = [label[same:], edge[1]]
                edge[0], edge[1] = label[:same], middle
                label = edge[0]
            node, at = edge[1], at + len(label)
        new = not node.rows
        node.owner = owner if new else min(owner, node.owner)
        node.rows += rows
        return new

    def items(self) -> Iterator[tuple[bytes, Owner, int]]:
        """Every text with its owner and its number of rows."""
        open_nodes = [(b"", self)]
        while open_nodes:
            prefix, node = open_nodes.pop()
            if node.rows:
                yield prefix, node.owner, node.rows
            open_nodes.extend((prefix + label, below) for label, below in node.edges.values())


def common_prefix(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of `label` and `text[at:]`, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


ENTRY = "sha256 string, text binary, n_chars long, doc_id long, n long"


def distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins ENTRY rows with equal texts: the best row's n_chars and doc_id, the sum of n.

    A further column `row` is that of the best row; of equally good ones the
    least in writing stays, so reruns keep the same.
    """
    trie, best, held = PatriciaTrie(), {}, 0
    schema = None
    for batch in batches:
        schema = batch.schema
        columns = [batch.column(name).to_pylist() for name in ("sha256", "text", "n_chars", "doc_id", "n")]
        rows = batch.column("row").to_pylist() if "row" in schema.names else [None] * len(batch)
        for digest, text, chars, doc_id, n, row in zip(*columns, rows):
            if held > HELD_BYTES and digest not in best:
                yield from entries(trie, best, schema)
                trie, best, held = PatriciaTrie(), {}, 0
            owner = (-chars, doc_id is None, doc_id or 0)
            if trie.insert(text, owner, n):
                held += len(text) if row is None else 2 * len(text)
                best[digest] = owner, row
            elif row is not None:
                known, other = best[digest]
                if owner < known or owner == known and repr(row) < repr(other):
                    best[digest] = owner, row
    if schema is not None:
        yield from entries(trie, best, schema)


def entries(trie: PatriciaTrie, best: dict[str, tuple[Owner, dict | None]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for text, (chars, unnamed, doc_id), n in trie.items():
        digest = hashlib.sha256(text).hexdigest()
        rows.append({"sha256": digest, "text": text, "n_chars": -chars,
                     "doc_id": None if unnamed else doc_id, "n": n, "row": best[digest][1]})
        if len(rows) == 500:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(full_text(text), r"[\x20\x09-\x0D]+", "")


def text_entries(docs: DataFrame, doc_id: str, text: str, *others: Column) -> DataFrame:
    """One ENTRY row for each row of `docs`, with the other columns after it."""
    bare = without_spaces(F.col(text))
    return docs.select(
        F.sha2(bare, 256).alias("sha256"), bare.cast("binary").alias("text"),
        F.length(full_text(F.col(text))).cast("long").alias("n_chars"),
        F.col(doc_id).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("n"), *others)


def find_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without its text, and which row of equal texts stays.

    Texts are equal if they are the same without white space; a null text is an
    empty one.  The row with the longest original text stays, then the least id
    (a null id last).  Adds keep_id (the id of the row that stays), group_size,
    kept, and text_sha256 (of the text without white space).  If rows repeat
    an id that stays, each of them counts as kept.  Columns of `docs` with these
    names are replaced.
    """
    bare = without_spaces(F.col(text))
    owners = (
        text_entries(docs, doc_id, text).mapInArrow(distinct_texts, ENTRY)
        .repartition(F.length("text"), "sha256")
        .sortWithinPartitions(F.substring("text", 1, 32), "sha256")
        .mapInArrow(distinct_texts, ENTRY)
        .select(F.col("sha256").alias("text_sha256"), F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    )
    members = docs.drop("keep_id", "group_size", "kept", "text_sha256").withColumn("text_sha256", F.sha2(bare, 256))
    return members.drop(text).join(owners, "text_sha256").withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Exactly one document of each text, the one that `find_owners` names, with its columns.

    Documents without an id, and those that repeat an id, count like any other.
    """
    row = F.struct(*docs.columns).alias("row")
    entry = StructType.fromDDL(ENTRY).add(docs.select(row).schema["row"])
    # The text without white space is made again after the shuffle, so each text moves once.
    firsts = text_entries(docs, "doc_id", "text", row).mapInArrow(distinct_texts, entry).select("sha256", "row")
    dealt = firsts.repartition("sha256").sortWithinPartitions("sha256").select("row")
    return text_entries(dealt, "row.doc_id", "row.text", F.col("row")).mapInArrow(distinct_texts, entry).select("row.*")
