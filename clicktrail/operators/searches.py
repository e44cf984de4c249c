"""Searches that lead to a click, per search text."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.fields import NO_CLICK, absent_text
from clicktrail.operators.paths import MINUTE_CHARS

# Unicode white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def keyword_key(text: str) -> str:
    """What a search text is counted under: compatible forms, case and white space don't matter."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip(" ")


def keyword_keys(texts: pa.Array) -> pa.Array:
    return pa.array([None if text is None else keyword_key(text) for text in texts.to_pylist()], pa.string())


def search_click_through(actions: DataFrame, chunk_chars: int = MINUTE_CHARS) -> DataFrame:
    """Per search text, its searches and how many of them are followed by a click
    before their session searches again.

    Among a session's searches and clicks, a search is clicked exactly if a click
    comes next.  Copies of a row share one place, and a row that is both a search
    and a click serves the search before it, not itself.  As one session may hold
    a large share of the log, the next place is looked up within the session's
    minute, and for the last place of a minute in a table of one row per minute.
    """
    searches = ~absent_text("search_keyword")
    clicks = F.coalesce(F.col("click_category_id") != NO_CLICK, F.lit(False))
    rows = actions.where(searches | clicks).select(
        F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit("")).alias("session"),
        F.coalesce(F.substring("action_time", 1, chunk_chars), F.lit("")).alias("chunk"),
        "action_time", "seq", F.when(searches, F.col("search_keyword")).alias("text"), clicks.alias("click"))
    in_chunk = Window.partitionBy("session", "chunk")
    placed = rows.withColumn("place", F.dense_rank().over(in_chunk.orderBy("action_time", "seq")))
    placed = placed.withColumn("next_click", F.max("click").over(in_chunk.orderBy("place").rangeBetween(1, 1)))
    chunks = placed.groupBy("session", "chunk").agg(F.bool_or(F.col("click") & (F.col("place") == 1)).alias("opens_with_click"))
    later = chunks.select(
        "session", "chunk",
        F.lead("opens_with_click", 1, False).over(Window.partitionBy("session").orderBy("chunk")).alias("later_click"))
    found = placed.where(F.col("text").isNotNull()).join(later, ["session", "chunk"])
    clicked = F.count_if(F.coalesce("next_click", "later_click"))
    # Each text as typed is brought into its common form once, not once per search.
    typed = found.groupBy("text").agg(F.count("*").alias("searches"), clicked.alias("clicked_searches"))
    keyed = typed.withColumn("keyword", F.arrow_udf(keyword_keys, "string")("text"))
    counts = keyed.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ("searches", "clicked_searches")])
    return counts.withColumn("click_rate", F.col("clicked_searches") / F.col("searches"))
