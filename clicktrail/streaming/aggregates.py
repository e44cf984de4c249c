"""Running counts over a stream of action rows.

Counting uses Spark's streaming aggregation: the partial counts live in the
checkpointed state store, spread over its partitions by key, and a restart
resumes from the last committed micro-batch without losing or repeating a
row.  After every micro-batch the current result is written as a new version
of a small result table (see `VersionedResult`).

Pages and categories are few, so their complete counts are rewritten each
time.  Session counts are many, so that query runs in update mode and keeps,
per category, only the `n` best sessions: counts only grow, so a session
that is neither among the best nor updated in a micro-batch can never enter
the best, and merging the previous best with the updated counts is exact.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.categories import METRIC_COLUMNS, category_metrics, rank_categories
from clicktrail.operators.sessions import (
    category_session_clicks,
    clicks,
    matched_categories,
    rank_sessions,
)
from clicktrail.streaming.results import VersionedResult

PAGE_VIEWS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("views", T.LongType())])
CATEGORY_METRICS = T.StructType(
    [T.StructField("category_id", T.StringType())] + [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS]
)
TOP_CATEGORIES = T.StructType([T.StructField("rank", T.LongType())] + CATEGORY_METRICS.fields)
SESSION_COUNTS = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)


@dataclass
class RunningResult:
    """A started streaming query and the table it keeps current."""

    query: StreamingQuery
    result: VersionedResult

    def await_done(self) -> None:
        self.query.awaitTermination()

    def current(self) -> DataFrame:
        return self.result.read()


def _start(aggregated: DataFrame, mode: str, checkpoint: str, on_batch, available_now: bool) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_page_views(actions: DataFrame, state_dir: str, available_now: bool = True) -> RunningResult:
    """Rows per page, late rows included."""
    spark = actions.sparkSession
    result = VersionedResult(spark, os.path.join(state_dir, "result"), PAGE_VIEWS)
    counts = actions.groupBy("page_id").agg(F.count("*").alias("views"))
    query = _start(counts, "complete", os.path.join(state_dir, "checkpoint"), lambda df, v: result.write(df, v), available_now)
    return RunningResult(query, result)


def stream_category_metrics(actions: DataFrame, state_dir: str, available_now: bool = True) -> RunningResult:
    """Click, order and payment counts per category."""
    spark = actions.sparkSession
    result = VersionedResult(spark, os.path.join(state_dir, "result"), CATEGORY_METRICS)
    query = _start(
        category_metrics(actions), "complete", os.path.join(state_dir, "checkpoint"),
        lambda df, v: result.write(df, v), available_now,
    )
    return RunningResult(query, result)


def stream_top_categories(actions: DataFrame, state_dir: str, n: int = 10, available_now: bool = True) -> RunningResult:
    """The `n` leading categories, re-ranked after every micro-batch."""
    spark = actions.sparkSession
    result = VersionedResult(spark, os.path.join(state_dir, "result"), TOP_CATEGORIES)
    query = _start(
        category_metrics(actions), "complete", os.path.join(state_dir, "checkpoint"),
        lambda df, v: result.write(rank_categories(df, n), v), available_now,
    )
    return RunningResult(query, result)


class TopSessionsPerCategory:
    """The `n` most-clicking sessions of each of the `n` leading categories.

    Two queries over the same stream: one keeps the category ranking, the
    other the best `n` sessions of every category.  The report joins the two.
    """

    def __init__(self, actions: DataFrame, state_dir: str, n: int = 10, available_now: bool = True):
        self.n = n
        spark = actions.sparkSession
        self.leaders = stream_top_categories(actions, os.path.join(state_dir, "categories"), n, available_now)
        self.best = VersionedResult(spark, os.path.join(state_dir, "sessions", "result"), SESSION_COUNTS)

        def merge(updated: DataFrame, version: int) -> None:
            # Counts only grow, so the greater of two counts of a session is the newer one.
            both = self.best.read(before=version).unionByName(updated.select("category_id", "session_id", "click_count"))
            latest = both.groupBy("category_id", "session_id").agg(F.max("click_count").alias("click_count"))
            self.best.write(rank_sessions(latest, n).drop("rank"), version)

        self.query = _start(
            category_session_clicks(clicks(actions)), "update",
            os.path.join(state_dir, "sessions", "checkpoint"), merge, available_now,
        )

    def await_done(self) -> None:
        self.leaders.await_done()
        self.query.awaitTermination()

    def current(self) -> DataFrame:
        wanted = F.broadcast(matched_categories(self.leaders.current().select("category_id")))
        chosen = self.best.read().join(wanted, "category_id", "left_semi")
        return rank_sessions(chosen, self.n)
