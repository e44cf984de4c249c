"""Running page-to-page transition counts over a stream of action rows.

A late row lands at its time inside its session and changes the pairs around
it: the pair it splits stops counting and two new pairs start.  So the counts
are kept as sums of signed changes, without holding a whole session in one place:

1. The rows seen so far are a table (see `SeenRows`).  Every micro-batch adds its own
   rows and gathers, per chunk that it touches, one session's rows within one hour,
   the earlier ones too.  The pairs with and without the new rows give the change of
   the chunk's inner pairs.
2. The pages at both ends of every chunk are a versioned table.  The chunks of the
   sessions in the micro-batch, before and after it, give the change of the pairs
   that join neighbouring chunks.  This table is rewritten every time; it has a
   row for each hour of each session.

After every micro-batch its changes are added to the totals of the batch
before, and the sums become a new version of the result.  A batch that Spark
runs again after a failure starts from the same earlier version and gives the
same totals.  State never times out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.funnel import DEFAULT_FUNNEL, step_frame, with_flow
from clicktrail.streaming.results import SLOTS, VersionedResult

PAIR, VIEW = "pair", "view"
# Characters of an action time up to its hour.
HOUR_CHARS = 13

TOTALS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)
SEEN_ROWS = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("arrived", T.LongType()),
    ]
)
CHUNK_ENDS = T.StructType(
    [
        T.StructField("session", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("first_page", T.LongType()),
        T.StructField("last_page", T.LongType()),
    ]
)
CHANGES = T.StructType(TOTALS.fields[:3] + [T.StructField("change", T.LongType())])
CHANGED_CHUNKS = T.StructType(CHUNK_ENDS.fields + [T.StructField("changes", T.ArrayType(CHANGES))])


def change(kind: str, from_page: Column, to_page: Column, by: int) -> Column:
    return F.struct(F.lit(kind).alias("kind"), from_page.alias("from_page"), to_page.cast("long").alias("to_page"),
                    F.lit(by).cast("long").alias("change"))


def inner_pairs(rows: Column, by: int) -> Column:
    """A change for every two neighbours in the sorted array `rows`."""
    others = F.greatest(F.size(rows) - 1, F.lit(0))
    return F.zip_with(F.slice(rows, F.lit(1), others), F.slice(rows, F.lit(2), others),
                      lambda a, b: change(PAIR, a.page_id, b.page_id, by))


def pairs_between(ends: DataFrame, by: int) -> DataFrame:
    """A change for every border between two chunks of a session."""
    in_order = Window.partitionBy("session").orderBy("chunk")
    following = F.lead(F.struct("first_page")).over(in_order)
    return ends.select("last_page", following.alias("next")).where(F.col("next").isNotNull()).select(
        change(PAIR, F.col("last_page"), F.col("next.first_page"), by).alias("change")).select("change.*")


class SeenRows:
    """All rows that a stream has brought, each with the micro-batch it `arrived` in.

    Each micro-batch writes only its own rows, into one of `slots` folders that take
    turns.  Before a folder is used again, the rows of all of them join the older
    rows, so the number of files doesn't grow with the number of micro-batches.  The
    older rows are in order of their chunks: a reader skips the times it doesn't need.
    """

    def __init__(self, spark: SparkSession, root: str, slots: int = SLOTS):
        self.spark = spark
        self.slots = slots
        self.older = VersionedResult(spark, os.path.join(root, "older"), SEEN_ROWS, slots=2)
        self._recent = os.path.join(root, "recent")

    def _folder(self, version: int) -> str:
        return os.path.join(self._recent, f"slot={version % self.slots}")

    def add(self, rows: DataFrame, version: int) -> DataFrame:
        """Keeps the rows of a micro-batch, and returns them as kept."""
        turn = version // self.slots
        if turn and self.older.latest_version() != turn:
            self.older.write(self.before(turn * self.slots).repartitionByRange("chunk", "session").sortWithinPartitions("chunk"), turn)
        rows.withColumn("arrived", F.lit(version).cast("long")).select(*SEEN_ROWS.fieldNames()).write.mode("overwrite").parquet(self._folder(version))
        return self.spark.read.schema(SEEN_ROWS).parquet(self._folder(version))

    def before(self, version: int) -> DataFrame:
        """The rows that arrived in earlier micro-batches."""
        merged = self.older.latest_version() or 0
        folders = [self._folder(v) for v in range(merged * self.slots, version)]
        older = self.older.read()
        return older.unionAll(self.spark.read.schema(SEEN_ROWS).parquet(*folders)) if folders else older


class StreamTransitionCounts:
    """Transition counts and page views kept current over a stream of actions.

    `state_dir` holds the query's checkpoint and the versions of the result.  A
    query started again with the same folder resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, state_dir: str, chunk_chars: int = HOUR_CHARS):
        self.spark = spark
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.chunk_chars = chunk_chars
        self.totals = VersionedResult(spark, os.path.join(state_dir, "totals"), TOTALS)
        self.seen = SeenRows(spark, os.path.join(state_dir, "rows"))
        self.ends = VersionedResult(spark, os.path.join(state_dir, "ends"), CHUNK_ENDS, slots=2)
        # Written, not cached: Spark doesn't merge the small partitions of a cached table.
        self.changed = VersionedResult(spark, os.path.join(state_dir, "changed"), CHANGED_CHUNKS, slots=2)

    def start(self, actions: DataFrame, available_now: bool = True, every: str = "10 seconds") -> StreamingQuery:
        """Starts the query: over what has arrived, or for good with `available_now=False`, a micro-batch `every` so often."""
        trigger = {"availableNow": True} if available_now else {"processingTime": every}
        # Neither key is ever NULL: rows without a session id share one session.
        session = F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit(""))
        chunk = F.coalesce(F.substring("action_time", 1, self.chunk_chars), F.lit(""))
        rows = actions.select(session.alias("session"), chunk.alias("chunk"), "action_time", "seq", "page_id")
        return (
            rows.writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.add_rows)
            .trigger(**trigger)
            .start()
        )

    def run(self, actions: DataFrame) -> None:
        """Counts what has arrived, then stops."""
        self.start(actions).awaitTermination()

    def add_rows(self, rows: DataFrame, version: int) -> None:
        """Counts the rows of this micro-batch, together with the earlier rows of their chunks."""
        new = self.seen.add(rows, version)
        first, last = new.agg(F.min("chunk"), F.max("chunk")).first()
        earlier = self.seen.before(version).where(F.col("chunk").between(first, last)).join(
            new.select("session", "chunk"), ["session", "chunk"], "left_semi")
        chunks = earlier.unionByName(new).groupBy("session", "chunk").agg(
            F.collect_list(F.struct("action_time", "seq", "page_id", "arrived")).alias("rows"))
        self.add_chunks(chunks.withColumn("now", F.lit(version)), version)

    def add_chunks(self, chunks: DataFrame, version: int) -> None:
        """Adds what this micro-batch changed within its chunks and between them."""
        rows = chunks.select("session", "chunk", "now", F.sort_array("rows").alias("rows"))
        old = F.filter("rows", lambda r: r.arrived != F.col("now"))
        new = F.filter("rows", lambda r: r.arrived == F.col("now"))
        views = F.transform(new, lambda r: change(VIEW, r.page_id, F.lit(None), 1))
        self.changed.write(rows.select(
            "session", "chunk", F.element_at("rows", 1).page_id.alias("first_page"), F.element_at("rows", -1).page_id.alias("last_page"),
            F.concat(inner_pairs(F.col("rows"), 1), inner_pairs(old, -1), views).alias("changes")), version)
        changed = self.changed.read(before=version + 1)
        fresh = changed.select(*CHUNK_ENDS.fieldNames())
        before = self.ends.read(before=version)
        self.ends.write(before.join(fresh, ["session", "chunk"], "left_anti").unionByName(fresh), version)
        between = [pairs_between(ends.join(fresh, "session", "left_semi"), by) for ends, by in ((before, -1), (self.ends.read(before=version + 1), 1))]
        inside = changed.select(F.explode("changes").alias("change")).select("change.*")
        self.add_changes(inside.unionAll(between[0]).unionAll(between[1]), version)

    def add_changes(self, changes: DataFrame, version: int) -> None:
        """The totals of the version before plus this micro-batch's changes."""
        before = self.totals.read(before=version)
        summed = before.unionAll(changes.select("kind", "from_page", "to_page", "change")).groupBy(
            "kind", "from_page", "to_page").agg(F.sum("total").alias("total"))
        self.totals.write(summed.where("total > 0"), version)

    def transition_counts(self) -> DataFrame:
        return self.totals.read().where(F.col("kind") == PAIR).select(
            "from_page", "to_page", F.col("total").alias("transitions"))

    def page_views(self) -> DataFrame:
        return self.totals.read().where(F.col("kind") == VIEW).select(
            F.col("from_page").alias("page_id"), F.col("total").alias("views"))

    def page_conversion(self, pages=DEFAULT_FUNNEL) -> DataFrame:
        steps = F.broadcast(step_frame(self.spark, pages))
        views = self.page_views().withColumnRenamed("page_id", "from_page")
        rates = (
            self.transition_counts()
            .join(steps, ["from_page", "to_page"], "left_semi")
            .join(views, "from_page")
            .withColumn("rate", F.col("transitions") / F.col("views"))
        )
        return with_flow(rates).select("flow", "from_page", "to_page", "transitions", "views", "rate", "rate_pct")
