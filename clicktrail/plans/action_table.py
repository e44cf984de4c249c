"""An action table kept by the day actions happened, and its compaction.

Late lines belong to earlier days, so every daily load leaves small files in
many of them.  Compaction writes the rows of such a day anew into as few files
as their size needs.

A small table of contents says which folders hold a day's rows now.  Loads and
compactions write new folders first and a new version of the contents last, so
a reader sees each row once at any time, and a run that was cut off leaves
nothing behind that counts.  Run again, it writes the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.fields import calendar_date
from clicktrail.plans.incremental import arrival_day
from clicktrail.plans.ingest import NO_DATE, PARTITION_COLUMN, accepted_rows, ingest_rows, quarantined_rows
from clicktrail.runtime import remove_folder
from clicktrail.schema import LOG_LINES
from clicktrail.sources.log_lines import ACCEPTED
from clicktrail.streaming.results import VersionedResult

FILE_BYTES = 128 << 20
CONTENTS = T.StructType([T.StructField("action_day", T.StringType()), T.StructField("run", T.LongType())])


def day_rows(lines: DataFrame) -> DataFrame:
    """All lines classified, the valid ones with the day they happened on, or `other`."""
    day = F.substring("action_time", 1, 10)
    known = F.when(calendar_date(day).isNotNull(), day).otherwise(F.lit(NO_DATE))
    return ingest_rows(lines).drop(PARTITION_COLUMN).withColumn("action_day", F.when(F.col("status") == ACCEPTED, known))


class ActionTable:
    """Layout below `root`: `data/run=<r>/status=<s>/action_day=<d>/` holds what run r
    wrote, `contents/` which run's folders count for each day.  The contents' version
    is the last run that is done."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = os.path.join(root, "data")
        self.contents = VersionedResult(spark, os.path.join(root, "contents"), CONTENTS)
        self.schema = day_rows(spark.createDataFrame([], LOG_LINES)).schema
        # Folders that this object has written, and those of them that a compaction replaced.
        self._written: set[int] = set()
        self._replaced: list[str] = []

    def _write(self, rows: DataFrame) -> int:
        last = self.contents.latest_version()
        run = 0 if last is None else last + 1
        rows.write.mode("overwrite").partitionBy("status", "action_day").parquet(os.path.join(self.data, f"run={run}"))
        self._written.add(run)
        return run

    def _stored(self) -> DataFrame:
        """What all recorded runs wrote, with the run and the data file of each row."""
        last = self.contents.latest_version()
        if last is None:
            return self.spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField("run", T.LongType()),
                                                                T.StructField("file", T.StringType()), T.StructField("bytes", T.LongType())]))
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("run", T.LongType())])).parquet(self.data)
        return stored.where(F.col("run") <= last).select(
            "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))

    def _current(self) -> DataFrame:
        return self._stored().join(self.contents.read(), ["action_day", "run"], "left_semi")

    def rows(self) -> DataFrame:
        """The valid lines, each with its `action_day`."""
        return accepted_rows(self._current()).drop("run", "file", "bytes")

    def quarantine(self) -> DataFrame:
        return quarantined_rows(self._stored())

    def files(self) -> DataFrame:
        """Per day its rows, its data files and their bytes together."""
        per_file = self._current().groupBy("action_day", "file").agg(F.count("*").alias("n"), F.max("bytes").alias("bytes"))
        return per_file.groupBy("action_day").agg(
            F.sum("n").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))

    def load(self, lines: DataFrame) -> None:
        """Adds the valid lines and quarantines the others."""
        run = self._write(day_rows(lines).hint("rebalance", "status", "action_day"))
        written = self.spark.read.schema(self.schema).parquet(os.path.join(self.data, f"run={run}"))
        days = written.where(F.col("status") == ACCEPTED).select("action_day", F.lit(run).cast("long").alias("run")).distinct()
        self.contents.write(self.contents.read().unionAll(days).coalesce(1), run)

    def load_by_arrival_day(self, lines: DataFrame) -> None:
        """One load for each UTC day on which files arrived, in order."""
        for day in sorted(r.day for r in lines.select(arrival_day().alias("day")).distinct().collect()):
            self.load(lines.where(arrival_day() == day))

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Writes days that have more files than their size needs anew; returns how many days that were."""
        needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).alias("needed")
        crowded = self.files().select("action_day", "files", needed).where("needed < files").drop("files").toArrow()  # one row per day
        if not crowded.num_rows:
            return 0
        sizes = F.broadcast(self.spark.createDataFrame(crowded))
        part = F.pmod(F.xxhash64("file_name", "line_no"), F.col("needed"))
        rows = self._current().join(sizes, "action_day").withColumn("part", part)
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = self._write(rows.repartition(tasks, "action_day", "part").select(self.schema.fieldNames()))
        before = self.contents.read()
        old = before.join(sizes, "action_day", "left_semi").collect()
        fresh = sizes.select("action_day", F.lit(run).cast("long").alias("run"))
        self.contents.write(before.join(sizes, "action_day", "left_anti").unionAll(fresh).coalesce(1), run)
        self._replaced += [os.path.join(self.data, f"run={r.run}", f"status={ACCEPTED}", f"action_day={r.action_day}")
                           for r in old if r.run in self._written]
        return crowded.num_rows

    def remove_replaced(self) -> None:
        """Removes the files that compactions of this object have replaced, as far as it wrote them itself.
        Call it when no reader of the earlier contents is left."""
        while self._replaced:
            remove_folder(self.spark, self._replaced.pop())


def compact_action_table_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Loads the log by arrival day, compacts the table, and reports each day's rows and its files before and after."""
    table = ActionTable(lines.sparkSession, out_dir)
    table.load_by_arrival_day(lines)
    before = table.files().select("action_day", F.col("files").alias("files_before")).checkpoint()
    table.compact()
    table.remove_replaced()
    return table.files().join(before, "action_day").select(
        "action_day", "row_count", "files_before", F.col("files").alias("files_after"))
