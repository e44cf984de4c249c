"""Incremental loads of delivered log files, safe to stop and rerun.

Both loads work in runs over the lines table of the delivered files.  A run
writes its output into a folder named after the run, replacing anything a
stopped attempt left there, and only then records the run as done.  Readers
take only the runs that are recorded.  A run that stopped before its record
is simply done again, so no line is lost or counted twice.

`IncrementalIngest` appends each run's valid lines to the date-partitioned
action table and its malformed lines to the quarantine; its record lists the
files loaded lately.  `DailyCategoryMetrics` keeps per-day category counts;
each run stores its own small contribution per day, and the days it touched
are recomputed from all contributions to them, so late lines update the days
they belong to and a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators.categories import category_metrics
from clicktrail.plans.ingest import accepted_rows, ingest_rows, quarantined_rows, typed_rows, write_ingest
from clicktrail.runtime import checkpoint_root
from clicktrail.schema import LOG_LINES
from clicktrail.sources.log_lines import PARSED_COLUMNS
from clicktrail.streaming.results import VersionedResult

# The most that one run loads: files, whose names travel in its plan, and bytes of lines.
FILES_PER_RUN = 1000
BYTES_PER_RUN = 256 << 30

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("run_id", T.LongType(), False),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def runs_within(files: Iterable[Row], files_per_run: int, bytes_per_run: int) -> Iterator[list[Row]]:
    """Consecutive files in runs of bounded size; a file beyond the bound is a run alone."""
    run: list[Row] = []
    for file in files:
        if run and (len(run) == files_per_run or sum(f["bytes"] for f in run) + file["bytes"] > bytes_per_run):
            yield run
            run = []
        run.append(file)
    if run:
        yield run


class IncrementalIngest:
    """Loads delivered files into `state_dir` in arrival order, in runs of bounded size.

    Layout below `state_dir`: `lines/run_id=<r>/status=accepted/log_date=<d>/`
    (the action table), `lines/run_id=<r>/status=quarantined/` (the
    quarantine), both written in one pass per run, and `loaded_files/` (the
    record: the files loaded lately, each with the run that loaded it).

    Runs are numbered, and the record's version is the last run that is done.  A
    run that was cut off has the next number and is done again under it.

    A file must land within `settle` of its arrival time.  Then no file can appear
    before the last loaded one by more than that, so the record and the search for
    new files reach back no further, and a run costs the same however many came
    before it.
    """

    def __init__(self, spark: SparkSession, state_dir: str, settle: dt.timedelta = dt.timedelta(days=7)):
        self.spark = spark
        self.state_dir = state_dir
        self.settle = settle
        self.lines_path = os.path.join(state_dir, "lines")
        self.record = VersionedResult(spark, os.path.join(state_dir, "loaded_files"), _MANIFEST_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """The files loaded last, back to `settle` before the latest of them."""
        return self.record.read()

    def _settled_before(self, loaded: DataFrame) -> dt.datetime | None:
        latest = loaded.agg(F.max("arrived_at")).first()[0]
        return latest - self.settle if latest else None

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Delivered files not yet recorded, with their arrival time and size."""
        loaded = self.loaded_files()
        since = self._settled_before(loaded)
        if since is not None:
            lines = lines.where(F.col("arrived_at") >= F.lit(since))
        files = lines.groupBy("file_name").agg(
            F.max("arrived_at").alias("arrived_at"), F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).alias("bytes"))
        return files.join(loaded.select("file_name"), "file_name", "left_anti")

    def _load(self, lines: DataFrame, files: Sequence[Row], record: bool = True) -> None:
        last = self.record.latest_version()
        run_id = 0 if last is None else last + 1
        # At most `files_per_run` names and their time span: both filters reach the Parquet scan.
        arrivals = [f["arrived_at"] for f in files if f["arrived_at"] is not None]
        run_lines = lines.where(F.col("file_name").isin([f["file_name"] for f in files]))
        if len(arrivals) == len(files):
            run_lines = run_lines.where(F.col("arrived_at") <= F.lit(max(arrivals)))
        write_ingest(run_lines, os.path.join(self.lines_path, f"run_id={run_id}"))
        if record:
            loaded = self.loaded_files().unionAll(self.spark.createDataFrame(
                [(f["file_name"], f["arrived_at"], run_id) for f in files], _MANIFEST_SCHEMA))
            since = self._settled_before(loaded)
            if since is not None:
                loaded = loaded.where(F.coalesce(F.col("arrived_at") >= F.lit(since), F.lit(True)))
            self.record.write(loaded.coalesce(1), run_id)

    def run_once(self, lines: DataFrame, files_per_run: int, record: bool = True) -> int:
        """Loads the next `files_per_run` pending files; returns how many it took.

        With `record=False` the run writes its output but stops before its
        record, as a run that was cut off would.
        """
        chosen = self.pending_files(lines).orderBy("arrived_at", "file_name").limit(files_per_run).collect()
        if chosen:
            self._load(lines, chosen, record)
        return len(chosen)

    def run(self, lines: DataFrame, files_per_run: int = FILES_PER_RUN, max_runs: int | None = None,
            bytes_per_run: int = BYTES_PER_RUN) -> int:
        """Runs until every delivered file is loaded (or `max_runs` runs); returns the number of runs.

        A run takes files until their lines reach `bytes_per_run` or their number
        `files_per_run`.  The list of pending files is made once and checkpointed;
        each run then reads only the lines of its own files.
        """
        checkpoint_root(self.spark)
        pending = self.pending_files(lines).orderBy("arrived_at", "file_name").checkpoint()
        done = 0
        for files in runs_within(pending.toLocalIterator(), files_per_run, bytes_per_run):
            if done == max_runs:
                break
            self._load(lines, files)
            done += 1
        return done

    def _committed(self) -> DataFrame:
        """The rows of all runs up to the last recorded one."""
        last = self.record.latest_version()
        schema = ingest_rows(self.spark.createDataFrame([], LOG_LINES)).schema
        if last is None:
            return self.spark.createDataFrame([], schema)
        table = self.spark.read.schema(schema.add("run_id", T.LongType())).parquet(self.lines_path)
        return table.where(F.col("run_id") <= last).drop("run_id")

    def actions(self) -> DataFrame:
        """The action table: rows of recorded runs only."""
        return accepted_rows(self._committed()).select(*PARSED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return quarantined_rows(self._committed())


_CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("click_count", T.LongType(), True),
        T.StructField("order_count", T.LongType(), True),
        T.StructField("pay_count", T.LongType(), True),
        T.StructField("day_key", T.StringType(), True),
        T.StructField("run", T.StringType(), True),
    ]
)


_DAILY_SCHEMA = T.StructType([f for f in _CONTRIBUTION_SCHEMA.fields if f.name != "run"])


def arrival_day(ts: str = "arrived_at") -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")), "yyyy-MM-dd")


class DailyCategoryMetrics:
    """Per-day, per-category click, order and payment counts kept current by runs.

    Layout below `state_dir`: `contributions/day_key=<key>/run=<arrival day>/` holds
    each run's own counts and `daily/day_key=<key>/` the merged table.  The
    key is the day text after a `d`: a folder name can't be empty, a day can.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.contributions_path = os.path.join(state_dir, "contributions")
        self.daily_path = os.path.join(state_dir, "daily")

    def apply_run(self, lines: DataFrame, run: str) -> None:
        """Merges the lines of one run in two jobs: the run's own counts are
        written, then the days they touch are recomputed from all runs'
        counts and replace those days (and only those) in the table."""
        rows = typed_rows(lines).withColumn("day", F.substring("action_time", 1, 10))
        counts = category_metrics(rows, by=("day",)).withColumns(
            {"day_key": F.concat(F.lit("d"), "day"), "run": F.lit(run)})
        # Replace only this run's folders: a rerun rewrites the same contribution.
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_key", "run").parquet(
            self.contributions_path
        )
        contributions = self.spark.read.schema(_CONTRIBUTION_SCHEMA).parquet(self.contributions_path)
        touched = contributions.where(F.col("run") == run).select("day_key").distinct()
        merged = (
            contributions.join(touched, "day_key", "left_semi")
            .groupBy("day_key", "day", "category_id")
            .agg(*[F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")])
        )
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_key").parquet(
            self.daily_path
        )

    def run_all(self, lines: DataFrame, runs: Sequence[str] | None = None) -> None:
        """Processes the lines in runs by UTC arrival day, in day order.

        Each run selects its lines by an `arrived_at` range, which the Parquet
        scan can use to skip data that arrived on other days.
        """
        if runs is None:
            runs = sorted(r[0] for r in lines.select(arrival_day().alias("d")).distinct().collect())
        for run in runs:
            start = dt.datetime.strptime(run, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
            end = start + dt.timedelta(days=1)
            in_run = (F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end))
            self.apply_run(lines.where(in_run), run)

    def table(self) -> DataFrame:
        daily = _read_or_empty(self.spark, self.daily_path, _DAILY_SCHEMA)
        return daily.select("day", "category_id", "click_count", "order_count", "pay_count")


def daily_category_metrics_sql() -> str:
    """DuckDB statement of the merged table: counts per action day and category
    over all valid lines of `action_log_lines`."""
    from clicktrail.operators.actions import category_events_cte
    from clicktrail.sources.log_lines import VALIDATED_LINES_CTE

    return "WITH " + VALIDATED_LINES_CTE + """,
day_actions AS (SELECT * REPLACE (substr(action_time, 1, 10) AS date), line_no AS seq FROM valid_actions),
""" + category_events_cte("day_actions") + """
SELECT date AS day, category_id,
  count(*) FILTER (WHERE action = 'click') AS click_count,
  count(*) FILTER (WHERE action = 'order') AS order_count,
  count(*) FILTER (WHERE action = 'pay') AS pay_count
FROM category_events GROUP BY 1, 2
"""


UPSERT_DAILY_CATEGORY_METRICS_SQL = daily_category_metrics_sql()
