"""Streaming reports equal the batch reports after a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators.categories import category_metrics, top_categories
from clicktrail.operators.funnel import page_conversion
from clicktrail.operators.paths import transition_counts
from clicktrail.operators.sessions import top_sessions_per_category
from clicktrail.plans.ingest import typed_rows
from clicktrail.schema import ACTIONS
from clicktrail.sources.log_lines import PARSED_COLUMNS, valid_actions
from clicktrail.streaming.aggregates import (
    TopSessionsPerCategory,
    stream_category_metrics,
    stream_page_views,
    stream_top_categories,
)
from clicktrail.streaming.ingest import StreamIngest
from clicktrail.streaming.results import VersionedResult
from clicktrail.streaming.sessions import SeenRows, StreamTransitionCounts
from clicktrail.streaming.sources import action_stream, log_line_stream

from .logs import GOLDEN_LOG, action_line, lines_frame
from .test_incremental import delivered


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Every partition keeps state files of its own, which takes most of the time on small tables."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def golden(spark):
    """The golden log plus late rows that split earlier pairs, with numeric seq."""
    text = GOLDEN_LOG.splitlines() + [
        action_line(session="a", page=5, time="2024-03-01 10:00:07"),  # lands between a's 2nd and 3rd rows
        action_line(session="b", page=1, time="2024-03-01 11:00:15"),
        action_line(session="c", page=3, time="2024-03-01 23:59:59"),  # splits c across midnight
    ]
    rows = typed_rows(lines_frame(spark, text)).withColumn("seq", F.col("line_no"))
    return rows.select(*ACTIONS.fieldNames())


def land(df, landing, pieces):
    """Writes rows in seq order as `pieces` separate arrivals."""
    bounds = sorted(r["seq"] for r in df.select("seq").collect())
    step = max(1, len(bounds) // pieces + 1)
    for i in range(0, len(bounds), step):
        df.where(F.col("seq").between(bounds[i], bounds[min(i + step, len(bounds)) - 1])).write.mode("append").parquet(landing)


def same(a, b):
    return sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def replay(spark, tmp_path, start):
    actions = golden(spark)
    landing = str(tmp_path / "landing")
    first, rest = actions.where(F.col("seq") <= 10), actions.where(F.col("seq") > 10)
    land(first, landing, 2)
    handle = start(action_stream(spark, landing, files_per_batch=1), str(tmp_path / "state"))
    handle.await_done()
    land(rest, landing, 3)
    handle = start(action_stream(spark, landing, files_per_batch=1), str(tmp_path / "state"))
    handle.await_done()
    return actions, handle


def test_page_views(spark, tmp_path):
    actions, handle = replay(spark, tmp_path, stream_page_views)
    assert same(handle.current(), actions.groupBy("page_id").agg(F.count("*").alias("views")))


def test_category_metrics_and_ranking(spark, tmp_path):
    actions, handle = replay(spark, tmp_path / "m", stream_category_metrics)
    assert same(handle.current(), category_metrics(actions))
    actions, handle = replay(spark, tmp_path / "t", stream_top_categories)
    assert same(handle.current(), top_categories(actions, 10))


def test_top_sessions_per_category(spark, tmp_path):
    actions, handle = replay(spark, tmp_path, lambda s, d: TopSessionsPerCategory(s, d, n=2))
    expected = top_sessions_per_category(actions, top_categories(actions, 2).select("category_id"), 2)
    # The stream ranks the leading two categories with two sessions each.
    assert same(handle.current().join(top_categories(actions, 2).select(F.col("category_id").cast("bigint")), "category_id", "left_semi"), expected)


def test_top_sessions_count_missing_ids_once(spark, tmp_path):
    """Clicks without a session id are one session, also when they arrive in several micro-batches."""
    lines = [action_line(session="x", click=5, product=1)] * 4
    rows = typed_rows(lines_frame(spark, lines)).withColumn("seq", F.col("line_no")).withColumn("session_id", F.lit(None).cast("string"))
    landing = str(tmp_path / "landing")
    land(rows.select(*ACTIONS.fieldNames()), landing, 2)
    handle = TopSessionsPerCategory(action_stream(spark, landing, files_per_batch=1), str(tmp_path / "state"))
    handle.await_done()
    assert [(r.category_id, r.session_id, r.click_count) for r in handle.current().collect()] == [(5, None, 4)]


def test_changed_chunks_run_again(spark, tmp_path):
    """A micro-batch that is run again gives the same totals; old rows of a chunk count as pairs before it."""
    counts = StreamTransitionCounts(spark, str(tmp_path))
    fields = "session string, chunk string, rows array<struct<action_time: string, seq: long, page_id: long, arrived: int>>, now int"
    first = [("s", "10", [("10:01", 1, 1, 0), ("10:09", 2, 2, 0)], 0), ("s", "12", [("12:00", 4, 4, 0)], 0)]
    late = [("s", "10", [("10:01", 1, 1, 0), ("10:09", 2, 2, 0), ("10:05", 3, 3, 1)], 1), ("s", "11", [("11:00", 5, 5, 1)], 1)]
    counts.add_chunks(spark.createDataFrame(first, fields), 0)
    assert sorted(map(tuple, counts.transition_counts().collect())) == [(1, 2, 1), (2, 4, 1)]
    for _ in range(2):
        counts.add_chunks(spark.createDataFrame(late, fields), 1)
        assert sorted(map(tuple, counts.transition_counts().collect())) == [(1, 3, 1), (2, 5, 1), (3, 2, 1), (5, 4, 1)]


def test_transitions_with_late_rows(spark, tmp_path):
    actions = golden(spark)
    landing = str(tmp_path / "landing")
    counts = StreamTransitionCounts(spark, str(tmp_path / "state"), chunk_chars=15)
    # Late rows (the last three lines) arrive first, then the rest in two stops.
    land(actions.where(F.col("seq") > 16), landing, 1)
    counts.run(action_stream(spark, landing, files_per_batch=1))
    land(actions.where(F.col("seq") <= 8), landing, 2)
    counts.run(action_stream(spark, landing, files_per_batch=1))
    land(actions.where(F.col("seq").between(9, 16)), landing, 2)
    counts.run(action_stream(spark, landing, files_per_batch=1))
    assert same(counts.transition_counts(), transition_counts(actions))
    assert same(counts.page_conversion(), page_conversion(actions))


def test_transitions_after_every_batch(spark, tmp_path):
    """Without an end to the stream, each arrival updates the result, and a restart goes on from there."""
    actions = golden(spark)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    arrivals = [F.col("seq") > 16, F.col("seq") <= 5, F.col("seq").between(6, 11), F.col("seq").between(12, 16)]
    os.makedirs(landing)
    arrived = None
    for number, part in enumerate(arrivals):
        if number in (0, 2):
            counts = StreamTransitionCounts(spark, state)
            query = counts.start(action_stream(spark, landing), available_now=False, every="0 seconds")
        actions.where(part).coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
        arrived = part if arrived is None else arrived | part
        assert counts.totals.latest_version() == number
        assert same(counts.transition_counts(), transition_counts(actions.where(arrived)))
        if number in (1, 3):
            query.stop()
    # A batch that is run again starts from the version before it.
    counts.add_changes(spark.createDataFrame([("pair", 7, 9, 2)], "kind string, from_page long, to_page long, change long"), 3)
    again = {(r.from_page, r.to_page): r.transitions for r in counts.transition_counts().collect()}
    counts.add_changes(spark.createDataFrame([("pair", 7, 9, 2)], "kind string, from_page long, to_page long, change long"), 3)
    assert {(r.from_page, r.to_page): r.transitions for r in counts.transition_counts().collect()} == again


def test_small_batches_take_few_tasks(spark, tmp_path):
    """A small micro-batch isn't spread over all shuffle partitions."""
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    lines = [action_line(session=f"s{i}", page=i % 3, time="2024-03-01 10:00:00") for i in range(100)]
    rows = typed_rows(lines_frame(spark, lines)).withColumn("seq", F.col("line_no"))
    land(rows.select(*ACTIONS.fieldNames()), str(tmp_path / "landing"), 1)
    counts = StreamTransitionCounts(spark, str(tmp_path / "state"))
    counts.run(action_stream(spark, str(tmp_path / "landing")))
    assert counts.ends.read().count() == 100
    assert len(counts.ends.read().inputFiles()) < 10


def test_seen_rows_stay_in_few_folders(spark, tmp_path):
    """Rows of all micro-batches are kept once, also when one is run again after the older rows were merged."""
    seen = SeenRows(spark, str(tmp_path), slots=3)
    for version in range(8):
        rows = spark.createDataFrame([("s", "10", "10:00", version, 1)], "session string, chunk string, action_time string, seq long, page_id long")
        for _ in range(2):
            assert [(r.seq, r.arrived) for r in seen.add(rows, version).collect()] == [(version, version)]
            assert sorted(r.seq for r in seen.before(version).collect()) == list(range(version))
    assert len(os.listdir(tmp_path / "recent")) == 3


def test_result_versions_take_turns(spark, tmp_path):
    result = VersionedResult(spark, str(tmp_path), T.StructType([T.StructField("n", T.LongType())]), slots=3)
    assert result.latest_version() is None and result.read().count() == 0
    for version in range(8):
        result.write(spark.range(version).select(F.col("id").alias("n")), version)
        assert result.latest_version() == version and result.read().count() == version
    assert result.read(before=7).count() == 6
    assert len(os.listdir(tmp_path / "versions")) == 3


def test_stream_ingest_exactly_once(spark, tmp_path):
    lines = delivered(spark)
    landing = str(tmp_path / "landing")
    ingest = StreamIngest(spark, str(tmp_path / "state"))
    for at in sorted({r["arrived_at"] for r in lines.collect()}):
        lines.where(F.col("arrived_at") == at).write.mode("append").parquet(landing)
        ingest.run(log_line_stream(spark, landing, files_per_batch=1))
    ingest.run(log_line_stream(spark, landing))  # a rerun with nothing new adds nothing
    assert same(ingest.actions(), valid_actions(lines).select(*PARSED_COLUMNS))
    assert ingest.quarantine().count() == 2
    assert os.path.isdir(os.path.join(str(tmp_path / "state"), "lines", "status=accepted", "log_date=2024-03-01"))
