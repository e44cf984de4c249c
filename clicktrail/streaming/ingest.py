"""Continuous ingest of arriving log files into the typed action table.

One query classifies each arriving line and appends it through Spark's
Parquet file sink, partitioned by status and log date: the
`status=accepted` part is the action table, the `status=quarantined` part
the quarantine.  The sink's commit log makes every micro-batch visible
exactly once, and the query resumes from its checkpoint after a stop.
Readers go through the sink's root folder, where that log lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans.ingest import PARTITION_COLUMN, accepted_rows, ingest_rows, quarantined_rows
from clicktrail.sources.log_lines import PARSED_COLUMNS


class StreamIngest:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.lines_path = os.path.join(state_dir, "lines")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def start(self, lines: DataFrame, available_now: bool = True):
        trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
        return (
            ingest_rows(lines).writeStream.format("parquet")
            .partitionBy("status", PARTITION_COLUMN)
            .option("path", self.lines_path)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, lines: DataFrame) -> None:
        """Ingests what has arrived, then stops."""
        self.start(lines).awaitTermination()

    def _table(self) -> DataFrame:
        return self.spark.read.parquet(self.lines_path)

    def actions(self) -> DataFrame:
        """The committed action rows (the sink's log hides uncommitted files)."""
        return accepted_rows(self._table()).select(*PARSED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return quarantined_rows(self._table())
