"""Result tables that a streaming query rewrites after every micro-batch.

Each micro-batch writes a complete new version of a (small) result and then
records it.  Readers take the highest recorded version, so they never see a
half-written result, and a micro-batch that Spark runs again after a failure
rewrites the same version with the same rows.

Versions take turns in a fixed number of slots, so a query that runs for years
keeps as many files as one that runs for an hour.  A version stays readable
until `SLOTS` newer ones have been written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 32
_RECORD = T.StructType([T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())])


class VersionedResult:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, slots: int = SLOTS):
        if slots < 2:
            raise ValueError("a result needs two slots: one to read and one to write")
        self.spark = spark
        self.root = root
        self.schema = schema
        self.slots = slots
        self._records = os.path.join(root, "recorded")

    def _folder(self, version: int) -> str:
        return os.path.join(self.root, "versions", f"slot={version % self.slots}")

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest recorded version, older than `before` when given."""
        try:
            records = self.spark.read.schema(_RECORD).parquet(self._records)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if before is not None:
            records = records.where(F.col("version") < before)
        return records.agg(F.max("version")).first()[0]

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(version))
        record = self.spark.range(version, version + 1, 1, 1).select(F.col("id").alias("version"))
        record.write.mode("overwrite").parquet(os.path.join(self._records, f"slot={version % self.slots}"))

    def read(self, before: int | None = None) -> DataFrame:
        """The newest recorded version (older than `before` when given), or an
        empty frame when there is none."""
        latest = self.latest_version(before)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(latest))
