"""From raw documents to encoded training data.

`STAGES` lists the steps.  Each takes the session, the documents that the step
before kept, and the folder of the tables, and returns a DataFrame; all but the
last return the columns of `documents`, the source mix also the number of the copy.  `run` applies them one after another
and writes each result to the shared folder, so a lost executor costs tasks of
one step only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import exact_dedup, mixing, near_dedup, pieces, queries, toxicity
from clicktrail.llm.columns import word_count
from clicktrail.runtime import work_folder
from clicktrail.sources.tables import read_table

# Sources weigh their size to this power: small ones are repeated, large ones are not.
SOURCE_BALANCE = 0.75


def document_key() -> Column:
    """The document's id; one without an id gets a number by its text, from 2^62 on."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the table `labels` doesn't call toxic."""
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train(
        docs.select("doc_id", "text"), labels.where("toxic = 1").select("doc_id"), toxicity.toxic_share(labels))
    return docs.where(toxicity.toxicity_score(model)("text") < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    keyed = docs.select(F.struct("*").alias("document"), document_key().alias("key"), "text")
    groups = near_dedup.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(later, "key", "left_anti").select("document.*")


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to three times; `copy` numbers the times.
    An earlier column of this name is replaced."""
    sized = docs.select(
        F.struct(docs.drop("copy").columns).alias("document"), "source", word_count(F.col("text")).alias("size"),
        document_key().alias("key"))
    sizes = mixing.source_sizes(sized).withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(SOURCE_BALANCE)))
    mix = mixing.mix_sources(sized, mixing.source_targets(sizes, whole_epoch=True), doc_id="key")
    return mixing.mixed_documents(mix).select("document.*", "copy")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, cut with merge-dropout, each copy of a document in its own way."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    return docs.select("doc_id", "lang", "source", pieces.encode(model)("text", F.xxhash64(document_key(), "copy")).alias("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", balance_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the result of the last."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
