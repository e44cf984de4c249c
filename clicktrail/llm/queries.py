"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder that holds `documents.parquet`
(doc_id, text, lang, source, n_chars) and, for toxicity, `labels.parquet`
(doc_id, quality, toxic).  Each works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    alignment, anchor_dedup, exact_dedup, fingerprints, language, licenses, mixing, near_dedup, personal_data, phrases,
    pieces, suffix_dedup, toxicity,
)
from clicktrail.llm.columns import word_count
from clicktrail.operators.ranking import top_n_per_group
from clicktrail.runtime import work_folder
from clicktrail.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
PHRASES_PER_LANGUAGE = 2000


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable pseudo-random fold of a document, for holding out some of them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it holds up when a third of the text changes."""
    return fingerprints.edit_resistance(documents(spark, data_dir, "doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 1, 2, 3, 1, ... takes from every document."""
    docs = documents(spark, data_dir, "doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = mixing.source_targets(mixing.cyclic_weights(mixing.source_sizes(docs)))
    return mixing.mix_sources(docs, targets).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    identify = language.identify_language(language.language_samples(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license phrases and notices in every document."""
    found = licenses.scan_licenses(documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.find_owners(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every document as piece ids with merge-dropout, and whether they decode to its text."""
    model = pieces.load_model(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = documents(spark, data_dir, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Spark would compute the pieces once for the result and once for the check.
    encode_once = pieces.encode(model).asNondeterministic()
    encoded = docs.withColumn("pieces", encode_once("text", "doc_id"))
    return encoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        (pieces.decode(model)("pieces") == F.col("text")).alias("restored"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of them is held out from learning."""
    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 4) == 2
    known = labels.where(~held_out)
    model = toxicity.train(docs.where(~held_out), known.where("toxic = 1"), toxicity.toxic_share(known))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(documents(spark, data_dir, "doc_id", "text"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur before."""
    cut = suffix_dedup.remove_repeated_strings(documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    cut = anchor_dedup.remove_repeated_passages(documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common the token pairs are that end together."""
    folder = model_dir or os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair.read(os.path.join(folder, BYTE_LEVEL_MODEL), os.path.join(folder, PIECE_MODEL))
    aligned = alignment.align_tokens(documents(spark, data_dir, "doc_id", "text"), pair).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
        F.size("links").cast("long").alias("n_links"), "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    path = work_folder(spark, "aligned-tokens")
    aligned.write.parquet(path)
    return alignment.rate_links(spark.read.schema(aligned.schema).parquet(path), pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    found = phrases.collocations(documents(spark, data_dir, "lang", "text"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_n_per_group(found, ["lang"], order, PHRASES_PER_LANGUAGE).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(documents(spark, data_dir, "doc_id", "text"))
    plain = F.filter("spans", lambda span: ~span.disguised)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, personal_data.KINDS), F.sha2(written(plain), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
