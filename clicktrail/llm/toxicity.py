"""Toxicity scores from positive and unlabelled texts.

Only some toxic texts are marked as such, and an unmarked text may be toxic
too.  The classifier is therefore fitted by non-negative positive-unlabelled
learning.  With p the share of toxic texts, the risk of calling unlabelled
texts toxic is reduced by p times the risk of calling known toxic ones clean;
that estimate of the clean texts' risk can't be negative, so where it becomes
so, the step goes the other way.

Features are the distinct words of a text, hashed into a fixed number of
weights.  Only words that toxic texts hold clearly more often than unlabelled
ones get a weight, so the score of a text doesn't drift with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text_hashes import (
    byte_values, prefix_sums, span_hashes, text_of, text_pieces, word_spans,
)

FEATURE_BITS = 18
# At most so many toxic texts, and twice as many unlabelled ones, are used to fit the classifier.
SAMPLE_ROWS = 6000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the score's logit for a text without any."""

    weights: np.ndarray
    bias: float


def letters_only() -> np.ndarray:
    """For each byte its value, with ASCII characters that are no letters as spaces."""
    table = np.arange(256, dtype=np.uint8)
    codes = np.arange(128)
    letter = ((codes >= 65) & (codes <= 90)) | ((codes >= 97) & (codes <= 122))
    table[codes[~letter]] = 32
    return table


def word_features(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For pieces of the column: the first text, the number of texts, and text
    number and feature of each distinct word of each text.

    known: a flag per feature; others are left out.
    """
    letters, values = letters_only(), byte_values(lower=True)
    for first, data, bounds in text_pieces(texts):
        data = letters[data]
        starts, ends, word_bounds = word_spans(data, bounds)
        hashes = span_hashes(prefix_sums(values[data]), starts, ends) >> np.uint64(64 - FEATURE_BITS)
        owner = text_of(word_bounds)
        if known is not None:
            used = known[hashes]
            hashes, owner = hashes[used], owner[used]
        items = np.unique((owner << FEATURE_BITS) | hashes.astype(np.int64))
        yield first, len(bounds) - 1, items >> FEATURE_BITS, items & ((1 << FEATURE_BITS) - 1)


def feature_rows(texts: pa.Array) -> pa.Array:
    """Each text's features, as 32-bit numbers in a row."""
    rows: list[bytes] = []
    for _, n, owner, features in word_features(texts):
        ends = np.searchsorted(owner, np.arange(1, n))
        rows.extend(part.astype(np.int32).tobytes() for part in np.split(features, ends))
    return pa.array(rows, pa.binary())


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300,
        rate: float = 0.05, shrink: float = 0.005) -> ToxicityModel:
    """Fits the classifier on the features of toxic and of unlabelled texts.

    prior: the share of toxic texts, 0 to 1.  Without toxic texts, every text
    gets the prior as its score.
    """
    size = 1 << FEATURE_BITS
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(size, dtype=np.float32)
    if not positive or not unlabelled:
        return ToxicityModel(weights, bias)
    texts = positive + unlabelled
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    features = np.concatenate(texts)
    toxic = owner < len(positive)
    seen = np.bincount(features[toxic], minlength=size)
    expected = np.bincount(features[~toxic], minlength=size) * (len(positive) / len(unlabelled))
    telling = (seen - expected) / np.sqrt(expected + 1) > max(3.0, np.sqrt(len(positive)) / 4)
    owner, features = owner[telling[features]], features[telling[features]]
    used, column = np.unique(features, return_inverse=True)

    in_positive = np.where(np.arange(len(texts)) < len(positive), 1 / len(positive), 0.0)
    in_unlabelled = np.where(np.arange(len(texts)) < len(positive), 0.0, 1 / len(unlabelled))
    w = np.zeros(len(used) + 1)  # the last one is the bias
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logit = np.bincount(owner, weights=w[column], minlength=len(texts)) + w[-1]
        score = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        called_toxic = np.logaddexp(0, logit)
        clean_risk = ((in_unlabelled - prior * in_positive) * called_toxic).sum()
        clean_slope = (in_unlabelled - prior * in_positive) * score
        slope = prior * in_positive * (score - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(column, weights=slope[owner], minlength=len(used)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-5)
        w[:-1] = np.sign(w[:-1]) * np.maximum(0, np.abs(w[:-1]) - shrink)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, seed: int = 0,
          sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits the classifier on `docs` (doc_id, text).

    toxic_ids: doc_id of texts known to be toxic.  Both samples are the rows
    with the least hash of their id, so reruns draw the same; the unlabelled
    sample may hold toxic texts.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    toxic = toxic_ids.select("doc_id").distinct().orderBy(order).limit(sample_rows)
    unlabelled = docs.select("doc_id").orderBy(order).limit(2 * sample_rows)
    drawn = toxic.withColumn("toxic", F.lit(True)).unionByName(unlabelled.withColumn("toxic", F.lit(False)))
    # Both samples are bounded by sample_rows.
    features_of = F.arrow_udf(feature_rows, "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "toxic", "doc_id", features_of("text").alias("features"))
    positive, unknown = [], []
    for row in sorted(rows.collect(), key=lambda r: (r.doc_id, r.toxic, bytes(r.features))):
        (positive if row.toxic else unknown).append(np.frombuffer(row.features, dtype=np.int32))
    return fit(positive, unknown, prior)


def toxicity_score(model: ToxicityModel):
    """A function from a text column to its score, 0 to 1; null texts count as empty."""
    at = np.flatnonzero(model.weights)
    held, bias = model.weights[at], model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[at] = held
        logits = np.full(len(texts), bias)
        for first, n, owner, features in word_features(texts, weights != 0):
            logits[first:first + n] += np.bincount(owner, weights=weights[features], minlength=n)
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return score


def toxic_share(labels: DataFrame) -> float:
    """The share of toxic texts among the labelled ones; 0 without labels."""
    return labels.where("toxic is not null").agg(F.avg("toxic")).first()[0] or 0.0
