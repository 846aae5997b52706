"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained with the non-negative positive-unlabelled risk:
unlabelled texts count as clean, corrected by the share of toxic ones that the
class prior says are among them, and never below zero.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betwatch.llm.decontamination import TO_WORDS
from betwatch.llm.text import encoded, hash_words, map_batches, mixed

FEATURE_BITS = 18
#: Whole words and word beginnings, which inflected forms share.
BEGINNINGS = (None, 6, 5, 4)
#: Most toxic and most unlabelled texts to learn from.
SAMPLE = (3_000, 9_000)
#: By the class prior, so large a share of the texts with a feature must be toxic,
#: and its excess among toxic texts so many standard deviations above chance.
LEAST_PRECISION = 0.6
LEAST_EXCESS = 5
#: Share of all texts below which a feature helps to tell copies.
RARE = 0.003
TEXTS_AT_ONCE = 256


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and where each text's begin."""
    features, sizes = [], []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        data = [encoded(t).translate(TO_WORDS) for t in texts[first : first + TEXTS_AT_ONCE]]
        keys = []
        for letters in BEGINNINGS:
            hashes, offsets = hash_words(data, letters)
            owner = np.repeat(np.arange(len(data), dtype=np.int64), np.diff(offsets))
            salted = mixed(hashes + np.uint64(letters or 0)) >> np.uint64(64 - FEATURE_BITS)
            keys.append(owner << FEATURE_BITS | salted.astype(np.int64))
        found = np.unique(np.concatenate(keys))
        features.append((found & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
        sizes.append(np.bincount(found >> FEATURE_BITS, minlength=len(data)))
    return np.concatenate(features), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
    features, offsets = text_features(batch["body"].to_pylist())
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(features))
    return pa.RecordBatch.from_arrays([batch["positive"], lists], ["positive", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def without_copies(texts: list[np.ndarray], rare: np.ndarray) -> list[np.ndarray]:
    """Texts that do not have most of their rare features from one earlier text.

    Copies of one toxic text would make all its words look toxic.
    """
    kept, source = [], np.full(len(rare), -1)
    for text in texts:
        own = text[rare[text]]
        sources = source[own][source[own] >= 0]
        if not len(sources) or np.bincount(sources).max() <= len(own) / 2:
            source[own[source[own] < 0]] = len(kept)
            kept.append(text)
    return kept


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights of all features and the intercept that minimise the non-negative risk."""
    weights = np.zeros(1 << FEATURE_BITS)
    if not positive or not unlabelled:
        return weights, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    usual = np.bincount(np.concatenate(unlabelled), minlength=len(weights)) / len(unlabelled)
    positive = without_copies(positive, usual < RARE)
    seen = np.bincount(np.concatenate(positive), minlength=len(weights))
    expected = usual * len(positive)
    chosen = (prior * seen >= LEAST_PRECISION * expected) & (seen - expected >= LEAST_EXCESS * np.sqrt(expected + 1))
    texts = [x[chosen[x]] for x in positive + unlabelled]
    rows, columns = np.repeat(np.arange(len(texts)), list(map(len, texts))), np.concatenate(texts)
    is_positive = np.arange(len(texts)) < len(positive)
    intercept, moments = float(np.log(prior / (1 - prior))), np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(rows, weights[columns], len(texts)) + intercept)
        as_clean = -np.log(1 - p + 1e-12)
        clean_risk = as_clean[~is_positive].mean() - prior * as_clean[is_positive].mean()
        # Gradients of the logistic loss: p - 1 for the toxic class, p for the clean one.
        if clean_risk >= 0:
            pull = np.where(is_positive, prior * (p - 1 - p) / len(positive), p / len(unlabelled))
        else:  # the corrected risk fell below zero: undo the overfitting only
            pull = np.where(is_positive, prior * p / len(positive), -p / len(unlabelled))
        slope = np.append(np.bincount(columns, pull[rows], len(weights)) + decay * weights, pull.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        change = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        intercept -= change[-1]
    return weights, intercept


def _score(model) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, intercept = model.value
        features, offsets = text_features(batch["body"].to_pylist())
        sums = np.concatenate([[0], np.cumsum(weights[features], dtype=np.float64)])[offsets]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(_sigmoid(np.diff(sums) + intercept))], ["id", "score"])

    return run


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Probability that each text is toxic.

    ``labels`` has one row per labelled id. Only rows where ``learn`` (an
    expression over the id) is true are learned from: at most SAMPLE[0] toxic
    texts and SAMPLE[1] texts of any kind, chosen by a hash of the id; the
    class prior is the toxic share of the learned labels. Returns the id and
    ``score`` per row of ``docs``. Null texts are empty; null labels and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), learn.alias("learn"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("positive"))
    learned = texts.where("learn").select("id")
    confirmed = learned.join(known, "id")
    prior = min(0.99, max(0.001, confirmed.agg(F.avg(F.col("positive").cast("int"))).first()[0] or 0.0))
    by_hash = F.xxhash64("id")
    toxic = confirmed.where("positive").select("id").distinct().orderBy(by_hash).limit(SAMPLE[0])
    mixed = learned.distinct().orderBy(F.xxhash64("id", F.lit(1))).limit(SAMPLE[1])
    sample = toxic.withColumn("positive", F.lit(True)).union(mixed.withColumn("positive", F.lit(False)))
    rows = map_batches(texts.join(F.broadcast(sample), "id").select("positive", "body"), _featurize, "positive boolean, features array<int>").toArrow()
    features = [x.values.to_numpy() for x in rows["features"]]
    positive = rows["positive"].to_pylist()
    model = fit_positive_unlabelled(
        [x for x, p in zip(features, positive) if p], [x for x, p in zip(features, positive) if not p], prior
    )
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))
    return map_batches(texts.select("id", "body"), _score(shared), "id long, score double").withColumnRenamed("id", id_col)
