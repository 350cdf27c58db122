"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader uses per-feature learning rates, and its L1 penalty leaves most
weights at exactly zero (McMahan et al., "Ad click prediction: a view from the trenches").
Examples are split into shards that train in parallel, with their states averaged after each epoch.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from tripmart.llm.rows import temp_column_name, with_batch_columns
from tripmart.llm.training import (
    MODEL_STATE_SCHEMA,
    average_state,
    sample_labelled_examples,
    sigmoid,
)
from tripmart.llm.words import (
    PUNCTUATION_APART,
    count_per_text,
    extend_ngram_hashes,
    hash_words,
    tokenize_texts,
)

THRESHOLD = 0.3

_BIAS_BUCKET = 0
_REPEATED_WORD = 0
_SHARD_BYTES = 8 * 1024 * 1024
_EXAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class QualityConfig:
    """Feature settings and hyperparameters for training on at most ``max_examples`` documents.

    A feature's learning rate is ``alpha / (beta + the norm of its gradients so far)``. In each of
    the ``epochs``, every shard iterates over its examples ``passes`` times.
    """

    max_examples: int = 20_000
    longest_ngram: int = 2
    buckets: int = 2**18
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    passes: int = 3


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    settings: QualityConfig
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a batch."""
        text_indices, buckets, values = extract_ngram_features(texts, self.settings)
        return sigmoid(
            np.bincount(text_indices, self.weights[buckets] * values, len(texts))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train on a sample from ``sample_labelled_examples``, where label 1 means high quality.

    With no examples, all weights are zero and every text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, settings.max_examples)
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
    shard_id = pmod(F.hash("doc_id"), lit(math.ceil(n_bytes / _SHARD_BYTES)))
    sharded = examples.withColumn("shard", shard_id)
    state = np.zeros(2 * settings.buckets, np.float32)
    for epoch in range(settings.epochs):
        state = _train_epoch(sharded, state, settings, epoch)
    return QualityModel(settings, ftrl_weights(*np.split(state, 2), settings))


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the probability that each text is high quality.

    Null or empty texts are scored on the bias alone, and long texts are not truncated. All rows are
    preserved, regardless of id or duplication. Empty input gives empty output, and an existing
    column called ``name`` is replaced.
    """
    return with_batch_columns(
        docs, lambda texts: [model.scores(texts)], f"`{name}` double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def extract_ngram_features(
    texts: pa.Array, settings: QualityConfig
) -> tuple[np.ndarray, ...]:
    """Return sparse feature vectors in COO format: text indices, hash buckets and values.

    A run of punctuation counts as a word. Any word that repeats the previous one maps to a shared
    token, so keyword stuffing is detected regardless of the keyword. Each value is the square root
    of the bucket's relative frequency in the text, so the norm is independent of text length.
    """
    words = tokenize_texts(texts, PUNCTUATION_APART)
    text_indices = words.owners
    positions = words.positions
    word_hashes = hash_words(pc.utf8_lower(words.vocabulary))[words.codes]
    word_hashes[(word_hashes == np.roll(word_hashes, 1)) & (positions > 0)] = (
        _REPEATED_WORD
    )

    all_text_indices = [np.arange(len(texts))]
    all_buckets = [np.full(len(texts), _BIAS_BUCKET)]
    hashes = word_hashes
    for context_length in range(settings.longest_ngram):
        is_complete = positions >= context_length
        all_text_indices.append(text_indices[is_complete])
        all_buckets.append(
            (hashes[is_complete] % (settings.buckets - 1)).astype(np.int64) + 1
        )
        hashes = extend_ngram_hashes(np.roll(hashes, 1), word_hashes)

    text_indices, buckets, counts = count_per_text(
        np.concatenate(all_text_indices), np.concatenate(all_buckets), settings.buckets
    )
    frequencies = counts / np.bincount(text_indices, counts)[text_indices]
    return (
        text_indices,
        buckets,
        np.where(buckets == _BIAS_BUCKET, 1.0, np.sqrt(frequencies)),
    )


def ftrl_weights(
    grad_sums: np.ndarray, grad_sq_sums: np.ndarray, settings: QualityConfig
) -> np.ndarray:
    """Compute the weights that minimise the regularised loss from the gradient accumulators."""
    soft_thresholded = grad_sums - np.clip(grad_sums, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
    )


def ftrl_update(
    state: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: QualityConfig,
) -> None:
    """Apply the FTRL update for one example in place.

    ``state`` holds the adjusted gradient sums (``z`` in the paper) followed by the sums of squared
    gradients (``n``).
    """
    grad_sums = state[: settings.buckets]
    grad_sq_sums = state[settings.buckets :]
    z_old = grad_sums[buckets]
    n_old = grad_sq_sums[buckets]
    weights = ftrl_weights(z_old, n_old, settings)
    gradient = (sigmoid(weights @ values) - label) * values
    n_new = n_old + gradient**2
    sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha
    grad_sums[buckets], grad_sq_sums[buckets] = (
        z_old + gradient - sigma * weights,
        n_new,
    )


def _train_epoch(
    examples: DataFrame, start: np.ndarray, settings: QualityConfig, epoch: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        batches = shard.to_batches(_EXAMPLES_PER_BATCH)
        vectors = [
            vector
            for batch in batches
            for vector in _vectorise_texts(batch["text"], settings)
        ]
        labels = shard["label"].to_numpy()
        state = start.copy()
        rng = np.random.default_rng(epoch)
        for _ in range(settings.passes):
            for row in rng.permutation(len(shard)):
                ftrl_update(state, *vectors[row], labels[row], settings)
        return pa.table({"weight": [float(len(shard))], "state": [state]})

    return average_state(
        examples.groupBy("shard").applyInArrow(train_shard, MODEL_STATE_SCHEMA), start
    )


def _vectorise_texts(
    texts: pa.Array, settings: QualityConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse (buckets, values) feature vector for each text."""
    text_indices, buckets, values = extract_ngram_features(texts, settings)
    bounds = text_indices.searchsorted(np.arange(1, len(texts)))
    return list(zip(np.split(buckets, bounds), np.split(values, bounds), strict=True))
