"""Shared training utilities: sampling, deduplication, parameter averaging and calibration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from tripmart.llm.minhash import SimilarityConfig
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.rows import sanitised_text
from tripmart.session import scratch_table

MODEL_STATE_SCHEMA = "weight double, state array<float>"

# Looser than for document deduplication, so even 12-word texts that differ by one word match.
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=50)
_NEWTON_STEPS = 50
_RIDGE = 1e-3


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialise a sample of up to ``max_examples`` rows of ``doc_id``, ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are ignored.
    Sampling is deterministic, based on a hash of the id. Duplicate ids resolve to the text that
    sorts first. Identical texts are deduplicated, and conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", sanitised_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    return scratch_table(examples, "examples")


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group and label, and materialise the result.

    Each group keeps one example per label, since the few words that differ may determine the label.
    """
    canonical_ids_df = (
        near_duplicate_groups(examples, _NEAR_DUPLICATE_SIMILARITY)
        .join(examples.select("doc_id", "label"), "doc_id")
        .groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return scratch_table(
        examples.join(broadcast(canonical_ids_df), "doc_id", "semi"), "examples"
    )


def average_state(states_df: DataFrame, initial_state: np.ndarray) -> np.ndarray:
    """Return the weighted mean of ``MODEL_STATE_SCHEMA`` rows, or ``initial_state`` if empty.

    Spark aggregates by position, so the driver collects one vector regardless of the task count.
    """
    means = (
        states_df.select("weight", posexplode("state").alias("position", "value"))
        .groupBy("position")
        .agg((F.sum(col("weight") * col("value")) / F.sum("weight")).alias("mean"))
        .toArrow()
    )
    state = initial_state.copy()
    state[means["position"].to_numpy()] = means["mean"].to_numpy()
    return state


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling from scores to the probability of label 1; return slope and intercept.

    Platt's label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    n_pos = np.count_nonzero(labels)
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(2)
        coefs += np.linalg.solve(
            hessian, features.T @ (targets - probs) - _RIDGE * coefs
        )
    slope, intercept = coefs.round(9).tolist()
    return slope, intercept
