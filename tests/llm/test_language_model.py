"""Tests for the log-bilinear network, exact token counts and language model training."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripmart.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tripmart.llm.log_bilinear import NOISE_SAMPLES, LogBilinearNetwork

NOISE_DISTRIBUTION = np.array([0.4, 0.3, 0.2, 0.1])


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def make_random_network():
    network = LogBilinearNetwork.untrained(NOISE_DISTRIBUTION, context=2, dimensions=3)
    return network.with_state(np.random.default_rng(1).normal(0, 1, len(network.state)))


def compute_reference_scores(state, context):
    input_embeddings, context_weights, output_embeddings = (
        part.reshape(-1, 3) for part in np.split(state[:42], [12, 30])
    )
    return (
        input_embeddings[context].ravel() @ context_weights @ output_embeddings.T
        + state[42:46]
    )


def test_probabilities_are_softmax_of_bilinear_scores():
    network, context = make_random_network(), [2, 1]
    actual = np.exp(network.log_probabilities(np.array([context] * 4), np.arange(4)))
    unnormalised = np.exp(compute_reference_scores(network.state, context))
    assert actual == pytest.approx(unnormalised / unnormalised.sum())


def test_noise_contrastive_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    shapes = [(1, 5, 2), (1, 5), (1, NOISE_SAMPLES)]
    contexts, targets, samples = (rng.integers(0, 4, shape) for shape in shapes)

    def log_likelihood(state):
        total = 0
        for context, target in zip(contexts[0], targets[0], strict=True):
            odds = np.exp(compute_reference_scores(state, context)) / (
                NOISE_SAMPLES * NOISE_DISTRIBUTION
            )
            total += (
                np.log(odds / (1 + odds))[target] - np.log1p(odds)[samples[0]].sum()
            )
        return total

    steps = 1e-6 * np.eye(len(network.state))[:46]
    numerical_gradient = [
        (log_likelihood(network.state + s) - log_likelihood(network.state - s)) / 2e-6
        for s in steps
    ]
    assert network.gradient(contexts, targets, samples) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


@pytest.mark.parametrize("common_words", [1, 300, 2**21])
def test_counts_are_exact_whether_words_are_broadcast_or_joined(spark, common_words):
    train_rows = [*EDGE_CASE_ROWS[2:], (30, "two words " + "z" * 3000)]
    rows = [*EDGE_CASE_ROWS, (31, "unseen again WORDS")]
    config = LanguageModelConfig(
        own_symbols=8, classes=4, steps=1, common_words=common_words
    )
    model = fit_language_model(
        with_conflicting_columns(make_documents_df(spark, train_rows)), config
    )
    scored = score_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "row", "score"), model
    ).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.shares.sum() == smoothed_total - 1 + config.classes
    assert sort_rows(
        (*row[:3], round(row.unigram_score, 4)) for row in scored
    ) == sort_rows(
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            round(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in tokens(text)
                ),
                4,
            ),
        )
        for doc_id, text in rows
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_text_probabilities_sum_to_one(spark):
    train_df = make_documents_df(spark, enumerate(["a", "a b", "c", *[""] * 200]))
    model = fit_language_model(
        train_df, LanguageModelConfig(own_symbols=2, classes=1, steps=1)
    )
    texts = longest = [""]
    for _ in range(4):
        longest = [
            f"{text} {word}" for text in longest for word in ("a", "b", "c", "unseen")
        ]
        texts = texts + longest
    scores = collect_tuples(
        score_documents(make_documents_df(spark, enumerate(texts)), model), "score"
    )
    assert sum(10**score for (score,) in scores) == pytest.approx(1, abs=1e-4)


def test_held_out_text_scores_above_unigram_baseline_and_interleaved_text(spark):
    languages = [("ka", "lo", "mi"), ("zu", "ye", "xo")]
    train_rows = [(n, " ".join(words(200, n, languages[n % 2]))) for n in range(400)]
    model = fit_language_model(
        make_documents_df(spark, train_rows),
        LanguageModelConfig(own_symbols=32, classes=32),
    )
    first, second = (words(200, 1000, syllables) for syllables in languages)
    interleaved = [word for pair in zip(first, second, strict=True) for word in pair]
    held_out_df = make_documents_df(
        spark, [(0, " ".join(first + second)), (1, " ".join(interleaved))]
    )
    scores = collect_by_key(
        score_documents(held_out_df, model), "doc_id", "score", "unigram_score"
    )
    assert scores[0][0] > scores[0][1] + 0.2 * 400
    assert scores[1][0] < scores[1][1] == pytest.approx(scores[0][1])


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(
        make_documents_df(spark, []), LanguageModelConfig(steps=1)
    )
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(
        make_documents_df(spark, [(1, generate_text(5, 1))]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (6, 0, 0) and row.score < 0
