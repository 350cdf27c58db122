"""Tests for the quality and toxicity classifiers: numerical correctness and held-out accuracy."""

import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripmart.llm import quality, toxicity
from tripmart.llm.block_max import BlockMaxIndex
from tripmart.llm.training import fit_calibration, sample_labelled_examples, sigmoid

# The insults and low-quality texts are synthetic.
INSULTS = ("blorgface", "blorghead", "snivelwit", "gronk")


def insulting(seed: int) -> str:
    rng, tokens = random.Random(seed), words(80, seed)
    for pos in rng.sample(range(80), 3):
        tokens[pos] = f"“{rng.choice(INSULTS).title()}!”"
    return " ".join(tokens)


def junk(seed: int) -> str:
    tokens = words(80, seed)
    return " | ".join(tokens) if seed % 2 else f"{tokens[0]}{seed} " * 80


def make_labelled_examples(spark, make_minority_text, minority_label, ids):
    """Build document and label DataFrames with every fifth document in the minority class."""
    texts = [(n, generate_text(80, n) if n % 5 else make_minority_text(n)) for n in ids]
    labels = [(n, 1 - minority_label if n % 5 else minority_label) for n in ids]
    return with_conflicting_columns(
        make_documents_df(spark, texts), "score", "evidence"
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality(*make_labelled_examples(spark, junk, 0, range(300)))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity(
        *make_labelled_examples(spark, insulting, 1, range(300))
    )


def test_quality_filter_drops_only_low_quality_held_out_docs(spark, quality_model):
    docs, _ = make_labelled_examples(spark, junk, 0, range(1000, 1100))
    filtered_df = quality.filter_by_quality(docs, quality_model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.filter("doc_id % 5 > 0").collect()
    )


def test_toxicity_filter_drops_only_toxic_held_out_docs(spark, toxicity_model):
    docs, _ = make_labelled_examples(spark, insulting, 1, range(1000, 1100))
    filtered_df = toxicity.drop_toxic(docs, toxicity_model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.filter("doc_id % 5 > 0").collect()
    )


def test_learns_terms_that_predict_non_toxic_class(spark):
    model = toxicity.fit_toxicity(
        *make_labelled_examples(spark, insulting, 0, range(100))
    )
    scores, _ = model.judge(pa.array([insulting(1000), generate_text(80, 1001)]))
    assert scores[0] < 0.2 < 0.8 < scores[1]


def test_vocabulary_excludes_weakly_predictive_terms(spark):
    texts = [
        (n, f"n{n}" + " gronk" * (n < 200) + " often" * (n < 300)) for n in range(400)
    ]
    labels = make_labels_df(spark, [(n, int(n < 200)) for n in range(400)])
    terms = toxicity.fit_toxicity(
        make_documents_df(spark, texts), labels
    ).vectoriser.terms.to_pylist()
    assert "gronk" in terms and "often" not in terms


def test_vocabulary_includes_all_predictive_terms(spark):
    # Each toxic text contains 100 of the 1,200 synthetic insults, in a different random order.
    insults = [f"{n:04d}" for n in range(1200)]
    toxic_texts = [
        " ".join(random.Random(n).sample(insults[n % 12 :: 12], 100)) for n in range(72)
    ]
    texts = [*enumerate([*toxic_texts, *(generate_text(80, n) for n in range(228))])]
    labels = make_labels_df(spark, [(n, int(n < len(toxic_texts))) for n, _ in texts])
    model = toxicity.fit_toxicity(make_documents_df(spark, texts), labels)
    assert set(insults) <= set(model.vectoriser.terms.to_pylist())
    _, evidence = model.judge(pa.array(insults))
    assert all(neighbours and neighbours[0][1] == 1 for neighbours in evidence)


@pytest.mark.parametrize(("label", "length"), [(1, 1500), (0, 1500), (1, 20)])
def test_near_duplicate_cluster_counts_once_and_does_not_mask_toxicity(
    spark, label, length
):
    docs, labels = make_labelled_examples(spark, insulting, 1, range(300))
    original = words(length, seed=5000) + ["gronk"] * label
    near_duplicates = {}
    for n in range(2000, 2150):
        pos = random.Random(n).randrange(length)
        near_duplicates[n] = " ".join([*original[:pos], f"n{n}", *original[pos + 1 :]])
    model = toxicity.fit_toxicity(
        docs.select("doc_id", "text").union(
            make_documents_df(spark, near_duplicates.items())
        ),
        labels.union(make_labels_df(spark, [(n, label) for n in near_duplicates])),
    )
    held_out_df, _ = make_labelled_examples(spark, insulting, 1, range(1000, 1100))
    retained_ids = collect_tuples(toxicity.drop_toxic(held_out_df, model), "doc_id")
    assert sorted(retained_ids) == [(n,) for n in range(1000, 1100) if n % 5]
    assert model.toxic_share == (60 + label) / 301


def test_near_duplicates_keep_one_example_per_label(spark):
    texts = [(n, f"{generate_text(80, 0)} n{n}" + " gronk" * (n > 1)) for n in range(5)]
    labels = make_labels_df(spark, [(n, int(n > 1)) for n in range(5)])
    model = toxicity.fit_toxicity(make_documents_df(spark, texts), labels)
    assert (model.toxic_ids, model.toxic_share) == ({2}, 0.5)


def test_model_averaged_across_shards_classifies_correctly(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 50_000)
    docs, labels = make_labelled_examples(spark, junk, 0, range(300))
    model = quality.fit_quality(docs, labels, quality.QualityConfig(buckets=4096))
    scores = model.scores(pa.array([junk(1000), junk(1001), generate_text(80, 1002)]))
    assert list(scores >= quality.THRESHOLD) == [False, False, True]


def test_ftrl_matches_published_per_coordinate_update():
    config = quality.QualityConfig(buckets=6)
    rng = np.random.default_rng(0)
    state = np.zeros(12)
    z = [0.0] * 6
    grad_sq_sums = [0.0] * 6

    def compute_weight(i):
        if abs(z[i]) <= config.l1:
            return 0
        denominator = (
            config.beta + math.sqrt(grad_sq_sums[i])
        ) / config.alpha + config.l2
        return -(z[i] - math.copysign(config.l1, z[i])) / denominator

    for label in rng.integers(0, 2, 40):
        buckets, values = rng.choice(5, 3, replace=False), rng.random(3)
        quality.ftrl_update(state, buckets, values, label, config)
        weights = [compute_weight(i) for i in buckets]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, value, weight in zip(buckets, values, weights, strict=True):
            new_sum = grad_sq_sums[i] + (error * value) ** 2
            z[i] += (
                error * value
                - (new_sum**0.5 - grad_sq_sums[i] ** 0.5) / config.alpha * weight
            )
            grad_sq_sums[i] = new_sum
    actual = quality.ftrl_weights(*np.split(state, 2), config)
    assert (
        actual == pytest.approx([compute_weight(i) for i in range(6)])
        and actual[5] == 0
    )


def test_ngrams_preserve_word_order_and_document_boundaries():
    def get_last_doc_buckets(*texts):
        doc_indices, buckets, _ = quality.extract_ngram_features(
            pa.array(texts), quality.QualityConfig()
        )
        return set(buckets[doc_indices == len(texts) - 1])

    assert len(get_last_doc_buckets("a b c")) == 1 + 3 + 2
    assert (
        get_last_doc_buckets("x a", "A b C")
        == get_last_doc_buckets("a b c")
        != get_last_doc_buckets("c b a")
    )


@pytest.mark.parametrize("count", [1, 15, 2000])
def test_index_matches_brute_force_dot_product_search(count):
    rng = np.random.default_rng(count)
    vectors = rng.integers(1, 4, (1500, 40)) * (rng.random((1500, 40)) < 0.05) / 7
    ids = rng.permutation(1500) * 3
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(ids[rows], terms, vectors[rows, terms], 40)
    for query in vectors[:60]:
        hit_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], count)
        ranked = sorted(zip(-(vectors @ query).round(10), ids, strict=True))
        assert [*zip(-scores, hit_ids, strict=True)] == [
            hit for hit in ranked[:count] if hit[0]
        ]


def test_index_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    index = BlockMaxIndex(
        np.arange(6400), np.zeros(6400, int), np.linspace(0.1, 1, 6400), 1
    )
    original_read, blocks_read = index._read, []
    monkeypatch.setattr(
        index,
        "_read",
        lambda blocks, *query: blocks_read.extend(blocks)
        or original_read(blocks, *query),
    )
    assert list(index.nearest(np.array([0]), np.array([1.0]), 2)[0]) == [6399, 6398]
    assert len(blocks_read) <= 4


def test_index_size_is_linear_in_posting_count():
    ids = np.arange(20_000)
    index = BlockMaxIndex(ids, ids, np.ones(len(ids)), len(ids))
    assert len(pickle.dumps(index)) < 100 * len(ids)
    assert list(index.nearest(ids[-1:], np.array([1.0]), 2)[0]) == [19_999]


def test_evidence_lists_top_examples_by_cosine_similarity(spark, toxicity_model):
    texts = [
        generate_text(80, n) if n % 5 else insulting(n) for n in [*range(300), 1000]
    ]
    doc_indices, terms, weights = toxicity_model.vectoriser.vectors(pa.array(texts))
    vectors = np.zeros((len(texts), terms.max() + 1))
    vectors[doc_indices, terms] = weights
    assert np.linalg.norm(vectors[-1]) == pytest.approx(1)
    neighbours = sorted(
        zip(-(vectors[:-1] @ vectors[-1]).round(10), range(300), strict=True)
    )[:3]
    (row,) = toxicity.score_toxicity(
        make_documents_df(spark, [(1, texts[-1])]), toxicity_model
    ).collect()
    assert row.evidence == [
        (example_id, 1, -neg_cosine) for neg_cosine, example_id in neighbours
    ]


def test_document_frequencies_include_unlabelled_documents(spark):
    docs, labels = make_labelled_examples(spark, insulting, 1, range(100))
    corpus = docs.select("doc_id", "text").union(
        make_documents_df(spark, [(None, "gronk")] * 99)
    )
    vectoriser = toxicity.fit_toxicity(corpus, labels).vectoriser
    idf = dict(zip(vectoriser.terms.to_pylist(), vectoriser.rarity, strict=True))
    doc_freq = 99 + sum("Gronk" in insulting(n) for n in range(0, 100, 5))
    assert idf["gronk"] == pytest.approx(1 + math.log(200 / (1 + doc_freq)))


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.random(20_000)
    labels = (rng.random(20_000) < sigmoid(6 * scores - 4)).astype(int)
    assert fit_calibration(scores, labels) == pytest.approx((6, -4), abs=0.2)
    slope, intercept = fit_calibration(
        np.repeat([0.0, 1.0], [98, 8]), np.repeat([0, 1], [98, 8])
    )
    assert sigmoid(np.array([intercept, slope + intercept])) == pytest.approx(
        [0.01, 0.9], abs=2e-3
    )


def test_edge_case_rows_get_valid_probabilities(spark, quality_model, toxicity_model):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "score", "evidence"
    )
    models = {
        quality.score_quality: quality_model,
        toxicity.score_toxicity: toxicity_model,
    }
    for score_fn, model in models.items():
        actual = collect_tuples(score_fn(docs, model), "doc_id", "text", "score")
        assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS)
        assert all(0 < score < 1 for *_, score in actual)
        assert len({score for _, text, score in actual if not text}) == 1
        assert score_fn(make_documents_df(spark, []), model).collect() == []


def test_empty_training_set_scores_one_half_and_keeps_all_docs(spark):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    unusable_labels = make_labels_df(spark, [(1, None), (None, 1), (3, 1)])
    quality_clf = quality.fit_quality(docs, unusable_labels)
    toxicity_clf = toxicity.fit_toxicity(docs, unusable_labels)
    for scored_df in (
        quality.score_quality(docs, quality_clf),
        toxicity.score_toxicity(docs, toxicity_clf),
    ):
        assert collect_by_key(scored_df, "doc_id", "score") == {1: 0.5, 2: 0.5}
    assert (
        toxicity.drop_toxic(
            quality.filter_by_quality(docs, quality_clf), toxicity_clf
        ).count()
        == 2
    )


def test_sample_is_bounded_and_deduplicated_by_id_and_text(spark):
    docs = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "a"), (3, None), (4, "c"), (4, "c")]
    )
    labels = make_labels_df(spark, [(1, 0), (2, 1), (3, 0), (4, 0), (4, 1), (5, 1)])
    sample = sample_labelled_examples(docs, labels, 10)
    assert collect_by_key(sample, "doc_id", "text", "label") == {
        1: ("a", 1),
        3: ("", 0),
        4: ("c", 1),
    }
    assert (
        sample_labelled_examples(
            *make_labelled_examples(spark, junk, 0, range(50)), max_examples=7
        ).count()
        == 7
    )
