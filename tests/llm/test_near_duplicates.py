"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripmart.llm.components import connected_components
from tripmart.llm.minhash import SimilarityConfig, compute_signatures
from tripmart.llm.near_duplicates import (
    BLOCK_WORDS,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tripmart.operators.frames import create_small_dataframe


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows, similarity: SimilarityConfig) -> dict:
    shingle_size = similarity.shingle_words
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        n_common = len(left & right)
        return (
            100 * n_common
            >= similarity.percent * (len(left) + len(right) - n_common)
            > 0
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = compute_reference_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def make_near_duplicate_rows() -> list[tuple]:
    """Build edited copies around the threshold, sliding windows and texts sharing a passage."""
    rng, texts = random.Random(5), []
    for seed, n_copies in enumerate((120, 12, 3)):
        for _ in range(n_copies):
            tokens = words(100, seed)
            for pos in rng.sample(range(100), rng.randrange(1, 5)):
                tokens[pos] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(tokens))
    texts += [" ".join(words(300, 7)[pos : pos + 100]) for pos in range(0, 200, 5)]
    texts += [
        f"{generate_text(60, 8)} {generate_text(size, 100 + size)}"
        for size in range(40)
    ]
    texts += texts[:5]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("similarity", "block_words"),
    [
        (SimilarityConfig(3, 85), BLOCK_WORDS),
        (SimilarityConfig(3, 85), 3000),
        (SimilarityConfig(), 6000),
    ],
)
def test_groups_match_brute_force(spark, similarity, block_words):
    rows = make_near_duplicate_rows()
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), similarity, block_words
    )
    expected = brute_force_groups(rows, similarity)
    assert (
        collect_by_key(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < len(rows) - 50


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (100 * pair + size, " ".join(f"w{pair}_{i}" for i in range(size)))
        for pair in range(60)
        for size in (20, 17 if pair % 2 else 16)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(1, 85)
    )
    dropped = sorted(collect_tuples(groups_df.filter("NOT kept"), "doc_id"))
    assert dropped == [(100 * pair + 20,) for pair in range(1, 60, 2)]


def test_signature_match_counts_have_binomial_mean_and_variance():
    similarity = SimilarityConfig(1, 80)
    match_counts = []
    for pair in range(400):
        tokens = [f"w{pair}_{i}" for i in range(100)]
        *_, (first, second) = compute_signatures(
            pa.array([" ".join(tokens[:90]), " ".join(tokens[10:])]), similarity
        )
        match_counts.append(np.sum(first == second))
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=1)
    assert np.var(match_counts) == pytest.approx(128 * 0.8 * 0.2, rel=0.25)
    assert min(match_counts) >= similarity.min_matches


def test_edge_case_rows_are_grouped_only_with_their_duplicates(spark):
    duplicates = [(30, "two\twords"), (None, "X"), (31, f"{LONG_TEXT} more")]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicates),
        "signature",
        "component_id",
        "first",
    )
    groups = collect_tuples(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    assert sort_rows(groups) == sort_rows(
        [(doc_id, doc_id, True) for doc_id, _ in EDGE_CASE_ROWS]
        + [(30, 4, False), (None, 3, False), (31, 10, False)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(collect_tuples(deduplicated_df, "doc_id", "text")) == sort_rows(
        set(EDGE_CASE_ROWS)
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_minhash():
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=5)


def test_connected_components_handles_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 150)),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)] + [
        (7, 7)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    expected = compute_reference_components(range(400), edges)
    assert collect_by_key(components_df, "node", "root") == {
        n: root for n, root in expected.items() if root != n
    }
