"""Tests for built-in queries on realistic data against SQL, other libraries and held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_by_key, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_inputs
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_token_shards import make_encoder
from tripmart.llm import queries
from tripmart.llm.inputs import WORD_TOKENIZER_FILE, load_byte_vocabulary
from tripmart.llm.minhash import SimilarityConfig
from tripmart.queries.expected import expected_sql


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(read_rows(medium_dir, "documents", "doc_id", "text"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["language_model_scores", "license_notices", "warc_round_trip"]
)
def test_sql_expressible_columns_match_reference_sql(spark, medium_dir, tmp_path, name):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "CC BY, cc_by; ÉCC BY: All\nrights  reserved",
        "z" * 3000,
    ]
    pages = [(page_id, None, html) for page_id, html in enumerate(edge_cases)]
    edge_case_dir = write_inputs(tmp_path, enumerate(edge_cases), pages=pages)
    for data_dir in (medium_dir, edge_case_dir):
        expected = run_sql(data_dir, expected_sql(name, queries.SQL_FOLDER))
        assert_same_rows(
            getattr(queries, name)(spark, data_dir)[expected.column_names], expected
        )


def test_byte_level_token_ids_match_tiktoken(spark, medium_dir, texts):
    encode = make_tiktoken_encoder(load_byte_vocabulary())
    result_df = queries.bpe_round_trip(spark, medium_dir)
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: (
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    }


def test_shards_store_token_ids_in_document_order(spark, medium_dir, texts):
    encode = make_encoder(WORD_TOKENIZER_FILE)
    expected = {}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array([*encode(texts[doc_id]), 1], "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    result_df = queries.token_shards(spark, medium_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_near_duplicates_match_brute_force(spark, medium_dir, texts):
    result_df = queries.near_duplicates(spark, medium_dir)
    assert collect_by_key(result_df, *result_df.columns) == brute_force_groups(
        texts.items(), SimilarityConfig(3, 85)
    )


def test_flags_benchmark_contamination_with_few_false_positives(
    spark, medium_dir, texts
):
    benchmark_items = [text for (text,) in read_rows(medium_dir, "benchmark", "text")]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    flags = collect_by_key(
        queries.benchmark_overlaps(spark, medium_dir), "doc_id", "contaminated"
    )
    assert flags.keys() == texts.keys() and all(
        flags[doc_id] for doc_id in contaminated_ids
    )
    assert 0 < sum(flags.values()) <= 1.25 * len(contaminated_ids)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_predicts_held_out_labels(spark, medium_dir, texts, query, label):
    predictions = collect_by_key(
        query(spark, medium_dir), "doc_id", "held_out", "predicted"
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {doc_id for doc_id in texts if predictions[doc_id][0]} == held_out_ids
    label_rows = [
        row
        for row in read_rows(medium_dir, "labels", "doc_id", label)
        if row[0] in held_out_ids
    ]
    assert (
        np.mean([predictions[doc_id][1] == expected for doc_id, expected in label_rows])
        >= 0.95
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    label_rows = [
        (
            doc_id,
            *(
                1 - label if zlib.crc32(str(doc_id).encode()) % 5 == 0 else label
                for label in labels
            ),
        )
        for doc_id, *labels in read_rows(
            small_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    flipped_dir = write_inputs(
        tmp_path, read_rows(small_dir, "documents", "doc_id", "text"), label_rows
    )
    assert_same_rows(query(spark, flipped_dir), query(spark, small_dir))
