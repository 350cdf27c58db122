"""Tests for batch tokenization and adding batch-computed columns to DataFrames."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_tuples
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.test_query_plans import get_query_plan
from tripmart.llm import words
from tripmart.llm.rows import BATCH_BYTES, with_batch_columns

SPLIT_PATTERNS = {
    "AT_SPACES": r"[^ \t-\r]+",
    "WITHOUT_PUNCTUATION": r"[0-9A-Za-z\x80-\U0010ffff]+",
    "PUNCTUATION_APART": r"[0-9A-Za-z\x80-\U0010ffff]+|[^ \t-\r0-9A-Za-z\x80-\U0010ffff]+",
}


@pytest.mark.parametrize("way", SPLIT_PATTERNS)
@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("aZ9 \t\n\x1f\0.!é\u00a0🚕"), min_size=2))
def test_tokenize_texts_matches_reference_regex(way, texts):
    tokenized = words.tokenize_texts(pa.array(texts)[1:], getattr(words, way))
    actual = pa.LargeListArray.from_arrays(
        tokenized.offsets, tokenized.vocabulary.take(tokenized.codes)
    )
    assert actual.to_pylist() == [
        re.findall(SPLIT_PATTERNS[way], text) for text in texts[1:]
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=4), min_size=2), st.data())
def test_concatenate_lists_preserves_code_order_per_text(lists, data):
    sliced = pa.array(lists, pa.list_(pa.uint32()))[1:]
    texts = data.draw(st.lists(st.lists(st.integers(0, len(sliced) - 1))))
    codes = np.array([code for text in texts for code in text], np.int32)
    concatenated = words.concatenate_lists(
        sliced, codes, words.lengths_to_offsets([*map(len, texts)])
    )
    assert concatenated.to_pylist() == [
        [n for code in text for n in lists[code + 1]] for text in texts
    ]


def test_batch_columns_overwrite_existing_columns_and_are_computed_once(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "abc"), (2, None)]), "SIZE"
    )
    result_df = with_batch_columns(
        docs, lambda texts: [pc.utf8_length(texts)], "size int"
    )
    assert result_df.columns == [*docs.columns[:-1], "size"]
    assert collect_tuples(result_df, "doc_id", "size", "`odd.name`") == [
        (1, 3, "extra"),
        (2, 0, "extra"),
    ]
    assert get_query_plan(result_df.filter("size > 1")).count("ArrowEvalPython") == 1


def test_batch_size_respects_byte_limit(spark):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    result_df = with_batch_columns(
        docs, lambda texts: [[texts.nbytes] * len(texts)], "batch long"
    )
    assert result_df.agg({"batch": "max"}).first()[0] < 1.1 * BATCH_BYTES
