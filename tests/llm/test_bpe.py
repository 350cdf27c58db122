"""Tests for byte-pair encoding: parity with tiktoken and round-trip decoding."""

import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
)
from tripmart.llm import bpe
from tripmart.llm.inputs import load_byte_vocabulary
from tripmart.operators.frames import create_small_dataframe

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    tokens = enumerate(vocabulary.tokens.to_pylist())
    ranks = {token: rank for rank, token in tokens if token is not None}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_whitespace_splitting_matches_tiktoken(vocabulary, expected_ids):
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    texts = [f"a{space}{space}b {space}! {space}" for space in spaces]
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        *map(expected_ids, texts)
    ]


@pytest.mark.parametrize("few_pieces", [0, 5, 1000])
@pytest.mark.parametrize("seed", range(5))
def test_merge_ties_and_unreachable_tokens_match_tiktoken(
    monkeypatch, seed, few_pieces
):
    monkeypatch.setattr(bpe, "_FEW_PIECES", few_pieces)
    rng = random.Random(seed)
    tokens = [
        bytes(chars) for size in range(2, 6) for chars in product(b"ab", repeat=size)
    ]
    ranks = {token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 25))}
    vocabulary = bpe.Vocabulary.from_ranks(SINGLE_BYTES | ranks)
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 70), 1500]]
    texts += ["a" * 129, *(token.decode() for token in tokens)]
    actual = bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()
    assert actual == [*map(make_tiktoken_encoder(vocabulary), texts)]


def test_long_texts_without_whitespace_match_tiktoken(vocabulary, expected_ids):
    texts = [
        "a" * 20_001,
        "=" * 20_000,
        "".join(random.Random(0).choices("etaoinß語", k=20_000)),
    ]
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert sort_rows(
        collect_tuples(decoded_df, "doc_id", "token_ids", "decoded", "key")
    ) == sort_rows(
        (doc_id, expected_ids(text or ""), (text or "").encode(), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [104, 256], [-1]]
    df = create_small_dataframe(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded_df = bpe.decode(df, bpe.Vocabulary.from_ranks(SINGLE_BYTES))
    assert collect_tuples(decoded_df, "decoded") == [(b"hi",), (b"",), *[(None,)] * 4]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="no rank"):
        bpe.Vocabulary.from_ranks({b"a": 0})
