"""Tests for Re-Pair grammar compression, word-level encoding and token shard round trips."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.building import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmart.llm.inputs import WORD_TOKENIZER_FILE, get_tokenizer_path
from tripmart.llm.repair import PAIRS_PER_PASS, compress
from tripmart.llm.token_shards import read_token_shards, write_token_shards
from tripmart.llm.tokenising import WordEncoder


def make_encoder(name: str):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 7, 70_000]), max_size=40), st.integers(1, 9), st.data()
)
def test_any_range_decodes_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_prefers_more_frequent_overlapping_pair():
    grammar = compress(
        np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 1, 2, 5, 0, 1, 2, 6, 1, 2]), passes=1
    )
    assert grammar.rules.tolist() == [[1, 2]]
    assert grammar.sequence.tolist() == [0, 7, 3, 0, 7, 4, 0, 7, 5, 0, 7, 6, 7]


@pytest.mark.parametrize(
    "n_pairs", [5_000, 9_000], ids=["narrow_symbols", "wide_symbols"]
)
def test_single_pass_replaces_all_occurrences_of_most_frequent_pairs(n_pairs):
    pairs = [(2 * n, 2 * n + 1) for n in range(n_pairs)]
    frequent_pairs = random.Random(3).sample(pairs, PAIRS_PER_PASS)
    # Follow each pair with a unique separator ID so that pairs never overlap.
    pairs_with_separators = enumerate(pairs * 6 + frequent_pairs, start=2 * n_pairs)
    ids = [
        symbol
        for separator, pair in pairs_with_separators
        for symbol in (*pair, separator)
    ]
    expected = dict(Counter(pairwise(ids)).most_common(PAIRS_PER_PASS))
    grammar = compress(np.array(ids), passes=1)
    assert (
        set(map(tuple, grammar.rules.tolist())) == set(expected) == set(frequent_pairs)
    )
    assert len(grammar.sequence) == len(ids) - sum(expected.values())
    assert grammar.decode(0, len(ids)).tolist() == ids


def test_compress_builds_nested_rules():
    grammar = compress(np.full(1024, 5))
    assert (grammar.lengths.tolist(), len(grammar.sequence)) == (
        [2**n for n in range(9)],
        4,
    )


@pytest.mark.parametrize("distinct", [61_000, 70_000])
def test_alphabet_near_or_above_16_bit_limit_round_trips(distinct):
    ids = np.tile(np.random.default_rng(0).permutation(distinct), 4)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids)
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


@pytest.mark.parametrize("memory_bytes", [0, 1000, 2**26])
def test_word_encoder_matches_full_text_encoding(memory_bytes):
    word_encoder = WordEncoder(
        get_tokenizer_path(WORD_TOKENIZER_FILE).read_text("utf-8"), memory_bytes
    )
    encode = make_encoder(WORD_TOKENIZER_FILE)
    for batch in (
        [""],
        EDGE_CASE_TEXTS[1:-1],
        [generate_text(500, 1), generate_text(500, 2)],
        EDGE_CASE_TEXTS[1:-1],
    ):
        assert word_encoder.encode(pa.array(batch)).to_pylist() == [*map(encode, batch)]


def test_word_encoder_handles_length_changing_unicode_normalisation():
    unicode_chars = "\u0301\u0323\u0344\u1100\u1161\u11a8\u0958\u2000\ufb2c\U0001d160"
    rng = random.Random(1)
    characters = [*"ae'sİΣ.1  \n", *unicode_chars, "<|endoftext|>"]
    texts = ["".join(rng.choices(characters, k=rng.randrange(25))) for _ in range(3000)]
    word_encoder = WordEncoder(
        get_tokenizer_path(WORD_TOKENIZER_FILE).read_text("utf-8")
    )
    assert word_encoder.encode(pa.array(texts)).to_pylist() == [
        *map(make_encoder(WORD_TOKENIZER_FILE), texts)
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["Th"]),
    ],
    ids=["unchanged", "keeps_case", "keeps_marks", "special_letters"],
)
def test_word_encoder_matches_tokenizer_case_and_punctuation_handling(change):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER_FILE)))
    change(tokenizer)
    rng = random.Random(2)
    characters = [*"TtheSs'éÉ1.,;:!?   ", "<|ENDOFTEXT|>", "<|endoftext|>"]
    texts = ["".join(rng.choices(characters, k=rng.randrange(25))) for _ in range(3000)]
    word_encoder = WordEncoder(tokenizer.to_str())
    for batch in (texts[:1000], texts[1000:]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert word_encoder.encode(pa.array(batch)).to_pylist() == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_are_stored_in_doc_id_order(spark, tmp_path, name):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "start", "ids"
    )
    encode = make_encoder(name)
    write_token_shards(
        docs,
        str(tmp_path),
        get_tokenizer_path(name),
        1,
        by_word=name == WORD_TOKENIZER_FILE,
    )
    stored = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row)) for row in stored
    ) == sort_rows((doc_id, [*encode(text), 1]) for doc_id, text in EDGE_CASE_ROWS)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -5,
        *range(11),
        20,
        20,
        21,
        21,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored]),
    ][:-1]


def test_reads_doc_id_range_across_many_small_shards(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(30, n)) for n in range(0, 400, 2)]
    )
    write_args = (docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER_FILE), 1, True)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        write_token_shards(*write_args)
    all_rows = sorted(read_token_shards(spark, str(tmp_path)).collect())
    assert all_rows[-1].start == sum(row.n_tokens for row in all_rows[:-1])
    assert (
        sorted(read_token_shards(spark, str(tmp_path), (95, 160)).collect())
        == all_rows[48:81]
    )
    assert read_token_shards(spark, str(tmp_path), (3, 3)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*write_args)


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_token_shards(
        make_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
