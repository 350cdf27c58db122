"""Batch text encoding with the ``tokenizers`` library."""

from itertools import product
from operator import attrgetter, itemgetter
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmart.llm.words import concatenate_lists, lengths_to_offsets, tokenize_texts

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
MAX_CACHE_BYTES = 64 * 1024 * 1024

_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encodes full texts with a tokenizer loaded from JSON, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        encode = self._tokenizer.encode
        return pa.array(
            (encode(t, add_special_tokens=False).ids for t in texts.to_pylist()),
            TOKEN_IDS_TYPE,
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches the result, which is several times faster.

    The output matches ``TextEncoder`` only if the tokenizer splits on whitespace and drops it. If
    it also lowercases and splits off punctuation, "Word," and "word" share a cache entry, and words
    containing only a-z skip normalisation and pre-tokenization, which would leave them unchanged.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        super().__init__(tokenizer_json)
        self._memory_bytes = max_cache_bytes
        self._folds = _lowercases_and_splits_punctuation(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = tokenize_texts(texts)
        if self._folds and len(words.vocabulary):
            pieces = tokenize_texts(_normalise_words(words.vocabulary))
            ids = concatenate_lists(
                self._look_up(pieces.vocabulary), pieces.codes, pieces.offsets
            )
        else:
            ids = self._look_up(words.vocabulary)
        return concatenate_lists(ids, words.codes, words.offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct words, encoding only the cache misses."""
        hit_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hit_indices.drop_null().to_numpy()] = np.flatnonzero(
            hit_indices.is_valid()
        )
        is_miss = cache_indices < 0
        is_fast_path = (
            is_miss & self._folds & np.asarray(pc.ascii_is_alpha(words), bool)
        )
        fast_path = np.flatnonzero(is_fast_path)
        slow_path = np.flatnonzero(is_miss & ~is_fast_path)
        miss_indices = np.concatenate([fast_path, slow_path])
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        encoded = [self._encode_pieces(words.take(fast_path))]
        for i in range(0, len(slow_path), _WORDS_PER_CALL):
            encoded.append(
                self._encode_words(words.take(slow_path[i : i + _WORDS_PER_CALL]))
            )
        all_words = pa.concat_arrays([self._words, words.take(miss_indices)])
        all_ids = pa.concat_arrays([self._ids, *encoded])
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if all_words.nbytes + all_ids.nbytes <= self._memory_bytes:
            self._words, self._ids = all_words, all_ids
        return all_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces that need no normalisation or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            ids += map(get_id, tokenize(piece))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, "u4"))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one text, then assign tokens to words by their start offsets."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        bounds = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1) - 1
        return pa.ListArray.from_arrays(
            starts.searchsorted(bounds), np.array(encoded.ids, "u4")
        )


def _lowercases_and_splits_punctuation(tokenizer: Tokenizer) -> bool:
    """Check that preprocessing lowercases words, keeps them whole and splits ``_PUNCTUATION``."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    may_match_in_word = any(
        all(c.isalpha() or c in _PUNCTUATION for c in t) for t in added_tokens
    )
    if (
        may_match_in_word
        or tokenizer.normalizer is None
        or tokenizer.pre_tokenizer is None
    ):
        return False
    probe = tokenizer.normalizer.normalize_str(
        " ".join(ascii_letters + punct for punct in _PUNCTUATION)
    )
    pieces = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
    return pieces == [
        piece for punct in _PUNCTUATION for piece in (ascii_letters.lower(), punct)
    ]


def _normalise_words(words: pa.Array) -> pa.Array:
    """In alphabetic words, lowercase A-Z and split off a final punctuation mark following a-z."""
    suffixes = pa.array(
        map("".join, product(ascii_lowercase, _PUNCTUATION)), words.type
    )
    lowercased = pc.ascii_lower(words)
    has_punct = pc.is_in(pc.utf8_slice_codeunits(lowercased, -2), suffixes)
    normalised = pc.if_else(
        has_punct, pc.utf8_replace_slice(lowercased, -1, -1, " "), lowercased
    )
    return pc.if_else(
        pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION)), normalised, words
    )
