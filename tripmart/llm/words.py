"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a byte-to-class lookup table. Non-ASCII bytes map to class 1."""
    return bytes(classify(bytes([byte])) if byte < 128 else 1 for byte in range(256))


# Tokenization modes: a word is a run of bytes of the same class, and class 0 marks delimiters.
AT_SPACES = _build_byte_class_table(lambda byte: int(not byte.isspace()))
WITHOUT_PUNCTUATION = _build_byte_class_table(lambda byte: int(byte.isalnum()))
PUNCTUATION_APART = _build_byte_class_table(
    lambda byte: 0 if byte.isspace() else 1 if byte.isalnum() else 2
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.offsets[:-1], self.lengths)


def tokenize_texts(
    texts: pa.Array, byte_class_table: bytes = AT_SPACES
) -> TokenizedTexts:
    """Split texts into dictionary-encoded words. The input must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    byte_classes = np.frombuffer(
        data.to_pybytes().translate(byte_class_table), np.uint8
    )
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)

    runs = pa.LargeStringArray.from_buffers(
        len(run_offsets) - 1, pa.py_buffer(run_offsets), data
    )
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] > 0)
    words = runs.take(word_runs).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        run_offsets[word_runs].searchsorted(text_offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def extend_ngram_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed + next_word_hashes


def count_per_text(
    text_indices: np.ndarray, values: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (text, value) pairs with counts. Values must be below ``n_values``."""
    pairs, counts = np.unique(text_indices * n_values + values, return_counts=True)
    return *np.divmod(pairs, max(n_values, 1)), counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_lists(
    lists: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """For each text, concatenate the entries of ``lists`` indexed by its ``codes``."""
    list_offsets = lists.offsets.to_numpy()
    sizes = np.diff(list_offsets).take(codes)
    starts = lengths_to_offsets(sizes)
    value_indices = np.repeat(list_offsets.take(codes) - starts[:-1], sizes)
    value_indices += np.arange(len(value_indices), dtype=np.int32)
    return pa.ListArray.from_arrays(starts[offsets], lists.values.take(value_indices))
