"""MinHash signatures of shingle sets, and a similarity join over a bounded batch of documents."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.words import (
    TokenizedTexts,
    count_per_text,
    extend_ngram_hashes,
    hash_words,
    tokenize_texts,
)

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and ASCII-lowercased.
    A shorter text forms a single shingle. Signatures have ``coordinates`` values, and their false
    negative rate for a pair exactly at the threshold is below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_probability: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(f"Signatures cannot find the links of {self}.")

    @property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates required for an exact comparison."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))


def compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> list:
    """Return each text's distinct shingle count, 128-bit set digest and MinHash signature."""
    words = tokenize_texts(pc.ascii_lower(texts))
    text_indices, columns = _build_shingles(words, similarity.shingle_words)
    word_hashes = np.append(hash_words(words.vocabulary), np.uint64(0))
    hashes = np.zeros(len(text_indices), np.uint64)
    for codes in columns:
        hashes = extend_ngram_hashes(hashes, word_hashes[codes])

    bounds = pairwise(text_indices.searchsorted(np.arange(len(texts) + 1)))
    shingle_sets = [_sorted_unique(hashes[start:end]) for start, end in bounds]
    seeds = [
        xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(similarity.coordinates)
    ]
    multipliers = np.array(seeds, np.uint32)
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        [_compute_minhash(shingles, multipliers) for shingles in shingle_sets],
    ]


def merge_cell_components(
    cell: pa.Table, similarity: SimilarityConfig, min_matches: int
) -> pa.Table:
    """Merge linked components in a cell, mapping each merged ``node`` to its smallest ``root``.

    Rows flagged ``posts`` are added to an inverted index under their ``prefix`` keys, and rows
    flagged ``probes`` look up their own prefix keys to find candidates. Posting lists of the other,
    more frequent keys are skipped: those collisions are counted directly on the signatures.
    Candidates already in the same ``component`` are also skipped. Pairs with enough collisions are
    verified against the full shingle sets.
    """
    cell = cell.sort_by([("probes", "ascending"), ("node", "ascending")])
    signatures = pc.list_flatten(cell["signature"]).to_numpy().reshape(len(cell), -1)
    initial_components = cell["component"].to_numpy()
    components = initial_components.copy()
    shingle_sets = _ShingleSets(cell["text"].combine_chunks(), similarity)

    inverted_index = defaultdict(lambda: np.zeros(len(cell), bool))
    columns = (cell[name].to_pylist() for name in ("prefix", "probes", "posts"))
    for row, (prefix, should_probe, should_index) in enumerate(
        zip(*columns, strict=True)
    ):
        if should_probe:
            shares_key = np.logical_or.reduce([inverted_index[key] for key in prefix])
            candidates = np.flatnonzero(shares_key & (components != components[row]))
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            matches = shingle_sets.similar_to(
                row, candidates[collisions >= min_matches]
            )
            if len(matches):
                merged_ids = components[np.append(matches, row)]
                components[np.isin(components, merged_ids)] = merged_ids.min()
        if should_index:
            for key in prefix:
                inverted_index[key][row] = True

    is_changed = components != initial_components
    return pa.table(
        {"node": initial_components[is_changed], "root": components[is_changed]}
    )


class _ShingleSets:
    """Exact shingle sets, stored as bitsets over the shingles that occur in multiple texts."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words = tokenize_texts(pc.ascii_lower(texts))
        text_indices, columns = _build_shingles(words, similarity.shingle_words)
        codes = np.stack(columns, axis=1, dtype=np.int32)
        encoded = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(codes.itemsize * len(columns)),
            len(codes),
            [None, pa.py_buffer(codes)],
        ).dictionary_encode()
        text_indices, shingles, _ = count_per_text(
            text_indices, encoded.indices.to_numpy(), len(codes)
        )

        is_shared = np.bincount(shingles) > 1
        is_shared_entry = is_shared[shingles]
        word_index, bit_index = np.divmod(
            (is_shared.cumsum() - 1)[shingles[is_shared_entry]], 64
        )
        self._bits = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = text_indices[is_shared_entry] * self._bits.shape[1] + word_index
        np.add.at(
            self._bits.reshape(-1),
            flat_indices,
            np.uint64(1) << bit_index.astype(np.uint64),
        )
        self._sizes = np.bincount(text_indices, minlength=len(texts))
        self._percent = similarity.percent

    def similar_to(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` meets the threshold."""
        intersection = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        union = self._sizes[candidates] + self._sizes[row] - intersection
        return candidates[100 * intersection >= self._percent * union]


def _build_shingles(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's text index and word codes, padding short texts with -1."""
    positions = words.positions
    remaining = np.repeat(words.lengths, words.lengths) - positions
    starts = np.flatnonzero((remaining >= size) | (positions == 0))
    remaining = remaining[starts]
    columns = [
        np.where(offset < remaining, words.codes.take(starts + offset, mode="clip"), -1)
        for offset in range(size)
    ]
    return words.owners[starts], columns


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation (multiplication by an odd number)."""
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
        permuted = (
            multipliers[:, None] * odd_hashes[start : start + _SHINGLES_PER_BATCH]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature.view(np.int32)
