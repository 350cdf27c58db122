"""Byte-level byte-pair encoding (BPE) and decoding using a merge ranks file.

A regex pre-tokenises each text into pieces. Within a piece, the adjacent token pair with the lowest
rank is merged, leftmost first, until no mergeable pair remains. A segment tree over the byte
positions keeps that pair at its root, so a piece of n bytes costs O(n log n). Merges are vectorised
across a batch's distinct pieces, one merge per step, with a scalar loop for the last few pieces.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.llm.rows import with_batch_columns
from tripmart.llm.words import concatenate_lists, lengths_to_offsets

# Standard byte-level pre-tokenisation pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger than any rank. Used as the id of an empty position and the rank of an unmergeable pair.
_SENTINEL = 2**31 - 1
_POSITIONS_PER_BATCH = 2**17
# One vectorised step costs about as much as this many scalar merges.
_FEW_PIECES = 16


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary that maps token ids to bytes and id pairs to their merged id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_file(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(text): int(rank) for text, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary that uses ranks as token ids. All 256 bytes must have a rank."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The bytes {missing} have no rank.")
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            tokens=pa.array(
                map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs=pd.Index(list(merges), dtype=np.int64),
            pair_ranks=np.array([*merges.values(), _SENTINEL]),
            pattern=pattern,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids."""
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]

    def rank_of_one(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair of token ids."""
        return self._ranks_by_pair.get(left << 32 | right, _SENTINEL)

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(
            zip(self.pairs.tolist(), self.pair_ranks[:-1].tolist(), strict=True)
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text into a ``token_ids`` column. Null or empty texts give an empty array.

    No special tokens are added and texts are not truncated. All rows are preserved regardless of
    id, including duplicates. Empty input gives empty output, and an existing column is overwritten.
    """
    return with_batch_columns(
        docs, lambda texts: [encode_texts(texts, vocabulary)], "token_ids array<int>"
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens_per_row = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=id_lists.is_null()
        )
        return [pc.binary_join(tokens_per_row, b"")]

    return with_batch_columns(rows, decode_batch, "decoded binary", col("token_ids"))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids for each text in a batch."""
    split = regex.compile(vocabulary.pattern).findall
    pieces_per_text = [pa.array(split(text), pa.binary()) for text in texts.to_pylist()]
    pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
    offsets = lengths_to_offsets([len(text_pieces) for text_pieces in pieces_per_text])
    return concatenate_lists(
        _encode_pieces(pieces.dictionary, vocabulary), pieces.indices, offsets
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids for each piece. Pieces already in the vocabulary skip merging."""
    piece_token_ids = (
        pc.index_in(pieces, vocabulary.tokens).fill_null(_SENTINEL).to_numpy()
    )
    is_token = piece_token_ids != _SENTINEL
    piece_indices = [np.flatnonzero(is_token)]
    ids = [piece_token_ids[is_token]]

    lengths = pc.binary_length(pieces).to_numpy()
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[~is_token]).tolist():
        bucket = np.flatnonzero((widths == width) & ~is_token)
        batch_size = max(1, _POSITIONS_PER_BATCH // width)
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            data = b"".join(pieces.take(batch).to_numpy(zero_copy_only=False))
            padded_ids = np.full((len(batch), width), _SENTINEL)
            byte_mask = np.arange(width) < lengths[batch, None]
            padded_ids[byte_mask] = vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
            merged = _merge_pieces(padded_ids.ravel(), width, vocabulary)
            token_positions = np.flatnonzero(merged != _SENTINEL)
            piece_indices.append(batch[token_positions // width])
            ids.append(merged[token_positions])

    piece_indices = np.concatenate(piece_indices)
    ids = np.concatenate(ids).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(piece_indices, minlength=len(pieces)))
    return pa.ListArray.from_arrays(offsets, ids[piece_indices.argsort(kind="stable")])


def _merge_pieces(ids: np.ndarray, width: int, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to pieces padded to ``width``, each with at least one trailing sentinel."""
    positions = np.arange(len(ids)).reshape(-1, width)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()
    tree = _RankTree(vocabulary.rank_of(ids, ids[next_pos]), width)

    pieces = np.arange(len(positions))
    while len(pieces) > _FEW_PIECES:
        rank, left = tree.leftmost_minimum(pieces)
        can_merge = rank != _SENTINEL
        pieces = pieces[can_merge]
        rank = rank[can_merge]
        left = left[can_merge]
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        ids[left], ids[right] = rank, _SENTINEL
        next_pos[left], prev_pos[after] = after, left
        changed = np.concatenate([before, left, right])
        tree.update(changed, vocabulary.rank_of(ids[changed], ids[next_pos[changed]]))
    for piece in pieces.tolist():
        _apply_remaining_merges(
            piece, ids.data, next_pos.data, prev_pos.data, tree, vocabulary
        )
    return ids


def _apply_remaining_merges(
    piece: int,
    ids: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
    tree: "_RankTree",
    vocabulary: Vocabulary,
) -> None:
    """Apply the remaining merges to a single piece in place."""
    rank, left = tree.leftmost_minimum_of_one(piece)
    while rank != _SENTINEL:
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        ids[left], ids[right] = rank, _SENTINEL
        next_pos[left], prev_pos[after] = after, left
        for changed in (before, right, left):
            tree.update_one(
                changed, vocabulary.rank_of_one(ids[changed], ids[next_pos[changed]])
            )
        rank, left = tree.leftmost_minimum_of_one(piece)


class _RankTree:
    """A segment tree in which each piece has a subtree with ``width`` leaves, a power of two.

    Each node packs a rank into its high 32 bits and a position into its low 32 bits, so taking
    the minimum selects the lowest rank and breaks ties by leftmost position.
    """

    def __init__(self, ranks: np.ndarray, width: int):
        self._leaves = len(ranks)
        self._height = width.bit_length() - 1
        levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(self._height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._first_root = len(levels[-1])
        self._nodes = np.concatenate([np.zeros_like(levels[-1]), *reversed(levels)])

    def leftmost_minimum(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each piece."""
        roots = self._nodes[self._first_root + pieces]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Update the given leaves and recompute their ancestors."""
        nodes = self._leaves + positions
        self._nodes[nodes] = ranks << 32 | positions
        for _ in range(self._height):
            minima = np.minimum(self._nodes[nodes], self._nodes[nodes ^ 1])
            nodes >>= 1
            self._nodes[nodes] = minima

    def leftmost_minimum_of_one(self, piece: int) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position for a single piece."""
        return divmod(self._nodes.item(self._first_root + piece), 2**32)

    def update_one(self, position: int, rank: int) -> None:
        """Update one leaf and recompute its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes.data
        node = self._leaves + position
        minimum = rank << 32 | position
        while node >= self._first_root and nodes[node] != minimum:
            nodes[node] = minimum
            if (sibling := nodes[node ^ 1]) < minimum:
                minimum = sibling
            node >>= 1
