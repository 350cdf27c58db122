"""Locality-sensitive fingerprints: similar texts produce similar digests.

A five-byte window slides over the text. Six triplets from each window are hashed into 256 buckets,
and the digest encodes the quartile of each bucket's count in two bits. A three-byte header stores
the log of the text length and two quartile ratios. The scheme is based on Oliver, Cheng and Chen,
"TLSH: a locality sensitive hash" (2013), but the digests are not TLSH-compatible.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, conv, least, lit, shiftright, substring

from tripmart.llm.rows import sanitised_text, with_batch_columns

WINDOW_SIZE = 5
NUM_BUCKETS = 256

_HEADER_DIGITS = 6
_DIGITS_PER_WORD = 8
_LOW_BITS_MASK = 0x55555555
_LENGTH_STEPS_PER_DOUBLING = 4
_RATIO_STEPS = 16
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum distance contributed by each header byte: the length and the two quartile ratios.
_HEADER_LIMITS = (24, 8, 8)
MAX_DIFFERENCE = 3 * NUM_BUCKETS + sum(_HEADER_LIMITS)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the 134-character hex digest of ``text_col`` as ``output_col``.

    Identical texts have identical digests, and null or empty texts hash to all zeros. Texts are
    not truncated. All rows are preserved regardless of id, including duplicates. Empty input gives
    empty output, and an existing ``output_col`` is overwritten.
    """

    def hash_batch(texts: pa.Array) -> list[list[str]]:
        return [
            [compute_digest(data) for data in texts.cast(pa.large_binary()).to_pylist()]
        ]

    return with_batch_columns(
        docs, hash_batch, f"`{output_col}` string", sanitised_text(text_col)
    )


def difference(first: Column, second: Column) -> Column:
    """Return the distance between two digests (0 to ``MAX_DIFFERENCE``), or null if either is null.

    The distance is the sum of the absolute differences between each bucket's quartile codes, plus
    a capped absolute difference for each header byte.
    """
    distances = [
        least(
            F.abs(_parse_hex(first, 2 * i, 2) - _parse_hex(second, 2 * i, 2)),
            lit(limit),
        )
        for i, limit in enumerate(_HEADER_LIMITS)
    ]
    for start in range(
        _HEADER_DIGITS, _HEADER_DIGITS + NUM_BUCKETS // 2, _DIGITS_PER_WORD
    ):
        left, right = (
            _parse_hex(digest, start, _DIGITS_PER_WORD) for digest in (first, second)
        )
        mask_pairs = zip(
            _get_quartile_bitmasks(left), _get_quartile_bitmasks(right), strict=True
        )
        distances += [bit_count(a.bitwiseXOR(b)) for a, b in mask_pairs]
    return sum(distances).cast("int")


def likeness(first: Column, second: Column) -> Column:
    """Convert ``difference`` to a similarity from 0 to 1, where 1 means identical digests."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def compute_digest(data: bytes) -> str:
    """Compute the hex digest of a single text."""
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = quartiles.searchsorted(counts)
    body = (codes.reshape(-1, 4) @ [64, 16, 4, 1]).astype(np.uint8)
    log_length = int(_LENGTH_STEPS_PER_DOUBLING * math.log2(len(data) + 1))
    ratios = _RATIO_STEPS * quartiles[:2] // max(quartiles[2], 1)
    return (bytes([log_length, *ratios]) + body.tobytes()).hex()


def bucket_counts(data: bytes) -> np.ndarray:
    """Count triplets per hash bucket. A triplet is a byte plus two of the four preceding bytes.

    The input is left-padded with zeros, so even a single byte has a full window.
    """
    padded = np.frombuffer(bytes(WINDOW_SIZE - 1) + data, np.uint8).astype(np.uint32)
    *preceding, current = (
        padded[shift : shift + len(data)] for shift in range(WINDOW_SIZE)
    )
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for salt, (first, second) in enumerate(combinations(preceding, 2)):
        hashes = (
            first << 16 | second << 8 | current | np.uint32(salt << 24)
        ) * _ODD_MULTIPLIER
        hashes ^= hashes >> 15
        counts += np.bincount(hashes * _ODD_MULTIPLIER >> 24, minlength=NUM_BUCKETS)
    return counts


def _parse_hex(hex_col: Column, start: int, n_digits: int) -> Column:
    return conv(substring(hex_col, start + 1, n_digits), 16, 10).cast("long")


def _get_quartile_bitmasks(codes: Column) -> list[Column]:
    """Return three bitmasks, one per quartile, marking the buckets whose counts exceed it."""
    high = shiftright(codes, 1).bitwiseAND(_LOW_BITS_MASK)
    low = codes.bitwiseAND(_LOW_BITS_MASK)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]
