"""Tests for fingerprint digests and how their distance tracks edits between texts."""

from bisect import bisect_left
from itertools import combinations

from pyspark.sql.functions import col

from tests.comparing import collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmart.llm import fingerprints
from tripmart.llm.fingerprints import MAX_DIFFERENCE, compute_digest
from tripmart.operators.frames import create_small_dataframe


def quartile_codes(fingerprint):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(fingerprint)[3:]
        for shift in (6, 4, 2, 0)
    ]


def compare_pairs(spark, metric, pairs):
    df = create_small_dataframe(spark, pairs, "a string, b string")
    return [value for (value,) in df.select(metric(col("a"), col("b"))).collect()]


def test_digest_encodes_trigram_count_quartile_per_bucket():
    data = generate_text(300, 1).encode()
    counts = [0] * 256
    for end in range(len(data)):
        *previous_bytes, current_byte = (bytes(4) + data)[end : end + 5]
        for salt, pair in enumerate(combinations(previous_bytes, 2)):
            hashed = int.from_bytes([salt, *pair, current_byte]) * 0x9E3779B1 % 2**32
            counts[(hashed ^ hashed >> 15) * 0x9E3779B1 % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    assert quartile_codes(compute_digest(data)) == [
        bisect_left(quartiles, count) for count in counts
    ]


def test_difference_sums_bucket_distances_and_capped_header_distances(spark):
    digests = [
        compute_digest(generate_text(size, size).encode())
        for size in (0, 1, 50, 51, 5000)
    ]
    pairs = list(combinations(digests, 2))

    def reference_difference(first, second):
        header = zip(
            bytes.fromhex(first), bytes.fromhex(second), (24, 8, 8), strict=False
        )
        body = zip(quartile_codes(first), quartile_codes(second), strict=True)
        header_distance = sum(min(abs(a - b), cap) for a, b, cap in header)
        return header_distance + sum(abs(a - b) for a, b in body)

    assert compare_pairs(spark, fingerprints.difference, pairs) == [
        reference_difference(*pair) for pair in pairs
    ]
    edge_cases = [("00" * 67, "ff" * 67), (digests[2], digests[2]), (digests[2], None)]
    assert compare_pairs(spark, fingerprints.difference, edge_cases) == [
        MAX_DIFFERENCE,
        0,
        None,
    ]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1000, 1).encode()
    other = generate_text(1000, 2).encode()
    edited = [
        other[:offset] + text[offset:] for offset in (0, 60, 600, 3000, len(text))
    ]
    scores = compare_pairs(
        spark,
        fingerprints.likeness,
        [(compute_digest(text), compute_digest(e)) for e in edited],
    )
    assert scores[0] == 1 and scores == sorted(set(scores), reverse=True)


def test_digest_covers_end_of_long_text():
    assert compute_digest(LONG_TEXT.encode()) != compute_digest(
        LONG_TEXT[:-5000].encode() + b"x" * 5000
    )


def test_with_fingerprints_handles_edge_cases_and_preserves_columns(spark):
    result_df = fingerprints.with_fingerprints(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_ROWS), "fingerprint"
        )
    )
    assert sort_rows(
        collect_tuples(result_df, "doc_id", "fingerprint", "count")
    ) == sort_rows(
        (doc_id, compute_digest((text or "").encode()), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert compute_digest(b"") == "0" * 134
    assert fingerprints.with_fingerprints(make_documents_df(spark, [])).collect() == []
