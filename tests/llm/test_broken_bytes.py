"""Tests for text containing invalid UTF-8, as produced by casting a crawled payload to string."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sort_rows, generate_text, write_inputs
from tripmart.llm import queries
from tripmart.llm.fingerprints import with_fingerprints
from tripmart.llm.inputs import read_input

PASSAGE = generate_text(20, 1)

# Deliberately malformed input: Latin-1, invalid start bytes and a truncated multibyte character.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 all rights reserved",
    b"caf\xff all rights reserved",
    b"\x80 " + PASSAGE.encode() + b" \xe6\xbc",
    b"nothing is wrong here",
]


def fingerprints(spark, data_dir):
    return with_fingerprints(read_input(spark, data_dir, "documents")).drop("text")


def write_corpus(output_dir, texts: list[bytes]) -> str:
    ids = range(len(texts))
    write_inputs(
        output_dir, marks=[(n, n % 2, n % 2) for n in ids], items=[(0, PASSAGE)]
    )
    table = pa.table({"doc_id": ids, "text": pa.array(texts).view(pa.string())})
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        fingerprints,
        queries.language_model_scores,
        queries.bpe_round_trip,
        queries.benchmark_overlaps,
        queries.toxicity_scores,
        queries.license_notices,
        queries.near_duplicates,
        queries.token_shards,
        queries.quality_scores,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(
    spark, tmp_path_factory, query
):
    sanitized_texts = [
        text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS
    ]
    actual, expected = (
        sort_rows(
            query(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), texts)
            ).collect()
        )
        for texts in (INVALID_UTF8_TEXTS, sanitized_texts)
    )
    assert actual == expected and len(actual) == len(INVALID_UTF8_TEXTS)
