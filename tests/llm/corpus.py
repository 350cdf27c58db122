"""Synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.operators.frames import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "tu", "ré", "sö", "pa", "di", "vu")


def words(count: int, seed: int, syllables: Iterable[str] = SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(word_count, seed))


LONG_TEXT = generate_text(60_000, seed=99)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 12,345.6",
    "no\u00a0break\u2003em\x1fspace\x85 nul\0byte e\u0301 \u0301e",
    "it's  they'll\n\n\n  <|endoftext|> 🚕🚕 漢字かな",
    "again " * 300,
    "z" * 3000,
    LONG_TEXT,
]

# The edge-case texts plus a duplicate row, an id with two texts, null ids and a negative id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "a row that comes twice"),
    (20, "a row that comes twice"),
    (21, "one id with two texts"),
    (21, "and the other of them"),
    (None, "a text without any id"),
    (None, None),
    (-5, "a negative id"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, label)`` tuples."""
    return create_small_dataframe(spark, rows, "doc_id long, label int").coalesce(1)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that collide with operator internals or need quoting."""
    default_names = ("key", "count", "label", "word", "node", "odd.name")
    return df.withColumns(dict.fromkeys((*default_names, *names), lit("extra")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows using a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as tuples."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def write_inputs(output_dir: Path, docs=(), marks=(), items=(), pages=()) -> str:
    """Write all input tables. ``marks`` holds ``(doc_id, quality, toxic)`` label rows."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (docs, {"doc_id": long_type, "text": string_type}),
        "labels": (
            marks,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
