"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from collections.abc import Collection
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Means of doubles rounded to 2 decimals. Ties can round either way depending on summation order.
ROUNDED_MEAN_COLUMNS = {
    "daily_summary": ["avg_distance"],
    "daily_summary_merge": ["avg_distance"],
    "stream_daily_summary": ["avg_distance"],
    "hourly_patterns": ["avg_distance", "avg_speed"],
    "zone_analysis": ["avg_distance"],
    "peak_hours": ["avg_speed"],
}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, in the order Spark returns the rows."""
    return [tuple(row) for row in df.select(*(columns or "*")).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map the unique ``key`` column to one column's value, or to a tuple for several columns."""
    rows = collect_tuples(df, key, *columns)
    result = {
        k: values[0] if len(values) == 1 else tuple(values) for k, *values in rows
    }
    assert len(result) == len(rows), f"{key} repeats"
    return result


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    rounded_columns: Collection[str] = (),
) -> None:
    """Assert equal schemas and rows. Doubles match to nine digits, ``rounded_columns`` to 0.01."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=0.0100001 if name in rounded_columns else 1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            raise AssertionError(
                f"{name} differs: {[p for p in pairs if p[0] != p[1]][:5]}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
