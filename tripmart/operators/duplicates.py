"""Exact duplicate counts. Null equals null, NaN equals NaN, and strings must match exactly.

The same plan is used for any input size: a single scan with partial aggregation before the shuffle,
so that a heavily duplicated row does not become a hot key.

When most rows are distinct, tasks on both sides of the shuffle hold nearly all of their input rows.
Read large tables with ``session.read_with_small_partitions`` to keep the rows per task bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.numbers import percent
from tripmart.functions.sql import identifier


def distinct_with_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``columns`` and compute the row count as ``copies``, plus any ``extra_aggs``."""
    return df.groupBy(*map(identifier, columns)).agg(
        count("*").alias("copies"), *extra_aggs
    )


def count_original_rows(
    condition: Column | None = None, copies: ColumnOrName = "copies"
) -> Column:
    """Sum the row counts from ``distinct_with_counts``, optionally filtered by ``condition``."""
    return zeroifnull(
        F.sum(copies if condition is None else when(condition, as_column(copies)))
    )


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return total, distinct and duplicate counts on ``columns``, and the duplicate percentage."""
    dup_count = col("total_rows") - col("distinct_rows")
    return (
        distinct_with_counts(df, columns)
        .agg(
            count_original_rows().alias("total_rows"), count("*").alias("distinct_rows")
        )
        .withColumns(
            {
                "duplicate_rows": dup_count,
                "duplicate_pct": percent(dup_count, "total_rows"),
            }
        )
    )
