"""Exact distributions of numeric columns, for any table. NaN and infinities count as missing.

The table is scanned once to build value counts. All statistics are derived from those counts, and
the tables broadcast to them have only one row per column.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    isnotnull,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions.numbers import as_double, finite
from tripmart.operators.frames import create_small_dataframe, stack_columns
from tripmart.operators.quantiles import QUARTILES, quantiles_per_measure, value_counts
from tripmart.session import scratch_table


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts, mean, sample standard deviation, extremes and exact quartiles, one row per column."""
    stacked = stack_columns(df, map(finite, columns))
    counts = scratch_table(value_counts(stacked, "measure_no"), "value_counts")
    value = col("value")
    frequency = col("frequency")
    non_null_counts = counts.filter(value.isNotNull())

    value_count = F.sum(when(value.isNotNull(), frequency))
    summary_stats = counts.groupBy("measure_no").agg(
        value_count.alias("value_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        (F.sum(value * frequency) / value_count).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    variance = try_divide(
        F.sum((value - col("mean")) ** 2 * frequency), F.sum(frequency) - 1
    )
    stddevs = (
        non_null_counts.join(broadcast(summary_stats), "measure_no")
        .groupBy("measure_no")
        .agg(sqrt(variance).alias("std"))
    )
    return (
        create_small_dataframe(
            df.sparkSession, enumerate(columns), "measure_no INT, measure STRING"
        )
        .join(summary_stats, "measure_no", "left")
        .join(stddevs, "measure_no", "left")
        .join(quantiles_per_measure(non_null_counts, QUARTILES), "measure_no", "left")
        .select(
            "measure",
            zeroifnull("value_count").alias("value_count"),
            zeroifnull("null_count").alias("null_count"),
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def histograms(
    df: DataFrame, limits: Mapping[str, tuple[float, float]], bins: int = 60
) -> DataFrame:
    """Compute an equal-width histogram of each column's values within its inclusive limits.

    The bins span the minimum to the maximum of those values. Each bin includes its lower edge, and
    the last also includes its upper edge. Values are binned by their decimal representation: 0.3
    falls on an edge at 0.3, although the nearest double is slightly smaller. Empty bins are
    omitted.
    """
    columns = list(limits)
    in_range_values = (
        when(col(name).between(*limits[name]), as_double(name)) for name in columns
    )
    stacked = stack_columns(df, in_range_values).filter(isnotnull("value"))
    counts = scratch_table(value_counts(stacked, "measure_no"), "value_counts")

    value_ranges = (
        counts.groupBy("measure_no").agg(F.min("value"), F.max("value")).collect()
    )
    bin_edges = create_small_dataframe(
        df.sparkSession,
        [
            (index, columns[index], *_compute_bin_edges(low, high, bins))
            for index, low, high in value_ranges
        ],
        "measure_no INT, measure STRING, edges ARRAY<DOUBLE>, first_values ARRAY<DOUBLE>",
    )
    bin_no = size(
        F.filter("first_values", lambda lower_bound: lower_bound <= col("value"))
    )
    return (
        counts.join(broadcast(bin_edges), "measure_no")
        .withColumn("bin_no", bin_no)
        .groupBy(
            "measure",
            "bin_no",
            get("edges", col("bin_no") - 1).alias("bin_low"),
            get("edges", "bin_no").alias("bin_high"),
        )
        .agg(F.sum("frequency").alias("row_count"))
    )


def _compute_bin_edges(
    min_value: float, max_value: float, bins: int
) -> tuple[list[float], list[float]]:
    """Return the bin edges and the smallest double that falls in each bin."""
    low, high = _to_decimal_fraction(min_value), _to_decimal_fraction(max_value)
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    edges = [low + (high - low) * step / bins for step in range(bins + 1)]
    return [float(edge) for edge in edges], [
        _ceil_to_double(edge) for edge in edges[:-1]
    ]


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return (
        nearest
        if _to_decimal_fraction(nearest) >= edge
        else math.nextafter(nearest, math.inf)
    )


def _to_decimal_fraction(value: float) -> Fraction:
    return Fraction(repr(value))
