"""Exact quantiles from value counts.

Spark's ``percentile_disc`` holds all distinct values of a group in one task's memory. This module
pre-aggregates equal values instead, which removes skew before the shuffle, and derives ranks from
cumulative counts. The p-th percentile is the smallest value with at least p percent of the values
at or below it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log1p, signum, when

from tripmart.functions.columns import any_of

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}

# Log-scale buckets are 0.4% wide and preserve sort order. Fewer than 400,000 cover all doubles.
_BUCKETS_PER_LOG_UNIT = 256


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each ``value`` per group of ``keys``, as ``frequency``."""
    return df.groupBy(*keys, "value").agg(count("*").alias("frequency"))


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and quantiles per group. Intended for low-cardinality values."""
    running_counts = _with_running_count(counts, keys, "value")
    return running_counts.groupBy(*keys).agg(
        F.max("total").alias("value_count"), *_quantile_aggregates(percentiles)
    )


def quantiles_per_measure(
    counts: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute quantiles of stacked columns of any cardinality. Values must be finite.

    A first pass groups values into narrow buckets and finds the bucket containing each quantile.
    Those buckets (at most one row per ``measure_no`` and percentile) are broadcast, and only the
    values in them are sorted.
    """
    bucket = signum("value") * floor(log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    bucketed = counts.withColumn("value_range", bucket.cast("int"))
    bucket_keys = ["measure_no", "value_range"]
    bucket_counts = bucketed.groupBy(*bucket_keys).agg(
        F.sum("frequency").alias("frequency")
    )
    target_buckets = (
        _with_running_count(bucket_counts, ["measure_no"], "value_range")
        .withColumn("below", col("running") - col("frequency"))
        .filter(
            any_of(
                _reaches_percentile("running", p) & ~_reaches_percentile("below", p)
                for p in percentiles.values()
            )
        )
        .select(*bucket_keys, "below", "total")
    )
    bucket_running_count = F.sum("frequency").over(
        Window.partitionBy(*bucket_keys).orderBy("value")
    )
    return (
        bucketed.join(broadcast(target_buckets), bucket_keys)
        .withColumn("running", col("below") + bucket_running_count)
        .groupBy("measure_no")
        .agg(*_quantile_aggregates(percentiles))
    )


def _with_running_count(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    frequency_sum = F.sum("frequency")
    first = Window.unboundedPreceding
    current = Window.currentRow
    last = Window.unboundedFollowing
    return counts.withColumns(
        {
            "running": frequency_sum.over(window.rowsBetween(first, current)),
            "total": frequency_sum.over(window.rowsBetween(first, last)),
        }
    )


def _reaches_percentile(count_col: str, percentile: int) -> Column:
    return col(count_col) * 100 >= col("total") * percentile


def _quantile_aggregates(percentiles: Mapping[str, int]) -> list[Column]:
    if not all(0 < percentile <= 100 for percentile in percentiles.values()):
        raise ValueError(
            f"Percents must lie above 0 and not above 100: {dict(percentiles)}."
        )
    return [
        F.min(when(_reaches_percentile("running", percentile), col("value"))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
