"""Approximate profiling with mergeable sketches, in one scan and without shuffling input rows.

Every task builds fixed-size sketches. They are merged in two stages so that no single task receives
all the sketches of a large table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.functions.labels import literal_at
from tripmart.functions.numbers import finite, integer_divide
from tripmart.operators.frames import stack_columns
from tripmart.operators.quantiles import QUARTILES

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# A theta sketch of 2 ** 14 entries is exact up to that cardinality, with 0.8% error above it.
DISTINCT_SKETCH_BITS = 14

_TASKS_PER_PARTIAL_MERGE = 1000


def approx_quartiles(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Estimate each column's quartiles per value of ``by``, and overall with ``by`` set to null.

    Each quartile is an observed value. Null, NaN and infinite values are excluded.
    """
    finite_df = df.withColumns({name: finite(name) for name in columns})
    sketches = (kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE) for name in columns)
    merged = (
        _build_partial_sketches(finite_df, columns, sketches, by)
        .groupingSets([["measure_no", by], ["measure_no"]], "measure_no", by)
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
    )
    return merged.filter("value_count > 0").select(
        literal_at("measure_no", columns).alias("measure"),
        by,
        "value_count",
        *(
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(name)
            for name, percentile in QUARTILES.items()
        ),
    )


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column.

    A theta sketch keeps the smallest hashes, so the estimate depends only on the set of values and
    not on row order or duplicates.
    """
    hashed_df = df.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    )
    sketches = (theta_sketch_agg(name, DISTINCT_SKETCH_BITS) for name in columns)
    estimate = theta_sketch_estimate(theta_union_agg("sketch", DISTINCT_SKETCH_BITS))
    merged = (
        _build_partial_sketches(hashed_df, columns, sketches)
        .groupBy("measure_no")
        .agg(
            F.sum("value_count").alias("value_count"),
            estimate.alias("distinct_estimate"),
        )
    )
    column_indices = df.sparkSession.range(len(columns), numPartitions=1).toDF(
        "measure_no"
    )
    return column_indices.join(merged, "measure_no", "left").select(
        literal_at(col("measure_no").cast("int"), columns).alias("column_name"),
        zeroifnull("value_count").alias("value_count"),
        zeroifnull("distinct_estimate").alias("distinct_estimate"),
    )


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], sketches: Iterable[Column], *by: str
) -> DataFrame:
    """Compute a ``value_count`` and ``sketch`` per column, group and batch of partitions."""
    aggregates = [
        struct(count(name).alias("value_count"), sketch.alias("sketch")).alias(name)
        for name, sketch in zip(columns, sketches, strict=True)
    ]
    merged = (
        df.withColumn(
            "merge_no", integer_divide(spark_partition_id(), _TASKS_PER_PARTIAL_MERGE)
        )
        .groupBy("merge_no", *by)
        .agg(*aggregates)
    )
    return stack_columns(merged, columns, *by).select("measure_no", *by, "value.*")
