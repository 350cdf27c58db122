"""Test that the development sample is correctly sized, unbiased and deterministic."""

import math

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tests.comparing import assert_same_rows, collect_tuples
from tripmart.operators.cleaning import DEFAULT_RULES
from tripmart.operators.sampling import dev_sample, stratified_sample
from tripmart.queries import inputs, layers


def sizes(df, *strata_columns):
    return {
        tuple(stratum): count
        for *stratum, count in collect_tuples(df.groupBy(*strata_columns).count())
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_samples_about_one_percent_of_valid_and_invalid_rows_per_file(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    raw = inputs.raw(spark, data_dir).withColumn("is_clean", DEFAULT_RULES.passes())
    sample = layers.dev_sample(spark, data_dir)
    raw_counts, sample_counts = (
        sizes(df, "source_file", "is_clean") for df in (raw, sample)
    )
    assert sample_counts.keys() == raw_counts.keys()
    for stratum, count in raw_counts.items():
        assert (
            abs(sample_counts[stratum] - count / 100) <= 5 * math.sqrt(count / 100) + 1
        )
    assert sample.exceptAll(raw).isEmpty()


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    raw = inputs.raw(spark, small_dir)
    sample = dev_sample(raw)
    assert_same_rows(
        dev_sample(raw.repartition(7).sortWithinPartitions("tip_amount")), sample
    )
    assert not dev_sample(raw, seed=1).exceptAll(sample).isEmpty()


def test_duplicates_are_sampled_proportionally(spark):
    row_id = col("id")
    df = spark.range(90_000).select(
        lit("all").alias("file"),
        floor(row_id / 30_000).alias("kind"),
        when(row_id < 30_000, 0)
        .when(row_id < 60_000, row_id % 600)
        .otherwise(row_id)
        .alias("x"),
    )
    sample_counts = sizes(stratified_sample(df, ["file"], 0.01), "kind")
    assert sample_counts[(0,)] == 300
    assert [sample_counts[(1,)], sample_counts[(2,)]] == pytest.approx(
        [300, 300], abs=5 * math.sqrt(300)
    )


def test_sample_is_uniform_across_id_range(spark):
    df = spark.range(200_000).withColumn("file", lit("all"))
    sample = stratified_sample(df, ["file"], 0.02)
    decile_counts = sizes(
        sample.select(floor(col("id") / 20_000).alias("tenth")), "tenth"
    )
    assert list(decile_counts.values()) == pytest.approx(
        [400] * 10, abs=5 * math.sqrt(400)
    )


def test_fraction_of_one_returns_all_rows_and_zero_is_rejected(spark):
    df = spark.range(25_003).selectExpr("'all' AS file", "least(id, 2) AS x")
    assert_same_rows(stratified_sample(df, ["file"], 1), df)
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(df, ["file"], 0)
