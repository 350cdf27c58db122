"""Data profiling queries for landed files and the raw table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import billing, duplicates, profiling, sketches, statistics
from tripmart.operators.cleaning import passes_strict_filter
from tripmart.operators.metrics import raw_metrics
from tripmart.plans.profile import expected_period, profile_months
from tripmart.queries import inputs
from tripmart.schemas import FARE_COMPONENT_COLUMNS, SOURCE_COLUMNS
from tripmart.sources import monthly
from tripmart.sources.warehouse import Warehouse

# A winter and a summer month, and the first month with the new congestion fee.
PROFILED_MONTHS = ("2024-01", "2024-07", "2025-01")


def profile_monthly_files(
    spark: SparkSession, data_dir: str, months: Collection[str] = PROFILED_MONTHS
) -> DataFrame:
    """Profile the selected monthly files, write every section, and return the overview."""
    return profile_months(Warehouse.scratch(spark), data_dir, months)["overview"]


def scan_monthly_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all monthly files, handling missing columns and mismatched types."""
    return monthly.union_monthly_files(monthly.read_monthly_files(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in each monthly file and those missing from some files."""
    return monthly.schema_drift(monthly.read_monthly_files(spark, data_dir))


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per monthly file and in total."""
    return profiling.rows_per_source(monthly.read_monthly_files(spark, data_dir))


def anomaly_counts(
    spark: SparkSession, data_dir: str, months: Collection[str] = PROFILED_MONTHS
) -> DataFrame:
    """Count rows in the selected monthly files that match each of 17 overlapping anomaly rules."""
    source_df = monthly.union_monthly_files(
        monthly.read_monthly_files(spark, data_dir, months)
    )
    trips = profiling.normalize_numeric_columns(
        profiling.with_source_columns(source_df)
    )
    return profiling.anomaly_counts(
        trips, profiling.anomaly_rules(*expected_period(months))
    )


def raw_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unrounded duration, speed, tip rate, hour and weekday to every raw row, valid or not."""
    return raw_metrics(inputs.raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in every source column."""
    return profiling.null_profile(inputs.raw(spark, data_dir), SOURCE_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of duplicate trips, within and across files."""
    return duplicates.duplicate_count(
        inputs.read_raw_in_small_partitions(spark, data_dir), SOURCE_COLUMNS
    )


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw trips whose total differs from the sum of its components by more than a cent."""
    return billing.total_mismatches(inputs.raw(spark, data_dir))


def gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billing mismatches that equal the congestion surcharge or the extra charge."""
    return billing.gap_attribution(inputs.raw(spark, data_dir))


def gap_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billing mismatches explained by each of the nine charges, to identify new causes."""
    return billing.gap_attribution(inputs.raw(spark, data_dir), FARE_COMPONENT_COLUMNS)


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of billing mismatch amounts."""
    return billing.gap_distribution(inputs.raw(spark, data_dir))


def code_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips by payment type, rate code, vendor and store-and-forward flag."""
    return profiling.code_distributions(inputs.raw(spark, data_dir))


def pickup_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips by hour of day and by day of week."""
    return profiling.pickup_time_counts(inputs.raw(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by raw trip count, with their percentage of all rows."""
    return profiling.top_pickup_zones(inputs.raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics and quartiles for the eight numeric trip measures."""
    return statistics.describe(
        raw_trip_metrics(spark, data_dir), profiling.NUMERIC_MEASURES
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of trip distance and total amount with 60 equal-width bins."""
    return statistics.histograms(
        inputs.raw(spark, data_dir), profiling.HISTOGRAM_LIMITS
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the trip measures per file and overall, to detect drift."""
    metrics_df = raw_trip_metrics(spark, data_dir)
    return sketches.approx_quartiles(
        metrics_df, profiling.NUMERIC_MEASURES, by="source_file"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every source column."""
    return sketches.approx_distinct(inputs.raw(spark, data_dir), SOURCE_COLUMNS)


def filter_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that the strict filter would retain and drop."""
    return profiling.filter_retention_stats(
        inputs.raw(spark, data_dir), passes_strict_filter()
    )


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each cleaning rule, and those that fail only that rule."""
    return profiling.cleaning_rule_impact(inputs.raw(spark, data_dir))


def tolerated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean trips have each flaw that cleaning puts up with, such as a missing tariff."""
    return profiling.count_tolerated_issues(inputs.raw(spark, data_dir))


def load_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw table control totals: all rows, plausible rows and rows missing load metadata."""
    return profiling.load_control_totals(inputs.raw(spark, data_dir))


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention, late rows, missing values, billing mismatches and duplicates per file."""
    return profiling.file_scorecard(
        inputs.read_raw_in_small_partitions(spark, data_dir)
    )
