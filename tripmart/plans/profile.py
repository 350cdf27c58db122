"""Profiling job: measure the data quality of monthly landing files before loading them."""

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import profiling, statistics
from tripmart.operators.cleaning import passes_strict_filter
from tripmart.operators.frames import create_small_dataframe
from tripmart.operators.metrics import raw_metrics
from tripmart.session import checkpoint, run_in_parallel, read_with_small_partitions
from tripmart.sources.monthly import (
    read_monthly_files,
    union_monthly_files,
    schema_drift,
)
from tripmart.sources.warehouse import Warehouse

PROFILE_LAYER = "profile"


def profile_months(
    warehouse: Warehouse, landing_dir: str, months: Collection[str]
) -> dict[str, DataFrame]:
    """Profile the files for ``months`` and return each section as stored in the profile layer.

    The ten sections are computed from five parallel scans of the files.
    """
    monthly_dfs = read_monthly_files(warehouse.spark, landing_dir, months)
    trips = profiling.with_source_columns(union_monthly_files(monthly_dfs))
    normalized = profiling.normalize_numeric_columns(trips)
    scans = [
        lambda: _build_completeness_sections(warehouse.spark, landing_dir, monthly_dfs),
        lambda: _build_anomaly_sections(normalized, months),
        lambda: profiling.compute_frequency_tables(trips),
        lambda: {
            "describe_numeric": statistics.describe(
                raw_metrics(trips), profiling.NUMERIC_MEASURES
            )
        },
        lambda: {
            "value_histograms": statistics.histograms(
                normalized, profiling.HISTOGRAM_LIMITS
            )
        },
    ]
    sections = {"schema_drift": schema_drift(monthly_dfs)}
    for scan_result in run_in_parallel(
        warehouse.spark, lambda scan: scan(), scans
    ).values():
        sections |= scan_result

    def publish(name: str) -> DataFrame:
        return warehouse.publish_table(f"{PROFILE_LAYER}.{name}", sections[name])

    return run_in_parallel(warehouse.spark, publish, sections)


def expected_period(months: Collection[str]) -> tuple[datetime, datetime]:
    """Return the start of the earliest month and the exclusive end of the latest."""
    first, last = (datetime.strptime(agg_fn(months), "%Y-%m") for agg_fn in (min, max))
    return first, (last + timedelta(days=31)).replace(day=1)


def _build_completeness_sections(
    spark: SparkSession, landing_dir: str, monthly_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Profile nulls per column, and size, duplicates and strict filter pass rate per file."""
    trips = read_with_small_partitions(
        spark,
        lambda session: union_monthly_files(
            read_monthly_files(session, landing_dir, monthly_dfs)
        ),
    )
    null_profile, file_stats = profiling.profile_completeness(
        trips, monthly_dfs, passes_strict_filter()
    )
    column_counts = {month: len(df.columns) for month, df in monthly_dfs.items()}
    column_counts[profiling.TOTAL] = len(
        {name for df in monthly_dfs.values() for name in df.columns}
    )
    counts_df = create_small_dataframe(
        null_profile.sparkSession,
        column_counts.items(),
        "source_month STRING, column_count INT",
    )
    first, second, *rest = file_stats.columns
    overview = file_stats.join(counts_df, "source_month").select(
        first, second, "column_count", *rest
    )
    return {"overview": overview, "null_profile": null_profile}


def _build_anomaly_sections(
    normalized: DataFrame, months: Collection[str]
) -> dict[str, DataFrame]:
    rules = profiling.anomaly_rules(*expected_period(months))
    anomalies = checkpoint(profiling.anomaly_counts(normalized, rules))
    return {
        "anomaly_counts": anomalies,
        "gap_attribution": profiling.attribute_gaps(anomalies),
    }
