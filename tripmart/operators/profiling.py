"""Data profiling for raw trips: null counts, anomalies, code distributions and retention.

Each profile counts all of its rules or columns in a single scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    grouping,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from tripmart import codes
from tripmart.functions import clock, money
from tripmart.functions.columns import alias_columns
from tripmart.functions.labels import code_label, literal_at
from tripmart.functions.numbers import finite, percent, is_positive
from tripmart.functions.sql import identifier
from tripmart.operators import billing
from tripmart.operators.cleaning import (
    DEFAULT_RULES,
    PICKUP_BEFORE_DROPOFF,
    CleaningRules,
    filter_valid_rows,
)
from tripmart.operators.duplicates import count_original_rows, distinct_with_counts
from tripmart.operators.frames import rank_rows, union_all
from tripmart.operators.metrics import MAX_PLAUSIBLE_MPH
from tripmart.schemas import (
    DROPOFF_COLUMN,
    MONEY_COLUMNS,
    PICKUP_COLUMN,
    SOURCE_SCHEMA,
    SOURCE_COLUMNS,
)
from tripmart.session import checkpoint

# Columns for summary statistics, and the inclusive bounds of the histogram columns.
NUMERIC_MEASURES = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "passenger_count",
    "trip_duration_min",
    "avg_speed_mph",
)
HISTOGRAM_LIMITS = {"trip_distance": (0, 30), "total_amount": (-10, 100)}

# Label of the grand total row across all sources.
TOTAL = "total"

_FLOATING_POINT_TYPES = ("float", "double")
_MISMATCH_RULE = "total differs from its components"
_EXPLAINED_RULE_PREFIX = "gap equals "

# Matches the year and month at the end of a source file name, e.g. tripdata_2024-03.parquet.
_FILE_MONTH_PATTERN = r"([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet\z"


def with_source_columns(landing_df: DataFrame) -> DataFrame:
    """Lowercase the column names and add any missing source columns as typed nulls."""
    landing_df = landing_df.toDF(*map(str.lower, landing_df.columns))
    missing_fields = [
        field for field in SOURCE_SCHEMA if field.name not in landing_df.columns
    ]
    return landing_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def normalize_numeric_columns(landing_df: DataFrame) -> DataFrame:
    """Round floating-point money columns to cents and replace NaN and infinities with null."""
    return landing_df.withColumns(
        {
            name: money.round_to_cents(name) if name in MONEY_COLUMNS else finite(name)
            for name, data_type in landing_df.dtypes
            if name in SOURCE_COLUMNS and data_type in _FLOATING_POINT_TYPES
        }
    )


def rows_per_source(dfs_by_month: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each monthly file, plus a ``total`` row."""
    counts = union_all(
        df.agg(lit(month).alias("source_month"), count("*").alias("row_count"))
        for month, df in dfs_by_month.items()
    )
    exploded = counts.withColumn(
        "source_month", explode(array("source_month", lit(TOTAL)))
    )
    return exploded.groupBy("source_month").agg(F.sum("row_count").alias("row_count"))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the data type, null count and null percentage of each column."""
    dtypes = dict(df.dtypes)
    null_counts = _count_matches(df, (isnull(identifier(name)) for name in columns))
    return _format_null_profile(null_counts, {name: dtypes[name] for name in columns})


def profile_completeness(
    landing_df: DataFrame, months: Iterable[str], keep_condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the ``null_profile`` and retention statistics of the monthly files in one scan.

    The retention table counts all rows, duplicates, and the rows kept and removed by
    ``keep_condition``, for each of ``months`` and in total. Only the total row counts duplicates
    across files.
    """
    trips = with_source_columns(landing_df)
    dtypes = dict(landing_df.drop("source_month").dtypes)
    count_cols = {month: f"copies_{index}" for index, month in enumerate(months)}
    monthly_counts = [
        count_if(col("source_month") == month).alias(count_cols[month])
        for month in count_cols
    ]
    source_stats = [
        struct(
            lit(month).alias("source_month"),
            count_original_rows(copies=count_col).alias("row_count"),
            count_original_rows(col(count_col) > 1, col(count_col) - 1).alias(
                "duplicate_rows"
            ),
            count_original_rows(col("is_kept"), count_col).alias("kept_rows"),
        )
        for month, count_col in (count_cols | {TOTAL: "copies"}).items()
    ]
    null_counts = [
        count_original_rows(isnull(identifier(name.lower()))) for name in dtypes
    ]
    aggregates = {
        "sources": array(source_stats),
        "all_rows": count_original_rows(),
        "matches": array(null_counts),
    }
    distinct_df = distinct_with_counts(
        trips, trips.drop("source_month").columns, *monthly_counts
    )
    totals = checkpoint(
        distinct_df.withColumn("is_kept", keep_condition).agg(
            *alias_columns(aggregates)
        )
    )
    retention = _with_retention_stats(totals.select(inline("sources")))
    return _format_null_profile(_unpivot_match_counts(totals), dtypes), retention


def anomaly_rules(period_start: datetime, period_end: datetime) -> dict[str, Column]:
    """Return named anomaly predicates on a raw row and its ``gap`` in cents. Rules can overlap."""
    total, miles, passengers = map(
        col, ("total_amount", "trip_distance", "passenger_count")
    )
    pickup = col(PICKUP_COLUMN)
    seconds = clock.seconds_elapsed(PICKUP_COLUMN, DROPOFF_COLUMN)
    # Cross-multiply, since rounding error from division could flag a trip exactly at the limit.
    is_too_fast = (seconds > 0) & (miles * 3600 > seconds * MAX_PLAUSIBLE_MPH)
    return {
        "negative fare": col("fare_amount") < 0,
        "negative total": total < 0,
        "negative tip": col("tip_amount") < 0,
        "zero total": total == 0,
        _MISMATCH_RULE: billing.is_mismatch("gap"),
        **{
            _EXPLAINED_RULE_PREFIX + charge: billing.is_explained_by("gap", charge)
            for charge in billing.SUSPECT_CHARGES
        },
        "zero distance": miles == 0,
        "distance above 100 miles": miles > 100,
        "distance above 1000 miles": miles > 1000,
        "pickup at or after dropoff": pickup >= col(DROPOFF_COLUMN),
        "duration of zero or less": seconds <= 0,
        "duration above 24 hours": seconds > 24 * 3600,
        "zero passengers": passengers == 0,
        "passengers missing": passengers.isNull(),
        f"speed above {MAX_PLAUSIBLE_MPH} mph": is_too_fast,
        "pickup outside the period": (
            (pickup < clock.timestamp_ntz_literal(period_start))
            | (pickup >= clock.timestamp_ntz_literal(period_end))
        ),
    }


def anomaly_counts(trips: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows matching each rule. Apply ``normalize_numeric_columns`` to landing data first."""
    return _count_matches(
        trips.withColumn("gap", billing.gap_cents()), rules.values()
    ).select(
        (col("measure_no") + 1).alias("rule_no"),
        literal_at("measure_no", list(rules)).alias("rule_name"),
        "row_count",
        "row_pct",
    )


def attribute_gaps(anomalies: DataFrame) -> DataFrame:
    """Derive the ``billing.gap_attribution`` result from existing ``anomaly_rules`` counts."""
    rule_name = col("rule_name")
    row_count = col("row_count")
    mismatch_count = (
        anomalies.filter(rule_name == _MISMATCH_RULE).agg(F.max(row_count)).scalar()
    )
    return (
        anomalies.filter(rule_name.startswith(_EXPLAINED_RULE_PREFIX))
        .select(
            replace(rule_name, lit(_EXPLAINED_RULE_PREFIX)).alias("suspect"),
            mismatch_count.alias("mismatch_rows"),
            row_count.alias("explained_rows"),
        )
        .withColumn("explained_pct", percent("explained_rows", "mismatch_rows"))
    )


def cleaning_rule_impact(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows that fail each cleaning rule, and the rows that fail only that rule."""
    rule_names = list(rules.by_name())
    failure_flags = raw_df.select(
        *((~rules.passes(name)).alias(name) for name in rule_names)
    )
    has_single_failure = sum(col(name).cast("int") for name in rule_names) == 1

    def count_failures(name: str) -> Column:
        sole_failures = count_if(col(name) & has_single_failure)
        return struct(
            count_if(name).alias("failed_rows"),
            sole_failures.alias("sole_failure_rows"),
        )

    counts = failure_flags.agg(
        count("*").alias("all_rows"),
        *(count_failures(name).alias(name) for name in rule_names),
    )
    return counts.unpivot("all_rows", rule_names, "rule_name", "rule").select(
        "rule_name",
        "rule.failed_rows",
        percent("rule.failed_rows", "all_rows").alias("failed_pct"),
        "rule.sole_failure_rows",
    )


def count_tolerated_issues(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the valid trips affected by each data quality issue that cleaning does not reject."""
    issues = {
        "tariff missing": isnull("ratecodeid"),
        "tariff unknown": col("ratecodeid") == codes.UNKNOWN_RATE_CODE,
        "passengers missing": isnull("passenger_count"),
        "zero passengers": col("passenger_count") == 0,
        "not charged or disputed": col("payment_type").isin(
            codes.PAYMENT_NO_CHARGE, codes.PAYMENT_DISPUTE
        ),
    }
    return _count_matches(
        filter_valid_rows(raw_df, rules=rules), issues.values()
    ).select(
        literal_at("measure_no", list(issues)).alias("flaw"),
        col("row_count").alias("trip_count"),
        col("row_pct").alias("trip_pct"),
    )


def filter_retention_stats(
    df: DataFrame, keep_condition: Column, *group_cols: str
) -> DataFrame:
    """Count rows a filter keeps and removes, overall or per group. Null counts as removed."""
    counts = count("*").alias("row_count"), count_if(keep_condition).alias("kept_rows")
    return _with_retention_stats(df.groupBy(*group_cols).agg(*counts))


def load_control_totals(raw_df: DataFrame) -> DataFrame:
    """Return post-load control totals: all rows, expected valid rows and null ``loaded_at``."""
    passes_basic_checks = (
        is_positive("fare_amount")
        & is_positive("total_amount")
        & is_positive("trip_distance")
        & isnotnull("passenger_count")
        & expr(PICKUP_BEFORE_DROPOFF)
    )
    return raw_df.agg(
        count("*").alias("lignes_inserees"),
        count_if(passes_basic_checks).alias("propres_attendues"),
        count_if(isnull("loaded_at")).alias("unstamped_rows"),
    )


def code_distributions(
    df: DataFrame, labels: Mapping[str, Mapping[int, str]] = codes.PROFILE_LABELS
) -> DataFrame:
    """Count and label the values of each code column, including null. 1.0 is treated as 1."""
    return _code_shares(df.groupBy(*labels).count(), labels)


def pickup_time_counts(trips: DataFrame) -> DataFrame:
    """Count rows per hour of day and per ISO weekday. Null pickup times get their own bucket."""
    return _time_counts(_with_pickup_times(trips).groupBy("hour", "weekday").count())


def top_pickup_zones(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return the top pickup zones by row count, with their percentage of all rows."""
    return _top_zones_from_counts(trips.groupBy("pulocationid").count(), top)


def compute_frequency_tables(trips: DataFrame, top: int = 10) -> dict[str, DataFrame]:
    """Build ``code_distributions``, ``pickup_time_counts`` and ``top_pickup_zones`` in one scan."""
    grouping_sets = [list(codes.PROFILE_LABELS), ["hour", "weekday"], ["pulocationid"]]
    grouping_flags = array(*(grouping(keys[0]) == 0 for keys in grouping_sets)).alias(
        "is_of_set"
    )
    grouped = _with_pickup_times(trips).groupingSets(
        grouping_sets, *chain.from_iterable(grouping_sets)
    )
    counts = checkpoint(grouped.agg(count("*").alias("count"), grouping_flags))
    by_code, by_time, by_zone = (
        counts.filter(counts.is_of_set[i]) for i in range(len(grouping_sets))
    )
    return {
        "code_distributions": _code_shares(by_code, codes.PROFILE_LABELS),
        "pickup_time_counts": _time_counts(by_time),
        "top_pickup_zones": _top_zones_from_counts(by_zone, top),
    }


def file_scorecard(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Per loaded file: its yield, rows of other months, missing passengers, gaps and duplicates."""
    counts = {
        "row_count": count_original_rows(),
        "clean_rows": count_original_rows(rules.passes()),
        "null_passenger_rows": count_original_rows(isnull("passenger_count")),
        "mismatch_rows": count_original_rows(billing.is_mismatch(billing.gap_cents())),
        "duplicate_rows": count_original_rows(copies=col("copies") - 1),
    }
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    # Aggregate by month first so each file name is parsed a few times instead of once per row.
    monthly_counts = (
        distinct_with_counts(raw_df, ("source_file", *SOURCE_COLUMNS), max_loaded_at)
        .groupBy("source_file", clock.month_start(PICKUP_COLUMN).alias("pickup_month"))
        .agg(*alias_columns(counts), max_loaded_at)
    )
    file_month = nullif(regexp_extract("source_file", _FILE_MONTH_PATTERN, 1), lit(""))
    offset_days = datediff("pickup_month", file_month.try_cast("date"))
    file_counts = monthly_counts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.sum(when(offset_days < 0, col("row_count")).otherwise(0)).alias("late_rows"),
        F.sum(when(offset_days > 0, col("row_count")).otherwise(0)).alias("early_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return file_counts.select(
        "source_file",
        file_month.alias("file_month"),
        "row_count",
        "clean_rows",
        "late_rows",
        "early_rows",
        "null_passenger_rows",
        "mismatch_rows",
        "duplicate_rows",
        "last_loaded_at",
    )


def _count_matches(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Return the match count and percentage per condition, indexed from 0 by ``measure_no``."""
    matches = array(*map(count_if, conditions)).alias("matches")
    return _unpivot_match_counts(df.agg(count("*").alias("all_rows"), matches))


def _unpivot_match_counts(totals: DataFrame) -> DataFrame:
    counts = totals.select(
        "all_rows", posexplode("matches").alias("measure_no", "row_count")
    )
    return counts.withColumn("row_pct", percent("row_count", "all_rows"))


def _format_null_profile(
    null_counts: DataFrame, dtypes: Mapping[str, str]
) -> DataFrame:
    return null_counts.select(
        literal_at("measure_no", list(dtypes)).alias("column_name"),
        literal_at("measure_no", list(dtypes.values())).alias("data_type"),
        col("row_count").alias("null_count"),
        col("row_pct").alias("null_pct"),
    )


def _with_retention_stats(counts: DataFrame) -> DataFrame:
    removed = col("row_count") - col("kept_rows")
    return counts.withColumns(
        {
            "removed_rows": removed,
            "kept_pct": percent("kept_rows", "row_count"),
            "removed_pct": percent(removed, "row_count"),
        }
    )


def _code_shares(
    counts: DataFrame, labels: Mapping[str, Mapping[int, str]]
) -> DataFrame:
    def build_code_struct(name: str) -> Column:
        code = col(name).cast("string")
        if dict(counts.dtypes)[name] in _FLOATING_POINT_TYPES:
            code = regexp_replace(code, r"\.0$", "")
        return struct(
            lit(name).alias("column_name"),
            code.alias("code"),
            code_label(name, labels[name], codes.UNKNOWN_LABEL).alias("label"),
        )

    total_rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (
        counts.select(inline(array(*map(build_code_struct, labels))), "count")
        .groupBy("column_name", "code", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("row_pct", percent("row_count", total_rows))
    )


def _with_pickup_times(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"hour": hour(PICKUP_COLUMN), "weekday": clock.iso_weekday(PICKUP_COLUMN)}
    )


def _time_counts(counts: DataFrame) -> DataFrame:
    buckets = counts.unpivot("count", ["hour", "weekday"], "dimension", "bucket")
    return buckets.groupBy("dimension", "bucket").agg(F.sum("count").alias("row_count"))


def _top_zones_from_counts(counts: DataFrame, top: int) -> DataFrame:
    counts = counts.select("pulocationid", col("count").alias("row_count"))
    total_rows = counts.agg(F.sum("row_count")).scalar()
    top_zones = rank_rows(
        counts, desc("row_count"), asc_nulls_last("pulocationid"), top=top
    )
    return top_zones.withColumn("row_pct", percent("row_count", total_rows))
