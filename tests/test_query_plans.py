"""Test the physical plan properties that determine query scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, when

from tests.building import setting
from tripmart import schemas
from tripmart.operators import frames, marts
from tripmart.queries import inputs
from tripmart.queries.catalog import all_queries
from tripmart.sources.monthly import list_landed_files, read_by_schema
from tripmart.sources.raw import conform_to_schema

QUERIES = all_queries()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df) -> str:
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


def get_operators_above_trip_scan(spark, query_name, data_dir) -> list[str]:
    """Return the executed plan's operators above the raw trips scan, which must occur exactly once."""
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_executed_plan(QUERIES[query_name](spark, data_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    plan_above_scan, _ = re.split(r"FileScan .*raw_trips\.parquet", plan)
    return re.findall(r"Aggregate|Exchange|Window|\w+Join", plan_above_scan)


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(
        marts.daily_summary(inputs.metrics(spark, small_dir)), "formatted"
    )
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: .*", plan)
    assert (
        "GreaterThan(fare_amount,0.00)" in pushed_filters
        and "LessThan(trip_distance,100.0)" in pushed_filters
    )
    assert sum(name in read_schema for name in schemas.RAW_TRIPS.names) == 9


@pytest.mark.parametrize(
    "name",
    ["clean_trips", "strict_clean_trips", "total_mismatches", "check_accepted_range"],
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python", get_query_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "null_profile",
        "duplicate_count",
        "file_quality_scorecard",
        "code_distributions",
        "cleaning_rule_impact",
        "record_periods",
        "borough_totals",
        "origin_destination_flows",
        "zone_peak_hours",
        "route_duration_quantiles",
        "check_unique_trip_key",
        "approx_numeric_quartiles",
        "fare_model",
    ],
)
def test_trips_are_scanned_once_and_aggregated_before_shuffle_or_join(
    spark, small_dir, name
):
    assert get_operators_above_trip_scan(spark, name, small_dir)[-1] == "Aggregate"


def test_zone_relationship_check_scans_once_and_shuffles_only_counts(spark, small_dir):
    operators = get_operators_above_trip_scan(
        spark, "check_zone_relationship", small_dir
    )
    assert operators[-3:] == ["Exchange", "Aggregate", "BroadcastHashJoin"]


def test_fact_trips_broadcasts_small_lookup_without_shuffling_trips(spark, small_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mart = marts.fact_trips(
            inputs.trips(spark, small_dir), inputs.zones(spark, small_dir)
        )
        plan = get_query_plan(mart)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_skewed_join_partition_is_split_when_broadcast_is_disabled(
    spark, small_dir, nothing_broadcast
):
    trips = inputs.trips(spark, small_dir).repartition(8)
    use_hot_key = col("payment_type") == 1
    skewed = trips.withColumn(
        "pu_location_id", when(use_hot_key, 1).otherwise(trips.pu_location_id)
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        plan = get_executed_plan(
            marts.fact_trips(skewed, inputs.zones(spark, small_dir))
        )
    assert "skew=true" in plan


def test_duplicates_are_aggregated_before_reversal_join_when_broadcast_is_disabled(
    spark, small_dir, nothing_broadcast
):
    operators = get_operators_above_trip_scan(spark, "reversed_revenue", small_dir)
    assert operators[-4:] == ["SortMergeJoin", "Aggregate", "Exchange", "Aggregate"]


@pytest.mark.parametrize(
    "name", ["slowest_queries", "costliest_queries", "top_pickup_zones"]
)
def test_top_n_queries_avoid_global_sort(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def get_max_codegen_method_size(df) -> int:
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")),
            )
        )


def test_load_and_metrics_codegen_stays_below_jit_limit(spark, small_dir):
    assert (
        get_max_codegen_method_size(inputs.metrics(spark, small_dir))
        < MAX_JIT_METHOD_BYTES
    )
    for landed in read_by_schema(spark, small_dir, list_landed_files(spark, small_dir)):
        assert (
            get_max_codegen_method_size(conform_to_schema(landed, schemas.RAW_TRIPS))
            < MAX_JIT_METHOD_BYTES
        )


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_counts",
        "check_accepted_range",
        "quality_suite",
        "revenue_by_component",
        "total_mismatches",
    ],
)
def test_wide_query_codegen_stays_below_jit_limit(spark, small_dir, name):
    assert (
        get_max_codegen_method_size(QUERIES[name](spark, small_dir))
        < MAX_JIT_METHOD_BYTES
    )
