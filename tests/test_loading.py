"""Tests for reading landing files and the zone lookup, and for exactly-once ingestion."""

import math
from datetime import timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.building import parse_timestamp, make_df, setting, trip, write
from tests.comparing import assert_same_rows, collect_by_key, run_sql, collect_tuples
from tests.stopping import Stopped, stop_before_publishing
from tripmart import schemas
from tripmart.functions import clock
from tripmart.operators.checks import DataCheckError
from tripmart.plans.layers import get_or_create_raw_table
from tripmart.queries import layers
from tripmart.queries.expected import expected_sql
from tripmart.sources import monthly
from tripmart.sources.lookup import load_lookup

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
HEADER = "LocationID,Borough,Zone,service_zone\n"


def write_landing_file(landing_dir, month, **columns):
    pq.write_table(pa.table(columns), landing_dir / f"tripdata_{month}.parquet")


def count_rows_per_file(raw):
    return collect_by_key(
        raw.read().groupBy("source_file").count(), "source_file", "count"
    )


@pytest.fixture
def raw(warehouse):
    return get_or_create_raw_table(warehouse)


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_files_with_schema_drift_conform_to_raw_schema(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start_time = clock.utc_now()
    loaded_df = layers.ingest_monthly_files(spark, data_dir)
    assert loaded_df.schema == schemas.RAW_TRIPS
    assert_same_rows(
        loaded_df.drop("loaded_at"), run_sql(data_dir, expected_sql("loaded_trips"))
    )
    timestamps = collect_tuples(loaded_df.select("loaded_at").distinct())
    assert len(timestamps) <= 1 and all(
        start_time <= loaded_at <= clock.utc_now() for (loaded_at,) in timestamps
    )


def test_columns_resolve_by_name_and_numbers_round_by_decimal_representation(
    raw, landing
):
    write_landing_file(
        landing,
        "2024-01",
        Airport_fee=[1.005, -1.005, 0.1 + 0.2, None],
        unheard_of=["a"] * 4,
        RatecodeID=[2.5, -2.5, 0.49, None],
        VendorID=pa.array([1, 2, 6, 7], pa.int32()),
    )
    raw.load_new_files(str(landing))
    assert collect_by_key(
        raw.read(), "vendorid", "airport_fee", "ratecodeid", "extra"
    ) == {
        1: (Decimal("1.01"), 3, None),
        2: (Decimal("-1.01"), -3, None),
        6: (Decimal("0.30"), 0, None),
        7: (None, None, None),
    }


def test_column_names_differing_only_in_case_are_rejected(spark, raw):
    with pytest.raises(ValueError, match="only in case"):
        raw.insert(spark.sql("SELECT 1 AS extra, 2 AS Extra"))


def test_utc_timestamps_preserve_wall_clock_time(raw, landing):
    pickup = parse_timestamp("2024-03-10 02:30")
    write_landing_file(
        landing,
        "2024-03",
        **{schemas.PICKUP_COLUMN: [pickup.replace(tzinfo=timezone.utc)]},
    )
    raw.load_new_files(str(landing))
    assert collect_tuples(raw.read(), schemas.PICKUP_COLUMN) == [(pickup,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("tip_amount", math.nan),
        ("extra", 9_999_999_999.995),
        ("passenger_count", math.inf),
    ],
)
def test_unrepresentable_value_fails_entire_load(
    spark, raw, landing, column, value, ansi
):
    write(landing / "tripdata_2024-01.parquet", [trip()])
    write_landing_file(landing, "2024-02", **{column: [1.0, value]})
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        with pytest.raises(SPARK_EXCEPTIONS, match=f"{column} .* does not fit"):
            raw.load_new_files(str(landing))
    assert (raw.read().count(), raw.loaded_files()) == (0, [])


def test_each_file_is_loaded_once_and_left_in_place(raw, landing):
    assert raw.load_new_files(str(landing / "not there yet")) == []
    write(landing / "tripdata_2024-02.parquet", [trip()] * 2)
    assert raw.load_new_files(str(landing)) == ["tripdata_2024-02.parquet"]
    assert raw.load_new_files(str(landing)) == []

    write(landing / "tripdata_2024-02.parquet", [trip()] * 9)
    write(landing / "_tripdata_2024-03.parquet", [trip()])
    for part_index in range(3):
        write(
            landing / "tripdata_2024-01.parquet" / f"part-{part_index}.parquet",
            [trip()],
        )
    assert raw.load_new_files(str(landing)) == ["tripdata_2024-01.parquet"]
    assert count_rows_per_file(raw) == {
        "tripdata_2024-01.parquet": 3,
        "tripdata_2024-02.parquet": 2,
    }
    assert len(list(landing.iterdir())) == 3


@pytest.mark.parametrize("folder", ["plain", "a landing [folder] é"])
def test_files_with_same_schema_share_scan_and_preserve_source_names(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / folder
    file_names = [
        "tripdata_2024-01.parquet",
        "é+ 100% tripdata_{2}.parquet",
        "tripdata_pieces.parquet",
    ]
    for path in (file_names[0], file_names[1], f"{file_names[2]}/{file_names[0]}"):
        write(landing_dir / path, [trip()])
    assert monthly.list_landed_files(spark, f"{landing_dir}/") == sorted(file_names)
    (df,) = monthly.read_by_schema(spark, f"file://{landing_dir}/", file_names)
    assert sorted(name for (name,) in collect_tuples(df, "source_file")) == sorted(
        file_names
    )


def test_interrupted_load_commits_no_rows_and_can_be_retried(warehouse, raw, landing):
    write(landing / "tripdata_2024-01.parquet", [trip()] * 2)
    with stop_before_publishing(raw.table), pytest.raises(Stopped):
        raw.load_new_files(str(landing))
    assert warehouse.read("raw.raw_trips").count() == 0
    get_or_create_raw_table(warehouse).load_new_files(str(landing))
    assert warehouse.read("raw.raw_trips").count() == 2


def test_load_history_is_cleared_by_reset_and_unaffected_by_inserts(
    spark, raw, landing
):
    file_name = trip()["source_file"]
    write(landing / file_name, [trip()] * 2)
    raw.load_new_files(str(landing))
    raw.reset()
    assert (raw.read().count(), raw.read().dtypes) == (0, make_df(spark, []).dtypes)

    raw.insert(make_df(spark, [trip()]).drop("loaded_at"))
    raw.insert(make_df(spark, [trip(loaded_at=None)]))
    assert raw.load_new_files(str(landing)) == [file_name]
    raw.insert(make_df(spark, [trip()]))
    assert raw.load_new_files(str(landing)) == []
    assert (
        count_rows_per_file(raw),
        raw.read().filter("loaded_at IS NULL").count(),
    ) == ({file_name: 5}, 1)


def test_union_widens_types_and_ignores_column_case(spark, landing):
    write_landing_file(
        landing, "2024-02", code=["x"], Fee=[2.5], count=[2**40], **{"new.one": [True]}
    )
    write_landing_file(
        landing, "2024-01", count=pa.array([1], pa.int32()), fee=[1], code=[7]
    )
    monthly_dfs = monthly.read_monthly_files(spark, str(landing))
    union_df = monthly.union_monthly_files(monthly_dfs)
    assert union_df.columns == ["count", "fee", "code", "new.one", "source_month"]
    assert sorted(collect_tuples(union_df)) == [
        (1, 1.0, "7", None, "2024-01"),
        (2**40, 2.5, "x", True, "2024-02"),
    ]
    drifted_columns = collect_tuples(
        monthly.schema_drift(monthly_dfs).filter("drifted AND present"), "column_name"
    )
    assert sorted(drifted_columns) == [("Fee",), ("fee",), ("new.one",)]


def test_each_month_requires_exactly_one_file(spark, landing):
    with pytest.raises(FileNotFoundError, match="No monthly files"):
        monthly.read_monthly_files(spark, str(landing))
    write_landing_file(landing, "2024-01", fee=[1])
    with pytest.raises(FileNotFoundError, match="2024-02"):
        monthly.read_monthly_files(spark, str(landing), ["2024-01", "2024-02"])
    write_landing_file(landing, "2024_01", fee=[1])
    with pytest.raises(ValueError, match="2024-01"):
        monthly.read_monthly_files(spark, str(landing))


def test_lookup_load_preserves_text_exactly(warehouse, tmp_path):
    csv_path = tmp_path / "zones.csv"
    lines = [
        '1,"N/A"," Café, ""Le Port"" ",""',
        '2,,"a\nb\r\nc\rd","back\\slash\\"',
        '3,"null","#",',
    ]
    csv_path.write_bytes((HEADER + "\n".join(lines)).encode())
    table = warehouse.table("staging.taxi_zones")
    load_lookup(table, str(csv_path))
    assert sorted(collect_tuples(load_lookup(table, str(csv_path)))) == [
        (1, "N/A", ' Café, "Le Port" ', ""),
        (2, None, "a\nb\r\nc\rd", "back\\slash\\"),
        (3, "null", "#", None),
    ]


@pytest.mark.parametrize(
    ("text", "failure"),
    [
        # Synthetic CSV files that are intentionally invalid.
        (HEADER + '1.5,"a","b","c"', SPARK_EXCEPTIONS),
        (HEADER + '1,"a","b"', SPARK_EXCEPTIONS),
        (HEADER + '1,"a","b","c","d"', SPARK_EXCEPTIONS),
        (HEADER + '1,"a"x","b","c"', SPARK_EXCEPTIONS),
        ('LocationID,Zone,Borough,service_zone\n1,"a","b","c"', SPARK_EXCEPTIONS),
        (HEADER + '1,"a","b","c"\n1,"d","e","f"', DataCheckError),
        (HEADER + ',"a","b","c"', DataCheckError),
    ],
)
def test_invalid_lookup_file_leaves_table_unchanged(warehouse, tmp_path, text, failure):
    valid_path = tmp_path / "good.csv"
    invalid_path = tmp_path / "bad.csv"
    valid_path.write_text(HEADER + '7,"a","b","c"\n')
    invalid_path.write_text(text)
    table = warehouse.table("staging.taxi_zones")
    load_lookup(table, str(valid_path))
    with pytest.raises(failure):
        load_lookup(table, str(invalid_path))
    assert collect_tuples(table.read()) == [(7, "a", "b", "c")]


def write_landing_parts(landing_dir, parts):
    for name, columns in parts.items():
        path = landing_dir / "tripdata_2024-01.parquet" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)


def test_part_files_with_different_schemas_preserve_all_values(spark, raw, landing):
    write_landing_parts(
        landing,
        {
            "a": {"vendorid": pa.array([1], pa.int32()), "passenger_count": [1]},
            "b": {
                "VendorID": [2],
                "passenger_count": [3.0],
                "cbd_congestion_fee": [0.75],
            },
            "_upload": {"vendorid": [9]},
        },
    )
    raw.load_new_files(str(landing))
    (monthly_df,) = monthly.read_monthly_files(spark, str(landing)).values()
    for df in (raw.read(), monthly_df):
        actual = collect_by_key(df, "vendorid", "passenger_count", "cbd_congestion_fee")
        assert actual == {1: (1, None), 2: (3, 0.75)}
    assert count_rows_per_file(raw) == {"tripdata_2024-01.parquet": 2}


def test_partition_columns_are_loaded_from_directory_names(raw, landing):
    write_landing_parts(
        landing, {"vendorid=1/a": {"extra": [1.0]}, "vendorid=2/a": {"mta_tax": [0.5]}}
    )
    raw.load_new_files(str(landing))
    assert collect_by_key(raw.read(), "vendorid", "extra", "mta_tax") == {
        1: (1, None),
        2: (None, 0.5),
    }


@pytest.mark.parametrize("zone", [None, "UTC"])
def test_nanosecond_timestamps_are_truncated_to_microseconds(raw, landing, zone):
    timestamp_strings = [
        "2024-03-10 02:30:00.000001999",
        "1969-12-31 23:59:59.999999999",
        None,
    ]
    timestamps = (
        pa.array(timestamp_strings)
        .cast(pa.timestamp("ns"))
        .cast(pa.timestamp("ns", zone))
    )
    write_landing_file(
        landing, "2024-03", vendorid=[0, 1, 2], **{schemas.PICKUP_COLUMN: timestamps}
    )
    raw.load_new_files(str(landing))
    assert collect_by_key(raw.read(), "vendorid", schemas.PICKUP_COLUMN) == {
        0: parse_timestamp("2024-03-10 02:30:00.000001"),
        1: parse_timestamp("1969-12-31 23:59:59.999999"),
        2: None,
    }


def test_directory_without_part_files_is_not_marked_as_loaded(raw, landing):
    (landing / "tripdata_2024-01.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="no data"):
        raw.load_new_files(str(landing))
    assert raw.loaded_files() == []
