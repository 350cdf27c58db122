"""A complete set of input tables made up mostly of edge cases.

All data is synthetic, including the query texts and user names.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tests.building import (
    LANDING_SCHEMA,
    ZONES,
    parse_timestamp,
    make_query_log_row,
    make_metering_row,
    trip,
    write,
)
from tripmart import schemas

MAX_AMOUNT = 9_999_999_999.99


def generate_valid_trips(count: int, seed: int = 0) -> list[dict]:
    """Generate valid trips across two years, all hours of the day and a few zones."""
    rng = random.Random(seed)

    def generate_trip() -> dict:
        pickup = parse_timestamp("2024-01-01") + timedelta(
            seconds=rng.randrange(731 * 86400)
        )
        fare_cents = rng.randrange(300, 9000)
        tip_cents = rng.randrange(1500)
        return trip(
            str(pickup),
            rng.randrange(120, 4000),
            trip_distance=rng.randrange(10, 2000) / 100,
            pulocationid=rng.randint(1, 4),
            dolocationid=rng.randint(1, 4),
            payment_type=rng.choice([0, 1, 1, 2, 3, 4]),
            passenger_count=rng.randint(1, 4),
            fare_amount=fare_cents / 100,
            tip_amount=tip_cents / 100,
            total_amount=(fare_cents + tip_cents) / 100,
            source_file=f"tripdata_{pickup:%Y-%m}.parquet",
            loaded_at=parse_timestamp(f"{pickup:%Y-%m}-01") + timedelta(days=62),
        )

    return [generate_trip() for _ in range(count)]


def raw_trips() -> list[dict]:
    """Return valid and edge-case trips, plus one trip duplicated to make up a third of the rows."""
    distances = (
        0.0,
        -0.0,
        -1.0,
        1e-9,
        0.05,
        0.1,
        0.3,
        1.0,
        5.0,
        10.0,
        30.0,
        99.99,
        100.0,
        2e5,
    )
    reversal = {"fare_amount": -10, "tip_amount": -2, "total_amount": -12}
    rows = [
        *generate_valid_trips(150),
        *(trip(**{name: None}) for name in (*schemas.SOURCE_COLUMNS, "loaded_at")),
        *[{"source_file": "nothing_but_nulls.parquet"}] * 2,
        *(trip(trip_distance=miles) for miles in (*distances, math.inf, -math.inf)),
        *[trip(trip_distance=math.nan)] * 2,
        *(
            trip(seconds=seconds)
            for seconds in (-60, -0.5, 0, 0.4, 20, 18059, 86400, 86401)
        ),
        trip("2024-05-06 08:00:00.9", 0.2),
        trip("2024-05-06 00:00:59", 18001),
        trip("2024-03-10 02:30:10", 2390),
        trip("2024-03-10 01:30", 18000),
        trip("2025-11-02 00:45", 18000),
        trip("1969-12-31 18:00:59.5", 18000.6),
        *map(
            trip,
            ("2023-12-31 23:59:59.999999", "2024-01-01", "2025-12-31 23:59:59.999999"),
        ),
        *map(trip, ("2026-01-01", "2087-01-31 14:00", "2024-02-29 23:55")),
        *(trip(tip_amount=tip) for tip in (0, -0.01)),
        *(
            trip(total_amount=total)
            for total in (0, -10, 11.99, 12.01, 12.02, 100, 100.01)
        ),
        trip(fare_amount=0),
        trip(fare_amount=0.01, tip_amount=MAX_AMOUNT, total_amount=MAX_AMOUNT),
        trip(fare_amount=8, tip_amount=0.01),
        trip(congestion_surcharge=2.5, extra=2.5, total_amount=14.5),
        trip(extra=-1, total_amount=12),
        *(trip(ratecodeid=code) for code in (0, 7, 99)),
        *(trip(passenger_count=count) for count in (-1, 0, 9)),
        *(trip(vendorid=code, payment_type=code) for code in (-1, 9, 9)),
        *(trip(store_and_fwd_flag=flag) for flag in ("Y", "y", " ", "")),
        *(
            trip(pulocationid=zone, dolocationid=-zone)
            for zone in (0, 5, 6, 7, 999, 2**40)
        ),
        trip("2024-08-01 10:00"),
        trip("2024-08-01 10:00", source_file="tripdata_2024-09.parquet"),
        *[trip("2024-08-01 10:00", **reversal)] * 2,
        trip("2024-08-02 10:00", vendorid=None),
        trip("2024-08-02 10:00", vendorid=None, **reversal),
        *(
            trip(source_file=name)
            for name in ("", "x_2024-13.parquet", "x_2024-05.parquet\n")
        ),
    ]
    return rows + [trip("2025-06-07 18:30", pulocationid=3)] * (len(rows) // 2)


def make_landing_trips() -> list[dict]:
    """Return the raw trips plus rows with amounts that only floating-point columns can store."""
    totals = (12.000000000000002, 12.014999, 12.015, -0.004, 0.005, math.nan, math.inf)
    return [
        *raw_trips(),
        *(trip(total_amount=total) for total in totals),
        trip(tip_amount=math.nan),
        trip(extra=math.inf),
    ]


def query_log() -> list[dict]:
    """Return query log rows at lookback, window and session boundaries, with ties and nulls."""
    failure = {
        "execution_status": "FAIL",
        "error_code": "E1",
        "error_message": "no such table",
    }
    return [
        make_query_log_row("on_limit", "2026-02-13 12:00", 9_000_000, **failure),
        make_query_log_row("past_limit", "2026-02-13 12:00:00.000001", 1005, **failure),
        make_query_log_row(
            "long_text", "2026-02-14 09:00", query_text=" é🚕\n" * 150, **failure
        ),
        make_query_log_row(
            "no_text", "2026-02-14 09:01:01", query_text=None, user_name=None, **failure
        ),
        make_query_log_row(
            "empty_text", "2026-02-14 09:02:02.001", query_text="", **failure
        ),
        make_query_log_row(
            "lower_case", "2026-02-14 09:15", 0, execution_status="fail"
        ),
        make_query_log_row(
            "incident", "2026-02-14 09:59", 7_300_000, execution_status="INCIDENT"
        ),
        make_query_log_row("inside", "2026-02-14 10:30", user_name="analyst"),
        make_query_log_row("backwards", "2026-02-15 10:00", -1005),
        make_query_log_row("nowhere", "2026-02-15 10:00", warehouse_name=None),
        make_query_log_row(
            "unpriced", "2026-02-15 11:00", credits_used_cloud_services=None
        ),
        make_query_log_row("month_end", "2026-01-31 23:59:30", 45_000),
        make_query_log_row("next_month", "2026-02-01 00:01"),
        make_query_log_row(
            "clock_change", "2026-03-08 01:59:30", 90_000, warehouse_name="main"
        ),
        make_query_log_row("skipped_hour", "2026-03-08 02:30", warehouse_name="main"),
        *(
            make_query_log_row(f"tie_{suffix}", "2026-02-20 13:00", 2500)
            for suffix in "aBcDéFgH🚕～"
        ),
    ]


def metering() -> list[dict]:
    """Return metering rows at lookback and quota boundaries, a refund and an unaligned hour."""
    return [
        make_metering_row("2026-01-21 12:00", 49.999999999),
        make_metering_row("2026-01-21 13:00", 0, 0.000000001),
        make_metering_row("2026-01-31 23:00", 0.00005),
        make_metering_row("2026-02-01 00:00", 1.001666667),
        make_metering_row("2026-02-14 09:00", 96, 0.5),
        make_metering_row("2026-02-14 10:00", -60),
        make_metering_row("2026-02-14 11:30", 70),
        make_metering_row("2026-02-20 13:00", 0),
        make_metering_row("2026-02-21 05:00", 2),
        make_metering_row("2026-03-08 02:00", 100, warehouse="main"),
        make_metering_row("2025-12-01 00:00", 3, warehouse="UNUSED"),
    ]


def write_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write all input tables, splitting larger ones into part files, and return the directory."""
    zones = [
        *ZONES,
        {
            "locationid": 5,
            "borough": "unknown ",
            "zone": 'Café "A", B',
            "service_zone": "Other",
        },
        {"locationid": 6},
        {"locationid": 7, "borough": "Unknown", "zone": "", "service_zone": "Other"},
    ]
    storage = [
        {"usage_date": date(2026, 1, 21), "storage_bytes": 1},
        {"usage_date": date(2026, 1, 22), "storage_bytes": 2**26, "stage_bytes": 0},
        {
            "usage_date": date(2026, 3, 1),
            "storage_bytes": 2**62,
            "failsafe_bytes": 536_871,
        },
    ]
    metadata = [
        {
            "table_schema": schema,
            "table_name": "RAW_TRIPS",
            "last_altered": parse_timestamp(time),
        }
        for schema, time in (("RAW", "2026-02-20 11:59"), ("raw", "2026-02-25"))
    ]
    landing_trips = make_landing_trips()
    tables = {
        "raw_trips": (raw_trips(), schemas.RAW_TRIPS),
        "taxi_zones": (zones, schemas.ZONES_SCHEMA),
        "query_history": (query_log(), schemas.QUERY_LOG_SCHEMA),
        "warehouse_metering": (metering(), schemas.METERING_SCHEMA),
        "storage_usage": (storage, schemas.STORAGE_SCHEMA),
        "table_metadata": (metadata, schemas.TABLE_METADATA_SCHEMA),
        "tripdata_2024_01": (
            landing_trips[::2],
            _make_drifted_schema(cbd_congestion_fee=None),
        ),
        "tripdata_2024_07": (
            [
                *landing_trips[::3],
                trip(passenger_count=math.nan),
                trip(passenger_count=0.4),
            ],
            _make_drifted_schema(cbd_congestion_fee=None, passenger_count=DoubleType()),
        ),
        "tripdata_2025_01": (landing_trips, LANDING_SCHEMA),
        "tripdata_2026_01": (
            [trip(hail_channel="app"), trip()],
            _make_drifted_schema(payment_type=IntegerType(), hail_channel=StringType()),
        ),
    }
    for name, (rows, schema) in tables.items():
        if with_rows and len(rows) > 10:
            for part in range(3):
                write(
                    output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                    rows[part::3],
                    schema,
                )
        else:
            write(output_dir / f"{name}.parquet", rows if with_rows else [], schema)
    return str(output_dir)


def _make_drifted_schema(**overrides) -> StructType:
    types = {field.name: field.dataType for field in LANDING_SCHEMA} | overrides
    return StructType(
        [StructField(name, dtype) for name, dtype in types.items() if dtype]
    )
