"""Test data builders. Each row builder provides valid defaults that tests can override."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tripmart import schemas
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.metrics import trip_metrics

# Landing file schema: monetary columns are still doubles at this stage.
LANDING_SCHEMA = StructType(
    [
        (
            StructField(field.name, DoubleType())
            if field.name in schemas.MONEY_COLUMNS
            else field
        )
        for field in schemas.SOURCE_SCHEMA
    ]
)

ZONES = [
    {
        "locationid": 1,
        "borough": "North",
        "zone": "Harbour",
        "service_zone": "Yellow Zone",
    },
    {
        "locationid": 2,
        "borough": "South",
        "zone": "Harbour",
        "service_zone": "Boro Zone",
    },
    {
        "locationid": 3,
        "borough": "South",
        "zone": "Airfield",
        "service_zone": "Airports",
    },
    {"locationid": 4, "borough": "N/A", "zone": "Outside", "service_zone": "N/A"},
]


def parse_timestamp(text: str) -> datetime:
    """Parse a wall-clock timestamp from an ISO 8601 string."""
    return datetime.fromisoformat(text)


def trip(pickup: str = "2024-05-06 08:00", seconds: float = 600, **overrides) -> dict:
    """Build a raw trip, by default a valid two-mile Monday card trip whose total reconciles."""
    return {
        "vendorid": 2,
        schemas.PICKUP_COLUMN: parse_timestamp(pickup),
        schemas.DROPOFF_COLUMN: parse_timestamp(pickup) + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(schemas.FARE_COMPONENT_COLUMNS, 0),
        "fare_amount": 10,
        "tip_amount": 2,
        "total_amount": 12,
        "source_file": "tripdata_2024-05.parquet",
        "loaded_at": parse_timestamp("2024-07-01 03:00"),
        **overrides,
    }


def make_query_log_row(
    query_id: str, start: str, elapsed_ms: int = 1000, **overrides
) -> dict:
    """Build a query log row, by default for a successful query."""
    return {
        "query_id": query_id,
        "query_text": "select 1",
        "user_name": "ANALYST",
        "warehouse_name": "MAIN",
        "execution_status": "SUCCESS",
        "start_time": parse_timestamp(start),
        "total_elapsed_time": elapsed_ms,
        "credits_used_cloud_services": 0,
        **overrides,
    }


def make_metering_row(
    start: str,
    compute_credits: float,
    cloud_credits: float = 0,
    warehouse: str = "MAIN",
) -> dict:
    """Build a metering row for one hour of warehouse credit usage."""
    return {
        "start_time": parse_timestamp(start),
        "warehouse_name": warehouse,
        "credits_used": Decimal(str(compute_credits)) + Decimal(str(cloud_credits)),
        "credits_used_compute": compute_credits,
        "credits_used_cloud_services": cloud_credits,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table, converting decimal columns via ``str`` to avoid float error."""
    arrow_schema = to_arrow_schema(schema)
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }

    def coerce_value(name: str, value):
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = schemas.RAW_TRIPS
) -> DataFrame:
    """Build a DataFrame from rows, using the raw trips schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_metrics_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Clean raw trip rows and compute their metrics."""
    return trip_metrics(clean_trips(make_df(spark, rows)))


def zones(spark: SparkSession) -> DataFrame:
    """Return a lookup table of four zones, two of which share a name."""
    return make_df(spark, ZONES, schemas.ZONES_SCHEMA)


def write(
    path: Path, rows: Iterable[Mapping], schema: StructType = LANDING_SCHEMA
) -> None:
    """Write rows to a single Parquet file, using the landing schema by default."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
