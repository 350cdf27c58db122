"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(12, 2)
CREDITS_TYPE = DecimalType(18, 9)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One trip record, as reported by the taxi meter.
SOURCE_SCHEMA = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=MONEY_TYPE,
    extra=MONEY_TYPE,
    mta_tax=MONEY_TYPE,
    tip_amount=MONEY_TYPE,
    tolls_amount=MONEY_TYPE,
    improvement_surcharge=MONEY_TYPE,
    total_amount=MONEY_TYPE,
    congestion_surcharge=MONEY_TYPE,
    airport_fee=MONEY_TYPE,
    cbd_congestion_fee=MONEY_TYPE,
)

# The source file and load timestamp of each raw row.
LINEAGE_SCHEMA = _build_schema(source_file=StringType(), loaded_at=TimestampNTZType())

RAW_TRIPS = StructType(SOURCE_SCHEMA.fields + LINEAGE_SCHEMA.fields)

ZONES_SCHEMA = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)

METERING_SCHEMA = _build_schema(
    start_time=TimestampNTZType(),
    warehouse_name=StringType(),
    credits_used=CREDITS_TYPE,
    credits_used_compute=CREDITS_TYPE,
    credits_used_cloud_services=CREDITS_TYPE,
)

QUERY_LOG_SCHEMA = _build_schema(
    query_id=StringType(),
    query_text=StringType(),
    user_name=StringType(),
    warehouse_name=StringType(),
    execution_status=StringType(),
    error_code=StringType(),
    error_message=StringType(),
    start_time=TimestampNTZType(),
    total_elapsed_time=LongType(),
    credits_used_cloud_services=CREDITS_TYPE,
)

STORAGE_SCHEMA = _build_schema(
    usage_date=DateType(),
    storage_bytes=LongType(),
    stage_bytes=LongType(),
    failsafe_bytes=LongType(),
)

TABLE_METADATA_SCHEMA = _build_schema(
    table_schema=StringType(),
    table_name=StringType(),
    last_altered=TimestampNTZType(),
)

PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"

SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)
MONEY_COLUMNS = tuple(
    field.name for field in SOURCE_SCHEMA if field.dataType == MONEY_TYPE
)

# The charges that should add up to total_amount.
FARE_COMPONENT_COLUMNS = tuple(name for name in MONEY_COLUMNS if name != "total_amount")

# The natural key of a trip. Uniqueness is not enforced: corrections and reversals reuse the key.
TRIP_KEY = ("vendorid", PICKUP_COLUMN, DROPOFF_COLUMN, "pulocationid", "dolocationid")
