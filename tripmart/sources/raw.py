"""Load landed files into the raw table exactly once, conformed to a single declared schema."""

import logging
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    rint,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tripmart import schemas
from tripmart.functions import clock, money
from tripmart.functions.sql import identifier
from tripmart.operators.frames import union_all
from tripmart.sources.monthly import FILE_GLOB, list_landed_files, read_by_schema
from tripmart.sources.tables import StoredTable, Version

logger = logging.getLogger(__name__)

_LOAD_HISTORY_KEY = "loaded_files"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` by name, ignoring case and order.

    Missing columns are filled with nulls and extra columns are dropped. Monetary amounts round to
    cents and fractional codes to integers, with ties rounded away from zero. A value that cannot be
    cast, such as a NaN amount, fails the job regardless of ANSI mode.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.schema):
        raise ValueError(f"Column names differ only in case: {df.columns}.")
    columns = [
        _cast_column(source_fields.get(field.name.lower()), field) for field in schema
    ]
    return df.select(columns).toDF(*schema.names)


class RawTable:
    """Manages loads, inserts and resets of the raw trips table, creating it empty if needed."""

    def __init__(self, table: StoredTable):
        self.table = table
        table.create_if_absent(schemas.RAW_TRIPS)

    def read(self) -> DataFrame:
        """Return the rows from all committed loads and inserts."""
        return self.table.read()

    def loaded_files(self) -> list[str]:
        """Return the file names recorded in the load history."""
        return _get_loaded_files(self.table.current())

    def load_new_files(self, landing_dir: str, pattern: str = FILE_GLOB) -> list[str]:
        """Append landed files that have not been loaded yet, and return their names.

        Each row records its source file and the load start time. Files are tracked by name, so a
        redelivered file is skipped. The rows and load history are committed atomically: a failed or
        interrupted load adds nothing and is safe to retry. Source files are left in place.
        """
        spark = self.table.spark
        base = self.table.current()
        started_at = clock.utc_now()
        loaded_files = set(_get_loaded_files(base))
        new_files = [
            name
            for name in list_landed_files(spark, landing_dir, pattern)
            if name not in loaded_files
        ]
        if new_files:
            new_df = union_all(
                conform_to_schema(
                    df.withColumn("loaded_at", clock.timestamp_ntz_literal(started_at)),
                    schemas.RAW_TRIPS,
                )
                for df in read_by_schema(spark, landing_dir, new_files)
            )
            self.table.append(
                new_df, base, {_LOAD_HISTORY_KEY: sorted(loaded_files.union(new_files))}
            )
        logger.info("Loaded %d new files from %s", len(new_files), landing_dir)
        return new_files

    def insert(self, df: DataFrame) -> None:
        """Append rows without updating the load history. ``loaded_at`` defaults to now (UTC)."""
        if "loaded_at" not in map(str.lower, df.columns):
            df = df.withColumn(
                "loaded_at", clock.timestamp_ntz_literal(clock.utc_now())
            )
        base = self.table.current()
        self.table.append(conform_to_schema(df, schemas.RAW_TRIPS), base, base.progress)

    def reset(self) -> None:
        """Truncate the table and clear its load history, so the next load picks up every file."""
        self.table.clear(schemas.RAW_TRIPS)


def _get_loaded_files(version: Version) -> list[str]:
    return version.progress.get(_LOAD_HISTORY_KEY, [])


@cache
def _cast_column(source: StructField | None, target: StructField) -> Column:
    """Cast a source column to the target type. Cached because most casts repeat across files."""
    if source is None:
        return lit(None).cast(target.dataType)
    value = col(identifier(source.name))
    if source.dataType == target.dataType:
        return value

    error_template = f"{target.name} %s does not fit {target.dataType.simpleString()}"
    cast_error = raise_error(format_string(error_template, value))
    if source.dataType == DoubleType() and target.dataType == schemas.MONEY_TYPE:
        cents = money.nearest_cents(value)
        in_range = cents.between(-money.MAX_CENTS, money.MAX_CENTS)
        return when(~in_range, cast_error).otherwise(
            money.from_cents(cents.cast("bigint"))
        )
    rounded = value
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        # A plain cast truncates. Rounding is slow, so apply it only to the rare fractional codes.
        rounded = when(value == rint(value), value).otherwise(F.round(value))
    return coalesce(
        rounded.try_cast(target.dataType), when(value.isNotNull(), cast_error)
    )
