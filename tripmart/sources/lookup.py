"""Load the zone lookup table from a quoted CSV file."""

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.operators.checks import not_null, enforce_checks, unique
from tripmart.sources.files import escape_glob
from tripmart.sources.tables import StoredTable

# The expected header of the source file, in column order.
CSV_HEADER = ("LocationID", "Borough", "Zone", "service_zone")

KEY_CHECKS = (unique("locationid"), not_null("locationid"))

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Spark's default null marker is the empty string, which would turn a quoted "" into null too.
    "nullValue": "\0null\0",
}


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV with its declared schema.

    Strings are preserved: ``N/A`` stays a string, ``""`` is empty and only an unquoted empty field
    is null. A mismatched header, a malformed line or a non-integer ID fails the read.
    """
    schema_ddl = ", ".join(
        f"{column_name} {field.dataType.simpleString()}"
        for column_name, field in zip(CSV_HEADER, schemas.ZONES_SCHEMA, strict=True)
    )
    reader = spark.read.schema(schema_ddl).options(**_CSV_OPTIONS)
    return reader.csv(escape_glob(path)).toDF(*schemas.ZONES_SCHEMA.names)


def load_lookup(table: StoredTable, csv_path: str) -> DataFrame:
    """Overwrite the lookup table from a CSV file and return the stored rows.

    A duplicate join key would fan out trips in every join, so the existing table is left
    unchanged if a key check fails.
    """
    zones = read_lookup_csv(table.spark, csv_path)
    enforce_checks({"lookup": zones}, {"lookup": KEY_CHECKS})
    return table.replace(zones)
