"""Readers for input tables stored as ``<name>.parquet``: one file or a directory of part files."""

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.sources.files import Folder, escape_glob
from tripmart.sources.tables import get_parquet_relation

TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "taxi_zones": schemas.ZONES_SCHEMA,
    "warehouse_metering": schemas.METERING_SCHEMA,
    "query_history": schemas.QUERY_LOG_SCHEMA,
    "storage_usage": schemas.STORAGE_SCHEMA,
    "table_metadata": schemas.TABLE_METADATA_SCHEMA,
}

# Cap the micro-batch size during a backlog to limit reprocessing after a failure.
BATCH_BYTES_PER_CORE = 1024**3

# By default, a file stream ignores files more than a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of an input table."""
    return Folder(spark, data_dir).child(f"{name}.parquet")


def get_table_relation(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the SQL relation for an input table, for use in a view's FROM clause."""
    return get_parquet_relation(escape_glob(get_table_path(spark, data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each new file once."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
