"""Read Parquet part files that may differ in schema and timestamp precision.

Spark infers a directory's schema from a single file, and schema merging fails when data types or
column name casing differ. This module reads every footer and runs one scan per distinct schema.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tripmart.functions.sql import identifier
from tripmart.session import run_in_parallel
from tripmart.sources.files import Folder, escape_glob

# Makes Spark read nanosecond timestamps as longs instead of rejecting them.
NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

_NANOSECOND_COLUMN_REGEX = re.compile(
    r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,", re.MULTILINE
)


def read_part_files(
    spark: SparkSession,
    folder: Folder,
    entry_names: Collection[str],
    **extra_columns: Column,
) -> list[DataFrame]:
    """Read entries of ``folder`` into one DataFrame per schema and partition base path.

    ``extra_columns`` are added to each DataFrame. Timestamps are read without time zone conversion,
    even if the writer marked them as UTC instants, and are truncated to microseconds. Raises
    ``FileNotFoundError`` if an entry has no non-empty data files.
    """
    entry_by_path = {}
    for name, file_sizes in run_in_parallel(
        spark, folder.data_files, entry_names
    ).items():
        if not any(file_sizes.values()):
            raise FileNotFoundError(f"{folder.child(name)} holds no data.")
        entry_by_path |= {
            path: folder.child(name) for path, size in file_sizes.items() if size
        }

    paths_by_layout = defaultdict(list)
    for path, parquet_schema in _read_footer_schemas(
        spark, sorted(entry_by_path)
    ).items():
        # Subdirectory names within an entry may encode partition column values.
        is_nested = "/" in path[len(entry_by_path[path]) + 1 :]
        paths_by_layout[
            parquet_schema, entry_by_path[path] if is_nested else None
        ].append(escape_glob(path))
    scans = run_in_parallel(
        spark,
        lambda layout: _scan_parquet(
            spark, paths_by_layout[layout], *layout, extra_columns
        ),
        paths_by_layout,
    )
    return list(scans.values())


def _read_footer_schemas(spark: SparkSession, paths: Collection[str]) -> dict[str, str]:
    """Return each file's footer schema in Parquet notation, one column per line."""
    hadoop_path, reader, converter = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "hadoop.fs.Path",
            "parquet.hadoop.ParquetFileReader",
            "parquet.format.converter.ParquetMetadataConverter",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    metadata_filter = converter.SKIP_ROW_GROUPS

    def read_schema(path: str) -> str:
        footer = reader.readFooter(hadoop_conf, hadoop_path(path), metadata_filter)
        return footer.getFileMetaData().getSchema().toString().partition("\n")[2]

    return run_in_parallel(spark, read_schema, paths)


def _scan_parquet(
    spark: SparkSession,
    paths: list[str],
    parquet_schema: str,
    base_path: str | None,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    nanos_conversions = {
        name: _nanos_to_timestamp(name)
        for name in _NANOSECOND_COLUMN_REGEX.findall(parquet_schema)
    }
    if nanos_conversions:
        spark.conf.set(NANOSECONDS_SETTING, "true")
    reader = spark.read.options(**({"basePath": base_path} if base_path else {}))
    read_fields = [
        (
            StructField(field.name, TimestampNTZType())
            if field.dataType == TimestampType()
            else field
        )
        for field in reader.parquet(*paths).schema
    ]
    return (
        reader.schema(StructType(read_fields))
        .parquet(*paths)
        .withColumns(nanos_conversions | extra_columns)
    )


def _nanos_to_timestamp(column_name: str) -> Column:
    micros = (
        f"({identifier(column_name)} - pmod({identifier(column_name)}, 1000)) DIV 1000"
    )
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * ({micros})"
    )
