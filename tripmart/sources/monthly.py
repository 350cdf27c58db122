"""Read monthly trip files from the landing directory. Column names, order and types can drift."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    replace,
    substring_index,
    url_decode,
    when,
)

from tripmart.functions.sql import identifier
from tripmart.operators.frames import create_small_dataframe
from tripmart.session import run_in_parallel
from tripmart.sources.files import Folder
from tripmart.sources.pieces import read_part_files

FILE_GLOB = "*tripdata_*.parquet"

# Matches the year and month at the end of a file name, e.g. tripdata_2024-03.parquet.
_FILE_MONTH_REGEX = re.compile(r"(\d{4})[-_](0[1-9]|1[0-2])\.parquet$")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")


def list_landed_files(
    spark: SparkSession, landing_dir: str, pattern: str = FILE_GLOB
) -> list[str]:
    """List the file names in the landing directory that match ``pattern``.

    A "file" may be a directory of part files. Names starting with a dot or an underscore are
    in-progress uploads and are skipped.
    """
    file_names = Folder(spark, landing_dir).names(pattern)
    return [name for name in file_names if not name.startswith((".", "_"))]


def read_by_schema(
    spark: SparkSession, landing_dir: str, file_names: Collection[str]
) -> list[DataFrame]:
    """Read the given files into one DataFrame per distinct schema, adding ``source_file``.

    The query plan therefore grows with the number of schema changes, not the number of files.
    """
    folder = Folder(spark, landing_dir)
    return read_part_files(
        spark, folder, file_names, source_file=_extract_source_file_name(folder)
    )


def read_monthly_files(
    spark: SparkSession, landing_dir: str, months: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read the files for ``months`` (``YYYY-MM``, default all). Raise if a month is missing."""
    folder = Folder(spark, landing_dir)
    files_by_month = {}
    for name in list_landed_files(spark, landing_dir):
        match = _FILE_MONTH_REGEX.search(name)
        month = match and "-".join(match.groups())
        if month in files_by_month:
            raise ValueError(f"Two files in {landing_dir} claim the month {month}.")
        if month and (months is None or month in months):
            files_by_month[month] = name
    if missing := sorted(set(months or ()) - set(files_by_month)):
        raise FileNotFoundError(f"No file in {landing_dir} for {', '.join(missing)}.")
    if not files_by_month:
        raise FileNotFoundError(f"No monthly files to read in {landing_dir}.")

    def read_month(month: str) -> DataFrame:
        return union_with_type_widening(
            read_part_files(spark, folder, [files_by_month[month]])
        )

    return run_in_parallel(spark, read_month, sorted(files_by_month))


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by case-insensitive column name, null-filling missing columns and widening types."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column[name.lower()].add(data_type)
    common_types = {
        name: _get_common_type(types) for name, types in types_by_column.items()
    }

    def widen_types(df: DataFrame) -> DataFrame:
        to_cast = [
            name
            for name, data_type in df.dtypes
            if data_type != common_types[name.lower()]
        ]
        return df.withColumns(
            {
                name: col(identifier(name)).cast(common_types[name.lower()])
                for name in to_cast
            }
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(widen_types, dfs)
    )


def union_monthly_files(monthly_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the monthly DataFrames. ``source_month`` is the file's month, not the pickup month."""
    combined_df = union_with_type_widening(
        [
            monthly_dfs[month].withColumn("source_month", lit(month))
            for month in sorted(monthly_dfs)
        ]
    )
    return combined_df.selectExpr("* EXCEPT (source_month)", "source_month")


def schema_drift(monthly_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Report, for each file, the presence and data type of every column found in any file.

    Column names are compared case-sensitively, so a change of case counts as drift.
    """
    dtypes_by_month = {month: dict(df.dtypes) for month, df in monthly_dfs.items()}
    all_columns = set().union(*dtypes_by_month.values())
    common_columns = all_columns.intersection(*dtypes_by_month.values())
    return create_small_dataframe(
        next(iter(monthly_dfs.values())).sparkSession,
        [
            (
                month,
                name,
                name in dtypes,
                dtypes.get(name),
                len(dtypes),
                name not in common_columns,
            )
            for month, dtypes in dtypes_by_month.items()
            for name in sorted(all_columns)
        ],
        "source_month STRING, column_name STRING, present BOOLEAN, data_type STRING, "
        "column_count INT, drifted BOOLEAN",
    )


def _extract_source_file_name(folder: Folder) -> Column:
    """Extract the name of each row's source file or directory, directly under ``folder``."""
    path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    is_top_level = octet_length(path) - octet_length(file_name) == len(folder.child(""))
    entry_path = substring_index(path, "/", folder.path.count("/") + 2)
    name = when(is_top_level, file_name).otherwise(substring_index(entry_path, "/", -1))
    # Both metadata fields are URI-encoded, so a plus sign must not be decoded as a space.
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _get_common_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types <= set(_INTEGER_TYPES):
        return max(types, key=_INTEGER_TYPES.index)
    return (
        "double"
        if all(name.split("(")[0] in _NUMERIC_TYPES for name in types)
        else "string"
    )
