"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    equal_null,
    octet_length,
    posexplode,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tripmart.functions.columns import ColumnOrName, all_of

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def stack_columns(
    df: DataFrame, value_cols: Iterable[ColumnOrName], *keep: str
) -> DataFrame:
    """Unpivot ``value_cols`` into a ``value`` column, with a zero-based index in ``measure_no``.

    Unlike ``unpivot``, this does not store column names in the rows, which keeps grouping cheap.
    """
    return df.select(*keep, posexplode(array(*value_cols)).alias("measure_no", "value"))


def rank_rows(
    df: DataFrame, *order_by: ColumnOrName, top: int | None = None
) -> DataFrame:
    """Prepend a 1-based ``position`` to the ``top`` rows. Omit ``top`` only for small inputs."""
    if top is not None:
        df = df.orderBy(*order_by).limit(top)
    return df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join ``rows`` with ``other_df`` on ``keys``, using null-safe equality."""
    return rows.alias("own").join(
        other_df.alias("other"), _null_safe_join_condition(keys), "left_anti"
    )


def gathered_by(rows: DataFrame, key: Column) -> DataFrame:
    """Rebalance rows by ``key`` before a write. AQE splits skewed partitions."""
    return (
        rows.withColumn("gathered_by", key)
        .hint("rebalance", "gathered_by")
        .drop("gathered_by")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated hash table size of ``df`` is within ``BROADCAST_LIMIT_BYTES``.

    Supports strings, fixed-width types and structs of fixed-width types.
    Estimating the size triggers a scan, so pass a stored or checkpointed DataFrame.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    row_count, *string_bytes = df.agg(
        count("*"), *(F.sum(octet_length(c)) for c in string_cols)
    ).first()
    row_bytes = _BYTES_PER_ROW + sum(
        _estimate_fixed_bytes(field.dataType) for field in df.schema
    )
    return (
        row_count * row_bytes + sum(filter(None, string_bytes)) <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``fits_broadcast``.

    Larger DataFrames fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_fixed_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return _BYTES_PER_ROW + sum(
            _estimate_fixed_bytes(field.dataType) for field in data_type
        )
    return _BYTES_PER_FIELD


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return all_of(equal_null(f"own.{key}", f"other.{key}") for key in keys)
