"""Shared helpers for document operators: text sanitising, row keys and Arrow batch processing."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.operators.frames import broadcast_if_small

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def sanitised_text(col_name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(_null_to_empty(col_name))


def row_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Duplicate rows share a key."""
    return struct(col("doc_id"), xxhash64(_null_to_empty("text")).alias("text_hash"))


def filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``"semi"`` or ``"anti"`` join on a materialised table's ``key``."""
    key_col = temp_column_name()
    lookup_df = broadcast_if_small(keys_df.select(col("key").alias(key_col)))
    return docs.join(lookup_df, row_key() == col(key_col), how)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    input_col: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each batch of texts.

    Only the text column, or ``input_col`` if given, is serialised to the Python workers. Existing
    columns with the same names are replaced.
    """
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def batch_udf(values: pa.Array) -> pa.Array:
        return _finalise_batch(batch_fn(values), arrow_schema).to_struct_array()

    temp_col = temp_column_name()
    # Wrap the UDF in a generator so downstream filters on the new columns cannot re-evaluate it.
    result = explode(
        array(batch_udf(sanitised_text() if input_col is None else input_col))
    )
    return (
        df.withColumn(temp_col, result)
        .drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _finalise_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def _null_to_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def _finalise_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch and release unused memory, which reused workers would else retain."""
    batch = pa.record_batch(list(columns), schema=schema)
    pa.default_memory_pool().release_unused()
    return batch


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. A task needs about 30x that size in memory."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
