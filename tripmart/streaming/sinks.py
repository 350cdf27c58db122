"""Start streaming queries and write their micro-batches idempotently."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmart.operators.frames import null_safe_anti_join
from tripmart.sources.files import Folder
from tripmart.sources.tables import StoredTable

ROWS_PER_WRITER = 250_000


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return the table contents. Raise if it failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    schema: StructType,
    interval: str | None,
    output_mode: str = "append",
) -> RunningStream:
    """Start a query that calls ``write_batch`` per micro-batch, creating ``table`` if needed."""
    table.create_if_absent(schema)
    checkpoint_dir = Folder(table.spark, f"{table.location}/checkpoint")
    if table.current().has_batch(0) and not checkpoint_dir.names():
        # Batch IDs would restart from zero, so new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{checkpoint_dir.path} is gone. Stream into a new table instead."
        )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start(writer, table, checkpoint_dir.path, interval)


def start(
    writer: DataStreamWriter,
    table: StoredTable,
    checkpoint_path: str,
    interval: str | None,
) -> RunningStream:
    """Start a query triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    return RunningStream(query, table)


def append_exactly_once(
    stream_df: DataFrame, table: StoredTable, interval: str | None
) -> RunningStream:
    """Append a stream to ``table``, committing each batch with its ID so replays are skipped."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.current()
        if not base.has_batch(batch_id):
            table.append(batch_df, base, {"batch": batch_id})

    return start_foreach_batch(
        stream_df, append_batch, table, stream_df.schema, interval
    )


def upsert_aggregate(
    stream_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    partition_col: Column,
    interval: str | None,
) -> RunningStream:
    """Upsert a streaming aggregate into ``table``, rewriting only the affected partitions.

    Each micro-batch contains the full updated totals for its keys, so the upsert is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        base = table.current()
        with _cache_batch(updates_df):
            affected_partitions = count_rows_per_partition(updates_df, partition_col)
            merged_df, estimated_rows = updates_df, sum(affected_partitions.values())
            if base.folders(affected_partitions):
                existing_df = table.read(base, affected_partitions)
                merged_df = updates_df.unionByName(
                    null_safe_anti_join(existing_df, updates_df, keys)
                )
                estimated_rows += existing_df.count()
            # Without a repartition, every state partition would write a file per table partition.
            output_df = merged_df.repartitionByRange(
                estimated_rows // ROWS_PER_WRITER + 1, partition_col, *keys
            )
            table.append(
                output_df,
                base,
                {"batch": batch_id},
                partition_col,
                replacing=affected_partitions,
            )

    return start_foreach_batch(
        stream_df, upsert_batch, table, stream_df.schema, interval, output_mode="update"
    )


def count_rows_per_partition(df: DataFrame, partition_col: Column) -> dict[str, int]:
    """Count the rows of ``df`` per table partition. All jobs partition by calendar period."""
    return dict(df.groupBy(partition_col.cast("string")).count().collect())


@contextmanager
def _cache_batch(batch_df: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse within the context. Lost blocks are recomputed."""
    batch_df.persist()
    try:
        yield
    finally:
        batch_df.unpersist()
