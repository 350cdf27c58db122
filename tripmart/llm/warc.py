"""Spark data source for web archives, registered as ``format("warc")``.

The reader packs files into partitions by size. Predicates on header columns are pushed down: a
record's headers are parsed first, and its block is decoded only if they match and the schema
includes a column derived from it. The writer takes header columns and a binary ``block``.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tripmart.llm.storage import resolve_filesystem
from tripmart.llm.warc_records import RecordContent, serialize_record, read_records

# Maps columns to standard WARC headers. Other header columns map to the header of the same name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
OTHER_COLUMNS = {
    "path": "string",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

PARTITION_BYTES = 128 * 1024 * 1024

_BUFFER_BYTES = 4 * 1024 * 1024
_BYTES_PER_ROW = 1024
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}


def register(spark: SparkSession) -> None:
    """Register the WARC format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Writes resolve the format in the current thread's active session, which may differ from the
    # DataFrame's session. A new thread has no active session.
    if SparkSession.getActiveSession() is None:
        jvm_session_class = getattr(
            spark._jvm, "org.apache.spark.sql.classic.SparkSession"
        )
        jvm_session_class.setActiveSession(spark._jsparkSession)
    for session in (spark, SparkSession.active()):
        session.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read one row per record matching ``where`` from an archive, or recursively from a folder.

    Header predicates in ``where`` are pushed down and evaluated before a block is decoded.
    Filtering the returned DataFrame gives the same rows, but only after decoding.

    Spark does not prune columns for Python data sources, so pass ``columns`` to skip decoding the
    rest. A non-standard column, such as ``warc_ip_address``, maps to the header of that name.
    Missing headers are null. A folder with no archives gives no rows; a corrupt file fails the
    read. A payload that would decompress beyond ``MAX_INFLATED_BYTES`` is returned in full but
    still compressed.
    """
    register(spark)
    schema = _build_schema(columns) if columns else None
    parallelism = spark.sparkContext.defaultParallelism
    records_df = spark.read.load(
        path, "warc", schema, minPartitions=parallelism, pushFilters=True
    )
    # The generator blocks pushdown of downstream filters, so every scan pushes the same ones.
    return records_df.where(where).select(inline(array(struct("*"))))


def write_warc(records_df: DataFrame, folder: str) -> None:
    """Append one WARC record per row to a folder of archives. Null headers are omitted."""
    register(records_df.sparkSession)
    records_df.write.format("warc").mode("append").save(folder)


class WarcSource(datasource.DataSource):
    """WARC source with options ``partitionBytes`` (also the output file size), ``minPartitions``.

    ``pushFilters`` enables pushdown of header predicates. Spark shares one reader across all scans
    of a loaded DataFrame, using the filters of the most recently planned scan. Enable it only if
    all scans have the same filters, which ``read_warc`` guarantees.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema([*HEADERS, *OTHER_COLUMNS])

    def reader(self, schema: StructType) -> "WarcReader":
        _require_string_columns(schema, OTHER_COLUMNS)
        min_partitions = int(self.options.get("minPartitions", 1))
        pushdown = self.options.get("pushFilters", "false").lower() == "true"
        return WarcReader(
            self.options["path"],
            schema,
            self._partition_bytes(),
            min_partitions,
            pushdown,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never replaced. Append, or write to a new folder."
            )
        _require_string_columns(schema, ["block"])
        return WarcWriter(self.options["path"], self._partition_bytes())

    def _partition_bytes(self) -> int:
        return int(self.options.get("partitionBytes", PARTITION_BYTES))


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Reads files without splitting them, since record boundaries cannot be located mid-file."""

    path: str
    columns: StructType
    partition_bytes: int = PARTITION_BYTES
    min_partitions: int = 1
    takes_filters: bool = True
    filters: list[datasource.Filter] = field(default_factory=list)

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = [
            f for f in filters if self.takes_filters and _is_header_filter(f)
        ]
        return [f for f in filters if f not in self.filters]

    def partitions(self) -> list[datasource.InputPartition]:
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        target_bytes = min(
            self.partition_bytes, sum(f.size for f in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for file in files:
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.columns)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += _BYTES_PER_ROW + len(row.get("payload") or b"")
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list:
        file_system, root = resolve_filesystem(self.path)
        if (root_info := file_system.get_file_info(root)).type == FileType.File:
            return [root_info]
        return [
            file
            for file in file_system.get_file_info(FileSelector(root, recursive=True))
            if file.type == FileType.File
            and file.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        cols = self.columns.names
        header_keys = {
            c: _get_header_name(c).lower() for c in cols if c not in OTHER_COLUMNS
        }
        needs_block = not set(cols).isdisjoint(RecordContent._fields)
        try:
            with resolve_filesystem(self.path)[0].open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, _BUFFER_BYTES)):
                    if all(_evaluate_filter(f, record.headers) for f in self.filters):
                        row = {
                            c: record.headers.get(key) for c, key in header_keys.items()
                        }
                        if needs_block:
                            row |= record.content("payload" in cols)._asdict()
                        yield row | {"path": path, "headers": record.headers}
        except (ValueError, EOFError, zlib.error) as exc:
            raise ValueError(f"{path} is damaged: {exc}") from exc


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes staging files that readers ignore. Commit renames those from successful attempts."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, folder = resolve_filesystem(self.path)
        file_system.create_dir(folder)
        members = chain.from_iterable(map(_encode_gzip_members, iterator))
        paths = []
        for first_member in members:
            paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz.open")
            with file_system.open_output_stream(paths[-1], None, _BUFFER_BYTES) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, folder = resolve_filesystem(self.path)
        file_system.create_dir(folder)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(path, path.removesuffix(".open"))


def _encode_gzip_members(batch: pa.RecordBatch) -> Iterator[bytes]:
    header_names = {name: _get_header_name(name) for name in batch.schema.names}
    for row in batch.to_pylist():
        block = row.pop("block", None) or b""
        headers = (
            (header_names[name], value)
            for name, value in row.items()
            if value is not None
        )
        yield serialize_record(headers, block)


def _get_header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {OTHER_COLUMNS.get(name, 'string')}" for name in columns
    )


def _require_string_columns(schema: StructType, exclude: Sequence[str]) -> None:
    for column in schema:
        if column.name not in exclude and column.dataType != StringType():
            raise ValueError(
                f"The column {column.name} stands for a header and must be a string."
            )


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and predicate.attribute[0] not in OTHER_COLUMNS


def _evaluate_filter(
    predicate: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparing a missing header gives None."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = headers.get(_get_header_name(predicate.attribute[0]).lower())
    if type(predicate) not in _COMPARISONS:
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
