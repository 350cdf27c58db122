"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place leaves it empty if the job fails. Instead, each write goes to a new
directory and is then committed by adding a small JSON file that lists the table's directories. The
commit file also stores the writer's progress, such as the files loaded so far, so a restarted job
neither loses nor duplicates rows. Each table supports one writer at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from tripmart.functions.sql import identifier
from tripmart.operators.frames import gathered_by
from tripmart.sources.files import Folder, escape_glob

TARGET_FILE_BYTES = 128 * 1024 * 1024

_PARTITION_COLUMN = "table_part"

# Directories written and committed by this process, keyed by table. Only these are ever deleted.
_owned_dirs: dict[str, set[str]] = defaultdict(set)

PartitionDirs = dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 is the table before its first write.

    ``parts`` maps each partition to its directories. An unpartitioned table uses the single key "".
    The table has been append-only since version ``grown_since``. ``added_by`` maps each write
    directory to the first and last version whose rows it contains.
    """

    number: int = 0
    schema: dict | None = None
    parts: PartitionDirs = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    grown_since: int = 0
    added_by: dict[str, list[int]] = field(default_factory=dict)

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the directories of the given partitions, or of all partitions by default."""
        partitions = self.parts if parts is None else parts
        return [
            path for partition in partitions for path in self.parts.get(partition, [])
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is already committed, assuming increasing batch IDs."""
        return "batch" in self.progress and batch_id <= self.progress["batch"]

    def span(self, path: str) -> list[int]:
        """Return the first and last version whose rows a directory contains."""
        return self.added_by.get(_get_write_dir(path), [0, 0])

    def emptied(self) -> "Version":
        """Return a copy with no rows or progress, for use as the base of an overwrite."""
        return Version(self.number, self.schema, grown_since=self.number + 1)

    def added_after(self, number: int) -> "Version | None":
        """Return a snapshot of only the rows appended after version ``number``.

        Returns None if rows have since been removed, or if compaction merged older and newer rows.
        """
        is_merged = any(
            first <= number < last for first, last in self.added_by.values()
        )
        if is_merged or not self.grown_since <= number <= self.number:
            return None
        return self.without(
            {path for path in self.folders() if self.span(path)[0] <= number}
        )

    def without(self, excluded_dirs: Collection[str]) -> "Version":
        """Return a copy of this version that excludes the given directories."""
        parts = {
            name: [d for d in dirs if d not in excluded_dirs]
            for name, dirs in self.parts.items()
        }
        return replace(self, parts={name: dirs for name, dirs in parts.items() if dirs})


def get_parquet_relation(pattern: str) -> str:
    """Return a SQL table reference for the Parquet files matching ``pattern``."""
    return f"parquet.{identifier(pattern)}"


class StoredTable:
    """A versioned table stored at ``location``, optionally exposed as a catalog view."""

    def __init__(
        self, spark: SparkSession, location: str, catalog_name: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.catalog_name = catalog_name
        self._data = Folder(spark, f"{location}/data")
        self._versions = Folder(spark, f"{location}/versions")

    def current(self) -> Version:
        """Return the latest committed version."""
        # Version numbers are contiguous, so exponential search finds the latest in a few lookups.
        upper = 1
        while not self._lacks_version(upper):
            upper *= 2
        upper = bisect_left(range(upper), True, upper // 2 + 1, key=self._lacks_version)
        return self.version(upper - 1) if upper > 1 else Version()

    def version(self, number: int) -> Version:
        """Load a version by number. Its data is readable while its directories are retained."""
        return Version(
            **json.loads(self._versions.read_text(_format_commit_filename(number)))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return not self._lacks_version(1)

    def kept_versions(self) -> range:
        """Return the version numbers that have not expired."""
        marker = self._versions.last_name("*.oldest") or "1"
        return range(int(marker.removesuffix(".oldest")), self.current().number + 1)

    def changes(self) -> DataFrame:
        """Return a streaming DataFrame with one row per commit."""
        return self.spark.readStream.text(f"{escape_glob(self._versions.path)}/*.json")

    def read(
        self, version: Version | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, the latest by default. Later writes do not affect the result."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published in {self.location}.")
        paths = [escape_glob(self._data.child(path)) for path in version.folders(parts)]
        if not paths:
            return self.spark.sql(_build_empty_query(version))
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists; otherwise refresh the catalog view."""
        if self.exists():
            self.register()
        else:
            self.clear(schema)

    def clear(self, schema: StructType) -> None:
        """Commit an empty version and reset the writer's progress."""
        self._publish(self.current().emptied(), schema, {}, {})

    def replace(
        self,
        df: DataFrame,
        base: Version | None = None,
        progress: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the entire table and return the committed data."""
        base = (base or self.current()).emptied()
        return self.read(
            self._publish(base, df.schema, self._write(df), progress or {})
        )

    def append(
        self,
        df: DataFrame,
        base: Version,
        progress: Mapping,
        partition_col: Column | None = None,
        replacing: Collection[str] = (),
    ) -> Version:
        """Append rows on top of ``base``, the version the caller used to identify new data.

        ``partition_col`` must produce a non-null, path-safe value for each row, such as its month.
        Partitions listed in ``replacing`` are overwritten; the others are not rewritten.
        """
        if replaced_dirs := set(base.folders(replacing)):
            base = replace(base.without(replaced_dirs), grown_since=base.number + 1)
        return self._publish(base, df.schema, self._write(df, partition_col), progress)

    def record(self, base: Version, progress: Mapping) -> Version:
        """Commit new progress metadata without changing the data in ``base``."""
        return self._publish(base, StructType.fromJson(base.schema), {}, progress)

    def register(self, version: Version | None = None) -> None:
        """Point the table's catalog view, if any, at ``version`` (the latest by default)."""
        if self.catalog_name is None:
            return
        version = version or self.current()
        pattern = f"{escape_glob(self._data.path)}/{_build_dir_glob(version.folders())}"
        query = (
            f"SELECT * FROM {get_parquet_relation(pattern)}"
            if version.parts
            else _build_empty_query(version)
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name} AS {query}")

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, up_to: int | None = None
    ) -> Version:
        """Compact the small files left by appends in each partition and commit the result.

        Rows added after version ``up_to`` are not rewritten.
        """
        base, candidates = self.current(), {}
        for dirs in base.parts.values():
            eligible_dirs = [
                path for path in dirs if up_to is None or base.span(path)[1] <= up_to
            ]
            candidates |= self._worth_merging(eligible_dirs, file_bytes)
        if not candidates:
            return base
        df = self.read(replace(base, parts={"": list(candidates)}))
        if "" in base.parts:
            new_dirs = self._write(
                df.coalesce(math.ceil(sum(candidates.values()) / file_bytes))
            )
        else:
            partition_value = regexp_extract(
                "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
            )
            partition_col = col(_PARTITION_COLUMN)
            new_dirs = self._write(
                gathered_by(
                    df.withColumn(_PARTITION_COLUMN, partition_value), partition_col
                ),
                partition_col,
            )
        version_numbers = [number for path in candidates for number in base.span(path)]
        version_range = [min(version_numbers), max(version_numbers)]
        return self._publish(
            base.without(candidates), df.schema, new_dirs, base.progress, version_range
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions. Readers of retained versions are unaffected.

        Unreferenced directories are deleted only if this process wrote them. The rest are returned,
        because only the storage owner can confirm that they belong to the table.
        """
        if keep < 1:
            raise ValueError(f"The current version must be kept, got {keep}.")
        retained_versions = self.kept_versions()
        if len(retained_versions) > keep:
            # An interrupted writer may have left the view pointing at an older version.
            self.register()
            self._versions.create_text(f"{retained_versions[-keep]:012d}.oldest", "")
        owned_dirs = _owned_dirs[self._data.path]
        for name in owned_dirs - self._needed_writes(keep):
            self._data.remove(name)
            owned_dirs.remove(name)
        return self.unused_folders(keep)

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List directories not referenced by the latest ``keep`` versions.

        These may be superseded, orphaned or still being written.
        """
        referenced = self._needed_writes(keep)
        return [
            self._data.child(name)
            for name in self._data.names()
            if name not in referenced
        ]

    def stored_files(self) -> list[str]:
        """List all data files in storage, regardless of version."""
        return [
            path for name in self._data.names() for path in self._data.data_files(name)
        ]

    def _lacks_version(self, number: int) -> bool:
        return not self._versions.has(_format_commit_filename(number))

    def _needed_writes(self, keep: int) -> set[str]:
        versions = map(self.version, self.kept_versions()[-keep:])
        return {
            _get_write_dir(path) for version in versions for path in version.folders()
        }

    def _worth_merging(self, dirs: list[str], file_bytes: int) -> dict[str, int]:
        """Return the size in bytes of each compaction candidate, if there are at least two.

        A directory is a candidate if its average file size is below half of ``file_bytes``.
        """
        sizes_by_dir = {path: self._data.data_files(path).values() for path in dirs}
        threshold = file_bytes / 2
        candidates = {
            path: sum(sizes)
            for path, sizes in sizes_by_dir.items()
            if sum(sizes) < len(sizes) * threshold
        }
        return candidates if len(candidates) > 1 else {}

    def _write(
        self, df: DataFrame, partition_col: Column | None = None
    ) -> PartitionDirs:
        write_dir = uuid.uuid4().hex
        if partition_col is None:
            df.write.parquet(self._data.child(write_dir))
            return {"": [write_dir]}
        writer = df.withColumn(_PARTITION_COLUMN, partition_col).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(self._data.child(write_dir))
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{write_dir}/{name}"]
            for name in self._data.names(f"{write_dir}/{_PARTITION_COLUMN}=*")
        }

    def _publish(
        self,
        base: Version,
        schema: StructType,
        new_dirs: PartitionDirs,
        progress: Mapping,
        version_range: list[int] | None = None,
    ) -> Version:
        """Commit ``base`` plus ``new_dirs`` as the next version, failing on a write conflict."""
        number = base.number + 1
        parts = base.parts | {
            name: base.folders([name]) + dirs for name, dirs in new_dirs.items()
        }
        write_dirs = {
            _get_write_dir(path) for dirs in new_dirs.values() for path in dirs
        }
        added_by = {_get_write_dir(path): base.span(path) for path in base.folders()}
        added_by |= dict.fromkeys(write_dirs, version_range or [number, number])
        fields = schema.jsonValue(), parts, dict(progress), base.grown_since, added_by
        version = Version(number, *fields)
        self._versions.create_text(
            _format_commit_filename(number), json.dumps(asdict(version))
        )
        _owned_dirs[self._data.path] |= write_dirs
        self.register(version)
        return version


def _get_write_dir(partition_dir: str) -> str:
    """Return the top-level write directory for a partition directory."""
    return partition_dir.partition("/")[0]


def _format_commit_filename(number: int) -> str:
    return f"{number:012d}.json"


def _build_dir_glob(dirs: list[str]) -> str:
    return dirs[0] if len(dirs) == 1 else "{" + ",".join(dirs) + "}"


def _build_empty_query(version: Version) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {identifier(column.name)}"
        for column in StructType.fromJson(version.schema)
    )
    return f"SELECT {columns} WHERE false"
