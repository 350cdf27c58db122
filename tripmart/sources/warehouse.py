"""The layered warehouse: a directory of stored tables and the catalog schemas that expose them."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import sql
from tripmart.session import run_in_parallel, make_temp_path
from tripmart.sources.files import Folder, escape_glob
from tripmart.sources.tables import StoredTable, get_parquet_relation

_IDENTIFIER_REGEX = r"[a-z][a-z0-9_]*"


class Warehouse:
    """Tables and views addressed as ``<layer>.<name>``, such as ``final.daily_summary``.

    That table is stored in ``<root>/final/daily_summary``, and SQL users find it in the catalog as
    ``<prefix>_final.daily_summary``. A layer is created when it is first used.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "trips"):
        if not re.fullmatch(_IDENTIFIER_REGEX, prefix):
            raise ValueError(
                f"The catalog prefix must be a lower-case identifier: {prefix!r}."
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self._created_layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared temporary directory."""
        root = make_temp_path(spark, "scratch")
        return cls(spark, root, prefix=root.rsplit("/", 1)[1])

    def catalog_name(self, table_id: str) -> str:
        """Return the qualified catalog name for ``table_id``."""
        if not re.fullmatch(rf"{_IDENTIFIER_REGEX}\.{_IDENTIFIER_REGEX}", table_id):
            raise ValueError(
                f"Expected <layer>.<name> in lower case, got {table_id!r}."
            )
        return f"{self.prefix}_{table_id}"

    def location(self, table_id: str) -> str:
        """Return the storage path for ``table_id``."""
        return self.root.child(table_id.replace(".", "/"))

    def create_layer(self, layer: str) -> None:
        """Create a layer's catalog schema if it does not exist."""
        if layer not in self._created_layers:
            name = sql.identifier(f"{self.prefix}_{layer}")
            path = self.root.child(layer)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql.literal(path)}"
            )
            self._created_layers.add(layer)

    def table(self, table_id: str) -> StoredTable:
        """Return a handle to the table, whether or not it has been written."""
        return StoredTable(self.spark, self.location(table_id), self._prepare(table_id))

    def publish_table(self, table_id: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the committed data. Readers see old rows until commit."""
        return self.table(table_id).replace(df)

    def publish_tables(
        self, layer: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and publish independent tables of one layer in parallel."""

        def publish(name: str) -> DataFrame:
            return self.publish_table(f"{layer}.{name}", builders[name]())

        return run_in_parallel(self.spark, publish, builders)

    def publish_view(self, table_id: str, query: str) -> None:
        """Create or replace a view that evaluates ``query`` on each read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._prepare(table_id)} AS {query}")

    def attach(self, table_id: str, path: str) -> None:
        """Expose external Parquet data as a view without copying it."""
        self.publish_view(
            table_id, f"SELECT * FROM {get_parquet_relation(escape_glob(path))}"
        )

    def has(self, table_id: str) -> bool:
        """Return whether ``table_id`` exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(table_id))

    def read(self, table_id: str) -> DataFrame:
        """Read the current contents of a table or view through the catalog."""
        return self.spark.table(self.catalog_name(table_id))

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return all committed tables under the root, keyed by ``<layer>.<name>``."""
        table_ids = [
            f"{layer}.{name}"
            for layer in self.root.names()
            for name in self.root.names(f"{layer}/*")
            if self.root.last_name(f"{layer}/{name}/versions/*.json")
        ]
        return {table_id: self.table(table_id) for table_id in table_ids}

    def register_tables(self) -> None:
        """Register stored tables missing from the catalog (all of them if there is no metastore).

        Registered tables are skipped because their writers may be updating them concurrently.
        """
        tables = self.stored_tables()
        unregistered = [table_id for table_id in tables if not self.has(table_id)]
        run_in_parallel(
            self.spark, lambda table_id: tables[table_id].register(), unregistered
        )

    def _prepare(self, table_id: str) -> str:
        """Ensure the table's layer exists and return the table's catalog name."""
        name = self.catalog_name(table_id)
        self.create_layer(table_id.partition(".")[0])
        return name
