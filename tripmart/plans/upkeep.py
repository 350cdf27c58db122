"""Maintenance job: compact small files and expire old table versions."""

from collections.abc import Mapping

from tripmart.plans.incremental import RAW_VERSION_KEY
from tripmart.plans.layers import LAYERS
from tripmart.session import run_in_parallel
from tripmart.sources.warehouse import Warehouse

DEFAULT_RETAINED_VERSIONS = 2


def run_maintenance(
    warehouse: Warehouse,
    keep: int = DEFAULT_RETAINED_VERSIONS,
    keep_by_table: Mapping[str, int] | None = None,
) -> list[str]:
    """Compact every table and retain its latest versions. No other job may write concurrently.

    ``keep_by_table`` overrides ``keep`` per table address. Table contents are unchanged, and the
    job is safe to interrupt and rerun. Returns the folders that ``StoredTable.expire`` leaves for
    the caller to delete.
    """
    tables = warehouse.stored_tables()
    raw = LAYERS["raw"].address
    raw_versions = (
        table.current().progress.get(RAW_VERSION_KEY) for table in tables.values()
    )
    processed_versions = [v for v in raw_versions if v is not None]

    def compact_and_expire(address: str) -> list[str]:
        table = tables[address]
        current = tables[address].current()
        # Exclude unprocessed raw rows from compaction, or downstream tables would need a rebuild.
        lagging_versions = [
            v for v in processed_versions if address == raw and current.added_after(v)
        ]
        table.compact(up_to=min(lagging_versions, default=None))
        return table.expire((keep_by_table or {}).get(address, keep))

    folders_to_delete = run_in_parallel(warehouse.spark, compact_and_expire, tables)
    return [folder for folders in folders_to_delete.values() for folder in folders]
