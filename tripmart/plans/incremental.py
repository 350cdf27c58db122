"""Incremental updates for the metrics table and the daily mart.

Each downstream table records the last raw version it processed. Its backlog consists of the folders
added by later versions, regardless of the rows' source files, timestamps or pickup dates, so
finding it does not require reading previously processed raw rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.operators.marts import DAILY_MEASURES, daily_from_totals
from tripmart.operators.metrics import metrics_from_raw
from tripmart.operators.totals import roll_up, trip_totals
from tripmart.sources.tables import StoredTable, Version

# Totals stored alongside the merged mart's published columns so its averages can be recomputed.
STORED_TOTAL_COLUMNS = ("total_distance", "total_tips")

# Key in a table's progress metadata for the last raw version it processed.
RAW_VERSION_KEY = "raw_version"


@dataclass(frozen=True)
class Backlog:
    """Unprocessed data (``missing``) in raw version ``source``, to add to ``table`` at ``base``."""

    table: StoredTable
    base: Version
    raw: StoredTable
    source: Version
    missing: Version
    rules: CleaningRules
    run_no: int

    @property
    def rows(self) -> DataFrame:
        """The raw rows not yet processed into the table."""
        return self.raw.read(self.missing)

    @property
    def all_rows(self) -> DataFrame:
        """All raw rows in the source version, including those already processed."""
        return self.raw.read(self.source)

    @property
    def is_empty(self) -> bool:
        """Whether the table's data is already up to date."""
        return bool(self.base.progress) and not self.missing.folders()

    @property
    def progress(self) -> dict:
        """The progress metadata to commit with the new rows."""
        rules = self.rules.as_record()
        return {
            RAW_VERSION_KEY: self.source.number,
            "rules": rules,
            "run_no": self.run_no,
        }


def find_backlog(
    table: StoredTable, raw: StoredTable, rules: CleaningRules = DEFAULT_RULES
) -> Backlog:
    """Find the data in ``raw`` that has not been processed into ``table``.

    Falls back to a full rebuild from an empty base when appending would be incorrect: after a raw
    table reset, a rule change, or a write by another job.
    """
    base, source = table.current(), raw.current()
    run_no = base.progress.get("run_no", 0) + 1
    missing = None
    if base.progress.get("rules") == rules.as_record():
        missing = source.added_after(base.progress[RAW_VERSION_KEY])
    if missing is None:
        base, missing = base.emptied(), source
    return Backlog(table, base, raw, source, missing, rules, run_no)


def append_new_loads(
    table: StoredTable, raw: StoredTable, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Append trip metrics for unprocessed ``raw`` rows to ``table`` and return the full table."""
    return append_metrics(find_backlog(table, raw, rules))


def append_metrics(backlog: Backlog, **metadata) -> DataFrame:
    """Append a backlog's metrics tagged with ``run_no``, storing ``metadata`` with the progress."""
    table = backlog.table
    base = backlog.base
    progress = backlog.progress | metadata
    if backlog.is_empty:
        return table.read(table.record(base, progress))
    df = metrics_from_raw(backlog.rows, backlog.rules).withColumn(
        "run_no", lit(backlog.run_no)
    )
    return table.read(table.append(df, base, progress))


def merge_days(backlog: Backlog) -> None:
    """Upsert a backlog into the daily mart, as ``merge_daily_summary`` does for a batch."""
    metrics = metrics_from_raw(backlog.rows, backlog.rules)
    _upsert_daily_totals(
        backlog.table, backlog.base, metrics, backlog.run_no, backlog.progress
    )


def merge_daily_summary(
    table: StoredTable,
    raw_batch: DataFrame,
    batch_id: int,
    rules: CleaningRules = DEFAULT_RULES,
) -> bool:
    """Upsert a batch of raw rows into the daily mart and return whether the batch was new.

    New days are inserted, and days with late-arriving trips are updated from stored totals without
    rereading earlier trips. Batch IDs must increase; otherwise the batch is skipped as a replay.
    """
    base = table.current()
    if base.number and "batch" not in base.progress:
        raise ValueError(
            f"{table.location} was rebuilt, so adding batches would double trips."
        )
    if base.has_batch(batch_id):
        return False
    _upsert_daily_totals(
        table, base, metrics_from_raw(raw_batch, rules), batch_id, {"batch": batch_id}
    )
    return True


def _upsert_daily_totals(
    table: StoredTable,
    base: Version,
    metrics: DataFrame,
    batch_id: int,
    progress: Mapping,
) -> None:
    totals = trip_totals(metrics, "trip_date", only=DAILY_MEASURES)
    totals = totals.withColumn("last_batch", lit(batch_id))
    if base.folders():
        combined = totals.unionByName(table.read(base).select(*totals.columns))
        totals = roll_up(
            combined, "trip_date", also=[F.max("last_batch").alias("last_batch")]
        )
    table.replace(
        daily_from_totals(totals, "last_batch", *STORED_TOTAL_COLUMNS), base, progress
    )
