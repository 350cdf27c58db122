"""Validation rules and the staging projection that turn raw rows into clean trips.

Cleaning is one filter and one projection, with no shuffle or deduplication. Both are written in SQL
so that batch DataFrames, streams and the staging view in the catalog can share them.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from tripmart import codes
from tripmart.functions import sql
from tripmart.functions.numbers import is_non_negative, is_positive
from tripmart.schemas import (
    DROPOFF_COLUMN,
    LINEAGE_SCHEMA,
    PICKUP_COLUMN,
    SOURCE_COLUMNS,
)

# Maps raw column names to staging names, where they differ.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

PICKUP_BEFORE_DROPOFF = f"{PICKUP_COLUMN} < {DROPOFF_COLUMN}"
HAS_ZONES = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"

_PERIOD = ("period_start", "period_end")
_IMPUTED_PASSENGER_COUNT = "coalesce(nullif(passenger_count, 0), 1)"
_LABEL_EXPRESSIONS = {
    "vendor_libelle": sql.code_label("vendorid", codes.VENDORS, codes.OTHER_VENDOR),
    "rate_code_libelle": sql.code_label(
        "ratecodeid", codes.RATE_CODES, codes.OTHER_RATE_CODE
    ),
    "payment_libelle": sql.code_label(
        "payment_type", codes.PAYMENT_TYPES, codes.OTHER_PAYMENT_TYPE
    ),
}


@dataclass(frozen=True)
class CleaningRules:
    """Validation thresholds for raw trips. Both distance bounds are exclusive.

    ``max_mph`` enables the speed filter. Speed is a derived metric, so the filter drops trips from
    the metrics table and does not affect staging.
    """

    min_miles: float = 0
    max_miles: float = 100
    max_minutes: int = 300
    period_start: datetime = datetime(2024, 1, 1)
    period_end: datetime = datetime(2026, 1, 1)
    max_mph: float | None = None

    @classmethod
    def from_record(cls, record: Mapping) -> "CleaningRules":
        """Deserialize rules from the output of ``as_record``."""
        return cls(
            **{
                **record,
                **{name: datetime.fromisoformat(record[name]) for name in _PERIOD},
            }
        )

    def as_record(self) -> dict:
        """Return the rules as a JSON-serializable dict."""
        return asdict(self) | {
            name: getattr(self, name).isoformat() for name in _PERIOD
        }

    def by_name(self) -> dict[str, str]:
        """Map rule names to SQL predicates on raw rows. A null result counts as a failure."""
        rate_codes = ", ".join(map(str, codes.RATE_CODES))
        start = sql.literal(self.period_start)
        end = sql.literal(self.period_end)
        return {
            "amounts": "fare_amount > 0 AND total_amount > 0 AND tip_amount >= 0",
            "distance": f"trip_distance > {self.min_miles} AND trip_distance < {self.max_miles}",
            "chronology": PICKUP_BEFORE_DROPOFF,
            # Fast path: the much cheaper first condition implies the second and covers most trips.
            "duration": (
                f"unix_timestamp({DROPOFF_COLUMN}) - unix_timestamp({PICKUP_COLUMN}) < {60 * self.max_minutes} "
                f"OR {sql.boundary_diff('MINUTE', PICKUP_COLUMN, DROPOFF_COLUMN)} <= {self.max_minutes}"
            ),
            "rate_code": f"ratecodeid IS NULL OR ratecodeid IN ({rate_codes})",
            "zones": HAS_ZONES,
            "period": f"{PICKUP_COLUMN} >= {start} AND {PICKUP_COLUMN} < {end}",
        }

    def predicate(self, *names: str) -> str:
        """Combine the named rules (all by default) into one SQL predicate."""
        predicates = self.by_name()
        return " AND ".join(f"({predicates[name]})" for name in names or predicates)

    def passes(self, *names: str) -> Column:
        """Return a non-null flag for whether a raw row passes the named rules (all by default)."""
        return F.expr(f"({self.predicate(*names)}) IS TRUE")


DEFAULT_RULES = CleaningRules()


def filter_valid_rows(
    raw: DataFrame, *names: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter raw rows to those that pass the named rules (all by default)."""
    return raw.filter(rules.predicate(*names))


def to_staging(raw: DataFrame, **also: str) -> DataFrame:
    """Rename raw columns, impute null or zero passenger counts as 1, and add code labels.

    ``also`` maps extra column names to SQL expressions over the raw columns.
    """
    return raw.selectExpr(
        *_staging_columns(), *(f"({also[name]}) AS {name}" for name in also)
    )


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid trips in the staging schema. Also supports streaming DataFrames."""
    return to_staging(filter_valid_rows(raw, rules=rules))


def clean_trips_view(raw_relation: str, rules: CleaningRules = DEFAULT_RULES) -> str:
    """Return a SQL view definition equivalent to ``clean_trips`` over ``raw_relation``."""
    return f"SELECT {', '.join(_staging_columns())} FROM {raw_relation} WHERE {rules.predicate()}"


def rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return exactly the rows that cleaning drops, listing every failed rule in ``reasons``."""
    failed_rules = [when(~rules.passes(name), name) for name in rules.by_name()]
    return raw.filter(~rules.passes()).withColumn(
        "reasons", concat_ws(",", *failed_rules)
    )


def passes_strict_filter() -> Column:
    """Return the stricter profiling predicate. It is NaN-safe, so it also works on landed files.

    It requires passengers and at least 0.1 miles, but does not limit duration, rate code or year.
    """
    return (
        is_positive("fare_amount")
        & is_positive("total_amount")
        & is_non_negative("tip_amount")
        & is_positive("passenger_count")
        & col("trip_distance").between(0.1, 100)
        & F.expr(f"{PICKUP_BEFORE_DROPOFF} AND {HAS_ZONES}")
    )


def apply_strict_filter(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass the strict filter, unchanged."""
    return raw.filter(passes_strict_filter())


def _staging_columns() -> list[str]:
    columns = {COLUMN_RENAMES.get(name, name): name for name in SOURCE_COLUMNS}
    columns |= {"passenger_count": _IMPUTED_PASSENGER_COUNT, **_LABEL_EXPRESSIONS}
    return [
        f"{expr} AS {name}" for name, expr in columns.items()
    ] + LINEAGE_SCHEMA.names
