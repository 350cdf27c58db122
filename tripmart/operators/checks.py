"""Declarative data quality checks for any table.

A check passes when it finds no violations. Nulls violate only ``not_null``. Rules are stored as SQL
strings so that a suite can be declared without a Spark session.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nvl2,
    when,
)

from tripmart.functions import sql
from tripmart.functions.labels import literal_at
from tripmart.operators.frames import union_all

PASS, WARN, ERROR = "pass", "warn", "error"

Tables = Mapping[str, DataFrame]


class DataCheckError(Exception):
    """Raised when a check with severity ``error`` fails."""


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule on one column, with a severity level."""

    column: str
    kind: str
    severity: str

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"Severity must be {WARN!r} or {ERROR!r}, got {self.severity!r}."
            )

    @abstractmethod
    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        """Return one row per violation. ``tables`` supplies parents for relationship checks."""


# Maps each table name to its checks.
Suite = Mapping[str, Sequence[Check]]


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently on each row."""

    offends: str

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return df.filter(self.offends)


@dataclass(frozen=True)
class ValueCheck(RowCheck):
    """A check that reports one failure per distinct invalid value rather than per row."""

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return _count_by_key(df.filter(self.offends), self.column)


@dataclass(frozen=True)
class UniqueCheck(Check):
    """A uniqueness check that reports one failure per duplicated value."""

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return find_duplicate_keys(df, self.column)


@dataclass(frozen=True)
class RelationshipCheck(Check):
    """A referential integrity check that reports rows with no match in the parent table."""

    parent: str
    parent_column: str

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        if not tables or self.parent not in tables:
            raise KeyError(f"Checking {self.column} needs the table {self.parent!r}.")
        keys_df = tables[self.parent].select(self.parent_column).toDF(self.column)
        return df.filter(isnotnull(self.column)).join(keys_df, self.column, "left_anti")


def not_null(column: str, severity: str = ERROR) -> RowCheck:
    """Build a check that the column contains no nulls."""
    return RowCheck(column, "not_null", severity, f"{column} IS NULL")


def unique(column: str, severity: str = ERROR) -> UniqueCheck:
    """Build a check that the column contains no duplicate values."""
    return UniqueCheck(column, "unique", severity)


def accepted_values(
    column: str, values: Iterable[int | str], severity: str = ERROR
) -> ValueCheck:
    """Build a check that the column contains only the given ``values``."""
    values_sql = ", ".join(map(sql.literal, values))
    return ValueCheck(
        column, "accepted_values", severity, f"{column} NOT IN ({values_sql})"
    )


def accepted_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
    severity: str = ERROR,
) -> RowCheck:
    """Build a check that the column's values are within bounds. At least one bound is required."""
    below_op, above_op = ("<", ">") if inclusive else ("<=", ">=")
    bounds = {below_op: low, above_op: high}
    predicates = [
        f"{column} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    if not predicates:
        raise ValueError(f"The range of {column} needs a lower or an upper limit.")
    return RowCheck(column, "accepted_range", severity, " OR ".join(predicates))


def expression(column: str, predicate: str, severity: str = ERROR) -> RowCheck:
    """Build a check that a SQL ``predicate``, which may reference any column, is never false."""
    return RowCheck(column, "expression", severity, f"NOT ({predicate})")


def relationship(
    column: str, parent: str, parent_column: str, severity: str = ERROR
) -> RelationshipCheck:
    """Build a foreign key check against ``parent_column`` of the table named ``parent``."""
    return RelationshipCheck(column, "relationship", severity, parent, parent_column)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    non_null_df = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in keys))
    return _count_by_key(non_null_df, *keys).filter("occurrences > 1")


def find_failing_rows(
    df: DataFrame, checks: Sequence[RowCheck], value_type: str | None = None
) -> DataFrame:
    """Return one row per input row and failed check in one scan, with column and severity first.

    If ``value_type`` is set, the checked column is cast to that type and appended as ``value``.
    """
    indexed_checks = dict(enumerate(checks))
    failed_df = _explode_failed_checks(df, indexed_checks)
    if value_type:
        failed_df = failed_df.withColumn(
            "value", _checked_value(indexed_checks, value_type)
        )
    return failed_df.select(
        literal_at("check_no", [check.column for check in checks]).alias("column_name"),
        literal_at("check_no", [check.severity for check in checks]).alias("severity"),
        "*",
    ).drop("check_no")


def find_failing_values(
    df: DataFrame, checks: Sequence[RowCheck], value_type: str
) -> DataFrame:
    """Return the distinct invalid values of each checked column, with their ``occurrences``."""
    return _count_by_key(
        find_failing_rows(df, checks, value_type), "column_name", "value"
    )


def run_checks(tables: Tables, suite: Suite) -> DataFrame:
    """Return one row per check, with its table name (``layer``), ``failures`` and ``status``.

    All row and value checks on a DataFrame share one scan, even if it is passed under several
    names. That scan outputs only the failing rows.
    """
    layers = [layer for layer, layer_checks in suite.items() for _ in layer_checks]
    checks = [check for layer_checks in suite.values() for check in layer_checks]
    if not checks:
        raise ValueError("The suite has no checks.")
    checks_by_df: dict[DataFrame, dict[int, Check]] = defaultdict(dict)
    for idx, layer in enumerate(layers):
        checks_by_df[tables[layer]][idx] = checks[idx]

    # Seed every check with a zero count so that passing checks are also reported.
    indices_df = tables[layers[0]].sparkSession.range(len(checks), numPartitions=1)
    count_dfs = [indices_df.select(col("id").cast("int"), lit(0))]
    for df, indexed_checks in checks_by_df.items():
        count_dfs.extend(_count_failures(df, indexed_checks, tables))
    totals_df = (
        union_all(count_df.toDF("check_no", "failures") for count_df in count_dfs)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    severity = literal_at("check_no", [check.severity for check in checks])
    return totals_df.select(
        literal_at("check_no", layers).alias("layer"),
        literal_at("check_no", [check.column for check in checks]).alias("column_name"),
        literal_at("check_no", [check.kind for check in checks]).alias("kind"),
        "failures",
        when(col("failures") > 0, severity).otherwise(PASS).alias("status"),
    )


def worst_status(statuses: Iterable[str]) -> str:
    """Return the most severe status (``error`` > ``warn`` > ``pass``), or ``pass`` if empty."""
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


def enforce_checks(tables: Tables, suite: Suite) -> None:
    """Raise ``DataCheckError`` if a check with severity ``error`` fails."""
    errors = [
        f"{result.layer}.{result.column_name} fails {result.kind}: {result.failures}"
        for result in run_checks(tables, suite).collect()
        if result.status == ERROR
    ]
    if errors:
        raise DataCheckError("; ".join(sorted(errors)))


def _count_failures(
    df: DataFrame, checks: Mapping[int, Check], tables: Tables
) -> Iterator[DataFrame]:
    """Yield DataFrames of (check index, partial count) that sum to each check's failure count."""
    row_checks = {
        idx: check for idx, check in checks.items() if isinstance(check, RowCheck)
    }
    for idx, check in checks.items():
        if idx not in row_checks:
            yield check.offenders(df, tables).select(lit(idx), lit(1))
    if not row_checks:
        return
    failed_df = _explode_failed_checks(df, row_checks)
    value_checks = {
        idx: check for idx, check in checks.items() if isinstance(check, ValueCheck)
    }
    if not value_checks:
        yield failed_df.select("check_no", lit(1))
        return
    # ``value`` is set only for value checks, which count distinct values. The others count rows.
    values_df = failed_df.select(
        "check_no", _checked_value(value_checks, "string").alias("value")
    )
    failures = nvl2("value", lit(1), "occurrences")
    yield _count_by_key(values_df, "check_no", "value").select("check_no", failures)


def _explode_failed_checks(df: DataFrame, checks: Mapping[int, RowCheck]) -> DataFrame:
    """Explode each row into one row per failed check, with the check's index as ``check_no``."""
    any_failed = " OR ".join(f"({check.offends})" for check in checks.values())
    failed_indices = array(
        *(when(expr(check.offends), idx) for idx, check in checks.items())
    )
    exploded_df = df.filter(any_failed).withColumn("check_no", explode(failed_indices))
    return exploded_df.filter("check_no IS NOT NULL")


def _checked_value(checks: Mapping[int, Check], data_type: str) -> Column:
    return coalesce(
        *(
            when(col("check_no") == idx, col(check.column).cast(data_type))
            for idx, check in checks.items()
        )
    )


def _count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("occurrences"))
