"""Row counts, revenue and row check failure counts for trip-level layers, from a shared scan.

Tallies are additive, so an incremental build can validate a whole layer by scanning only new rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from tripmart.functions import money
from tripmart.operators.checks import Check, RowCheck, Suite
from tripmart.operators.cleaning import CleaningRules, to_staging
from tripmart.operators.marts import mart_totals


@dataclass(frozen=True)
class Tally:
    """Row count, revenue in cents (``None`` if no row has any), and failure count per predicate."""

    rows: int
    cents: int | None
    offenders: dict[str, int]

    @property
    def revenue(self) -> Decimal | None:
        """The revenue in dollars."""
        return None if self.cents is None else Decimal(self.cents).scaleb(-2)

    def __add__(self, other: "Tally") -> "Tally":
        amounts = [cents for cents in (self.cents, other.cents) if cents is not None]
        failures = {
            pred: count + other.offenders[pred]
            for pred, count in self.offenders.items()
        }
        return Tally(
            self.rows + other.rows, sum(amounts) if amounts else None, failures
        )


def get_failure_predicates(checks: Iterable[Check]) -> list[str]:
    """Return the distinct failure predicates of the row-level checks."""
    return list(
        dict.fromkeys(check.offends for check in checks if isinstance(check, RowCheck))
    )


def tally_raw_and_staging(
    raw: DataFrame, suite: Suite, rules: CleaningRules
) -> dict[str, Tally]:
    """Compute the raw and staging tallies in a single scan of the raw rows."""
    raw_preds, staging_preds = (
        get_failure_predicates(suite.get(layer, ())) for layer in ("raw", "staging")
    )
    failure_flags = {f"offends_{i}": pred for i, pred in enumerate(raw_preds)}
    totals = (
        to_staging(raw, is_clean=f"({rules.predicate()}) IS TRUE", **failure_flags)
        .groupBy("is_clean")
        .agg(
            F.count("*").alias("trip_count"),
            money.exact_sum("total_amount").alias("total_revenue"),
            _predicate_counts(failure_flags).alias("raw"),
            _predicate_counts(f"is_clean AND ({pred})" for pred in staging_preds).alias(
                "staging"
            ),
        )
        .collect()
    )
    clean_totals = [row for row in totals if row.is_clean]
    return {
        "raw": _collect_tally(totals, "raw", raw_preds),
        "staging": _collect_tally(clean_totals, "staging", staging_preds),
    }


def tally_metrics(metrics: DataFrame, suite: Suite) -> tuple[Tally, DataFrame]:
    """Compute the metrics tally and ``mart_totals`` in a single scan."""
    predicates = get_failure_predicates(suite.get("metrics", ()))
    totals = mart_totals(metrics, _predicate_counts(predicates).alias("metrics"))
    return (
        _collect_tally(
            totals.filter(isnotnull("pickup_hour")).collect(), "metrics", predicates
        ),
        totals,
    )


def _predicate_counts(predicates: Iterable[str]) -> Column:
    return expr(f"array({', '.join(f'count_if({pred})' for pred in predicates)})").cast(
        "array<long>"
    )


def _collect_tally(
    totals: Iterable[Row], counts_col: str, predicates: Sequence[str]
) -> Tally:
    tally = Tally(0, None, dict.fromkeys(predicates, 0))
    for row in totals:
        cents = None if row.total_revenue is None else int(row.total_revenue * 100)
        tally += Tally(
            row.trip_count, cents, dict(zip(predicates, row[counts_col], strict=True))
        )
    return tally
