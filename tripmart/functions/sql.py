"""SQL string builders for catalog view definitions, which cannot use Column expressions."""

from collections.abc import Mapping
from datetime import datetime

# Precedes every valid timestamp, so integer division of an offset from it always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

_UTC_NOW = "(TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(now()) * INTERVAL 1 MICROSECOND)"


def identifier(name: str) -> str:
    """Quote a column name or path with backticks, so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | datetime) -> str:
    """Format a string, finite number or naive datetime as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"Expected a wall-clock time without a zone, got {value}.")
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return str(value)


def code_label(code: str, labels: Mapping[int, str], default: str) -> str:
    """Build SQL that maps ``code`` to its label, or to ``default`` for null and unmapped codes."""
    when_clauses = " ".join(
        f"WHEN {key} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {when_clauses} ELSE {literal(default)} END"


def boundary_diff(unit: str, start: str, end: str) -> str:
    """Build SQL that counts ``SECOND``, ``MINUTE`` or ``HOUR`` boundaries between two timestamps.

    From 00:00:59 to 05:01:00 this gives 301 minutes, although only 300 full minutes have elapsed.
    """
    start_units, end_units = (
        f"({ts} - {_ORIGIN}) DIV INTERVAL 1 {unit}" for ts in (start, end)
    )
    return f"({end_units} - {start_units})"


def as_of_or_now(as_of: datetime | None = None) -> str:
    """Build SQL for ``as_of``, defaulting to the UTC time at which the expression is evaluated."""
    return _UTC_NOW if as_of is None else literal(as_of)
