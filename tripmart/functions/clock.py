"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert naive timestamps through the
session time zone, which shifts those that fall in a DST transition. Use these helpers instead.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    substring_index,
    trunc,
    unix_timestamp,
    weekday,
    when,
)

from tripmart.functions import sql
from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.labels import literal_at
from tripmart.functions.numbers import integer_divide

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used for load timestamps and monitoring."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return expr(sql.literal(value))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return integer_divide(
        as_column(ts) - timestamp_ntz_literal(_EPOCH), expr("INTERVAL 1 MICROSECOND")
    )


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return wall-clock seconds since the Unix epoch, rounded down.

    On a ``timestamp_ntz``, ``unix_timestamp`` is a single division, but it rounds up before 1970.
    """
    pre_epoch_seconds = floor(epoch_micros(ts).cast("decimal(20,0)") / 1_000_000).cast(
        "bigint"
    )
    return when(
        as_column(ts) >= timestamp_ntz_literal(_EPOCH), unix_timestamp(ts)
    ).otherwise(pre_epoch_seconds)


def second_boundary_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed: 1 from 00:00:00.9 to 00:00:01.1."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds, truncated toward zero: 0 from 00:00:00.9 to 00:00:01.1."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour."""
    return date_of(ts).cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(ts)


def date_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of ``ts``."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(date_of(ts), "month")


def year_month(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ``YYYY-MM``."""
    return substring_index(date_of(ts).cast("string"), "-", 2)


def iso_weekday(ts: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(ts) + 1


def day_name(ts: ColumnOrName) -> Column:
    """Return ``Mon`` to ``Sun``, like ``F.dayname`` but without its per-row locale lookup."""
    return literal_at(weekday(ts), DAY_NAMES)


def is_weekend(ts: ColumnOrName) -> Column:
    """Return whether ``ts`` falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def day_type(ts: ColumnOrName) -> Column:
    """Classify ``ts`` as ``Weekday`` or ``Weekend``."""
    return literal_at(is_weekend(ts).cast("int"), ["Weekday", "Weekend"])
