"""Data quality checks for each layer. An error blocks all downstream layers."""

from tripmart.codes import PAYMENT_TYPES, RATE_CODES, VENDORS
from tripmart.operators.checks import (
    WARN,
    RowCheck,
    accepted_range,
    accepted_values,
    expression,
    not_null,
    relationship,
    unique,
)
from tripmart.operators.metrics import MAX_PLAUSIBLE_MPH
from tripmart.operators.zones import ZONE_ATTRIBUTES
from tripmart.schemas import DROPOFF_COLUMN, PICKUP_COLUMN
from tripmart.sources.lookup import KEY_CHECKS

# Accepted ``service_zone`` values in the zone lookup.
SERVICE_ZONES = ("Yellow Zone", "Boro Zone", "Airports", "EWR", "N/A", "Unknown")

_ZONE_MEASURES = ("avg_distance", "avg_revenue", "total_revenue")


def _non_negative_checks(*columns: str) -> tuple[RowCheck, ...]:
    return tuple(expression(column, f"{column} >= 0") for column in columns)


def _trip_validity_checks(pickup_col: str, dropoff_col: str) -> tuple[RowCheck, ...]:
    return (
        *_non_negative_checks("fare_amount", "total_amount", "trip_distance"),
        expression(dropoff_col, f"{dropoff_col} > {pickup_col}"),
    )


RAW_NOT_NULL_CHECKS = (
    not_null(PICKUP_COLUMN),
    not_null("pulocationid"),
    not_null("dolocationid"),
)

# The staging checks applied to the raw column names, to show which rows cleaning must remove.
RAW_TRIP_CHECKS = _trip_validity_checks(PICKUP_COLUMN, DROPOFF_COLUMN)

STAGING_CODE_CHECKS = (
    accepted_values("payment_type", PAYMENT_TYPES),
    accepted_values("rate_code_id", RATE_CODES),
    accepted_values("vendor_id", VENDORS),
)

METRIC_RANGE_CHECKS = (
    accepted_range("trip_duration_minutes", low=0, inclusive=False),
    accepted_range("avg_speed_mph", low=0, high=MAX_PLAUSIBLE_MPH, severity=WARN),
    accepted_range("tip_percentage", low=0),
)

SUITE = {
    "raw": RAW_NOT_NULL_CHECKS,
    "lookup": KEY_CHECKS,
    "staging": (
        *map(not_null, ("pickup_datetime", "pu_location_id", "do_location_id")),
        *map(not_null, ("fare_amount", "total_amount")),
        *_trip_validity_checks("pickup_datetime", "dropoff_datetime"),
        *STAGING_CODE_CHECKS,
    ),
    "metrics": METRIC_RANGE_CHECKS,
    "daily": (
        unique("trip_date"),
        not_null("trip_date"),
        accepted_range("avg_revenue_per_trip", low=0, inclusive=False),
    ),
    "hourly": (
        unique("pickup_hour"),
        not_null("pickup_hour"),
        accepted_range("pickup_hour", low=0, high=23),
    ),
    "zone": (
        unique("pu_location_id"),
        *map(
            not_null,
            ("pu_location_id", *ZONE_ATTRIBUTES, "total_trips", *_ZONE_MEASURES),
        ),
        # Checked here rather than on the trips: the mart has the same IDs in a few hundred rows.
        relationship("pu_location_id", "lookup", "locationid", severity=WARN),
        accepted_values("service_zone", SERVICE_ZONES),
        expression("total_trips", "total_trips > 0"),
        *_non_negative_checks(*_ZONE_MEASURES),
    ),
}
