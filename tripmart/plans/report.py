"""Reporting job: build the analysis report tables from the metrics and the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmart.operators import reports
from tripmart.operators.totals import trip_totals
from tripmart.session import checkpoint
from tripmart.sources.warehouse import Warehouse

REPORT_LAYER = "report"


def write_report(
    warehouse: Warehouse, layers: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the report tables from the given layers and return the stored tables.

    Measures not in the marts come from one scan of the metrics, aggregated to a few hundred rows.
    """
    daily = layers["daily"]
    hourly = layers["hourly"]
    zone = layers["zone"]
    totals = checkpoint(
        trip_totals(
            layers["metrics"], "categorie_distance", "periode_journee", "payment_type"
        )
    )
    table_builders = {
        "headline_figures": lambda: reports.headline_figures(
            totals, daily, hourly, zone
        ),
        "cleaning_yield": lambda: reports.cleaning_yield(layers["raw"], totals),
        "global_kpis": lambda: reports.global_kpis(totals),
        "top_revenue_zones": lambda: reports.top_revenue_zones(zone),
        "borough_totals": lambda: reports.borough_totals(zone),
        "peak_hours": lambda: reports.peak_hours(hourly),
        "weekday_profile": lambda: reports.weekday_profile(daily),
        "busiest_days": lambda: reports.busiest_days(daily),
        "monthly_trend": lambda: reports.monthly_trend(daily),
        "distance_mix": lambda: reports.distance_mix(totals),
        "period_mix": lambda: reports.period_mix(totals),
        "payment_mix": lambda: reports.payment_mix(totals),
    }
    return warehouse.publish_tables(REPORT_LAYER, table_builders)
