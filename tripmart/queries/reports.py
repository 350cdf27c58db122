"""Business reports on the clean trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import billing, marts, reports, traffic
from tripmart.operators.totals import trip_totals
from tripmart.plans.layers import derive_layers
from tripmart.plans.report import write_report
from tripmart.queries import inputs
from tripmart.sources.warehouse import Warehouse


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every table of the analysis report and return its KPI summary."""
    layers = derive_layers(inputs.raw(spark, data_dir), inputs.zones(spark, data_dir))
    return write_report(Warehouse.scratch(spark), layers)["headline_figures"]


def cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows retained and dropped by cleaning."""
    return reports.cleaning_yield(inputs.raw(spark, data_dir), _totals(spark, data_dir))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key totals and means across all clean trips."""
    return reports.global_kpis(_totals(spark, data_dir))


def distance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean total amount and shares of short, medium and long trips."""
    return reports.distance_mix(_totals(spark, data_dir, "categorie_distance"))


def period_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and share for night, morning, afternoon and evening."""
    return reports.period_mix(_totals(spark, data_dir, "periode_journee"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and share per payment type, with the mean tip rate of card payments."""
    return reports.payment_mix(_totals(spark, data_dir, "payment_type"))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean distance and total amount between weekday and weekend trips."""
    return reports.weekend_comparison(_totals(spark, data_dir, "day_type"))


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily trip count and revenue."""
    return reports.daily_average(_build_daily_summary(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily trip count for each day of the week."""
    return reports.weekday_profile(_build_daily_summary(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per calendar month."""
    return reports.monthly_trend(_build_daily_summary(spark, data_dir))


def get_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per year, with year-over-year growth."""
    return reports.yearly_growth(_build_daily_summary(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three days by trip count."""
    return reports.busiest_days(_build_daily_summary(spark, data_dir))


def record_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak months by trips and revenue, and the lowest-volume day vs. the daily mean."""
    return reports.record_periods(_build_daily_summary(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by demand, with the traffic speed of each."""
    return reports.peak_hours(marts.hourly_patterns(inputs.metrics(spark, data_dir)))


def borough_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per pickup borough, with each borough's shares."""
    return reports.borough_totals(_build_zone_analysis(spark, data_dir))


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return reports.top_revenue_zones(_build_zone_analysis(spark, data_dir))


def get_unknown_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of clean trips with an unknown pickup zone."""
    return reports.unknown_zone_share(_build_zone_analysis(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, distance and duration per observed origin-destination pair."""
    zones = inputs.zones(spark, data_dir)
    return traffic.origin_destination_flows(inputs.metrics(spark, data_dir), zones)


def get_service_zone_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by pickup and dropoff service zone."""
    zones = inputs.zones(spark, data_dir)
    return traffic.service_zone_breakdown(inputs.metrics(spark, data_dir), zones)


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours per pickup zone, for weekdays and for weekends."""
    return traffic.zone_peak_hours(inputs.metrics(spark, data_dir))


def route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and upper-tail trip durations per observed origin-destination pair."""
    return traffic.route_duration_quantiles(inputs.metrics(spark, data_dir))


def get_speed_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the optional 100 mph speed filter per hour of day."""
    return traffic.speed_filter_impact(inputs.metrics(spark, data_dir))


def revenue_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fare, taxes, tips, tolls, surcharges and a residual."""
    return billing.revenue_by_component(inputs.trips(spark, data_dir))


def reversed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue that is included in the marts but was reversed by a later row."""
    return billing.reversed_revenue(
        inputs.trips(spark, data_dir), inputs.raw(spark, data_dir)
    )


def _totals(spark: SparkSession, data_dir: str, *group_columns: str) -> DataFrame:
    return trip_totals(inputs.metrics(spark, data_dir), *group_columns)


def _build_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_summary(inputs.metrics(spark, data_dir))


def _build_zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_analysis(
        inputs.metrics(spark, data_dir), inputs.zones(spark, data_dir)
    )
