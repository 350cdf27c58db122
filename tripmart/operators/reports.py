"""Tables for the analysis report.

Each function takes a mart, or trip totals at the same or a finer grain, never trip-level rows.
Shares and ranks use window functions over a few aggregated rows. Ties are broken by the row's key
so that results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from tripmart.codes import PAYMENT_CARD
from tripmart.functions import clock, money
from tripmart.functions.numbers import as_double, safe_divide, share_of_total
from tripmart.operators.frames import rank_rows, union_all
from tripmart.operators.totals import mean_per_trip, roll_up

# Placeholder boroughs that the zone lookup uses for unknown locations.
UNKNOWN_BOROUGHS = ("Unknown", "N/A")


def cleaning_yield(raw_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the raw, clean and removed row counts, and the percentage removed."""
    removed = col("raw_rows") - col("clean_rows")
    return (
        totals.agg(zeroifnull(F.sum("trip_count")).alias("clean_rows"))
        .select(raw_df.agg(count("*")).scalar().alias("raw_rows"), "clean_rows")
        .withColumns(
            {
                "removed_rows": removed,
                "removed_pct": safe_divide(removed * 100, "raw_rows"),
            }
        )
    )


def global_kpis(totals: DataFrame) -> DataFrame:
    """Compute overall totals and averages. Speed is the unweighted mean of per-trip speeds."""
    return roll_up(totals).select(
        zeroifnull("trip_count").alias("trip_count"),
        "total_revenue",
        mean_per_trip("total_revenue").alias("avg_revenue"),
        mean_per_trip("total_distance").alias("avg_distance"),
        "total_distance",
        mean_per_trip("total_minutes").alias("avg_duration_minutes"),
        safe_divide("speed_sum", "speed_count").alias("avg_speed_mph"),
        mean_per_trip("total_passengers").alias("avg_passengers"),
    )


def distance_mix(totals: DataFrame) -> DataFrame:
    """Return trip count, average revenue, and trip and revenue shares per distance category."""
    category_totals = roll_up(totals, "categorie_distance")
    return rank_rows(category_totals, desc("trip_count"), "categorie_distance").select(
        "categorie_distance",
        "position",
        "trip_count",
        mean_per_trip("total_revenue").alias("avg_revenue"),
        share_of_total("trip_count").alias("trip_share"),
        share_of_total("total_revenue").alias("revenue_share"),
    )


def period_mix(totals: DataFrame) -> DataFrame:
    """Return trip count and share for night, morning, afternoon and evening."""
    period_totals = roll_up(totals, "periode_journee")
    return rank_rows(period_totals, desc("trip_count"), "periode_journee").select(
        "periode_journee",
        "position",
        "trip_count",
        share_of_total("trip_count").alias("trip_share"),
    )


def payment_mix(totals: DataFrame) -> DataFrame:
    """Return trip count and share per payment type, with the average tip rate for card payments."""
    payment_totals = roll_up(totals, "payment_type")
    return rank_rows(
        payment_totals, desc("trip_count"), asc_nulls_last("payment_type")
    ).select(
        "position",
        "payment_type",
        "trip_count",
        share_of_total("trip_count").alias("trip_share"),
        when(
            col("payment_type") == PAYMENT_CARD, mean_per_trip("tip_rate_sum") * 100
        ).alias("avg_tip_pct"),
    )


def weekend_comparison(totals: DataFrame) -> DataFrame:
    """Compare trip count, average distance and average revenue on weekdays and weekends."""
    return roll_up(totals, "day_type").select(
        "day_type",
        "trip_count",
        mean_per_trip("total_distance").alias("avg_distance"),
        mean_per_trip("total_revenue").alias("avg_revenue"),
    )


def top_revenue_zones(zone_mart: DataFrame, top: int = 10) -> DataFrame:
    """Return the top pickup zones by revenue."""
    zones = zone_mart.select(
        "pu_location_id", "zone", "borough", "total_trips", "total_revenue"
    )
    return rank_rows(zones, desc("total_revenue"), "pu_location_id", top=top)


def borough_totals(zone_mart: DataFrame) -> DataFrame:
    """Return trips, revenue and shares per pickup borough. Null boroughs form one group."""
    boroughs = zone_mart.groupBy("borough").agg(
        F.sum("total_trips").alias("total_trips"),
        money.sum_of_sums("total_revenue").alias("total_revenue"),
    )
    return rank_rows(
        boroughs, desc("total_revenue"), asc_nulls_last("borough")
    ).withColumns(
        {
            "trip_share": share_of_total("total_trips"),
            "revenue_share": share_of_total("total_revenue"),
        }
    )


def unknown_zone_share(zone_mart: DataFrame) -> DataFrame:
    """Return the share of trips whose pickup borough is null or unknown."""
    is_unknown = isnull("borough") | col("borough").isin(*UNKNOWN_BOROUGHS)
    return zone_mart.agg(
        zeroifnull(F.sum("total_trips")).alias("total_trips"),
        zeroifnull(F.sum(when(is_unknown, col("total_trips")))).alias("unknown_trips"),
    ).withColumn("unknown_share", safe_divide("unknown_trips", "total_trips"))


def peak_hours(hourly_mart: DataFrame) -> DataFrame:
    """Rank the hours of the day by trip count, with the average speed of each."""
    hours = hourly_mart.select("pickup_hour", "trip_count", "avg_speed")
    return rank_rows(hours, desc("trip_count"), "pickup_hour")


def busiest_days(daily_mart: DataFrame, top: int = 3) -> DataFrame:
    """Return the top days by trip count."""
    days = daily_mart.select("trip_date", "trip_count")
    return rank_rows(days, desc("trip_count"), "trip_date", top=top)


def daily_average(daily_mart: DataFrame) -> DataFrame:
    """Compute average trips and revenue per day, excluding days without trips."""
    return daily_mart.agg(
        count("*").alias("day_count"),
        avg("trip_count").alias("trips_per_day"),
        safe_divide(F.sum("total_revenue"), count("*")).alias("revenue_per_day"),
    )


def weekday_profile(daily_mart: DataFrame) -> DataFrame:
    """Compute average daily trips per day of the week, excluding days without trips."""
    by_weekday = daily_mart.groupBy(
        clock.iso_weekday("trip_date").alias("iso_weekday"),
        clock.day_name("trip_date").alias("day_name"),
    )
    return by_weekday.agg(avg("trip_count").alias("avg_daily_trips")).orderBy(
        "iso_weekday"
    )


def monthly_trend(daily_mart: DataFrame) -> DataFrame:
    """Return total trips and revenue per pickup month."""
    month = clock.year_month("trip_date").alias("year_month")
    return _aggregate_by_period(daily_mart, month).orderBy("year_month")


def yearly_growth(daily_mart: DataFrame) -> DataFrame:
    """Return total trips and revenue per year, with year-over-year growth.

    Growth is null if the previous calendar year has no trips.
    """
    prior_year_window = Window.orderBy("pickup_year").rangeBetween(-1, -1)

    def compute_growth(measure: str) -> Column:
        return _percent_change(col(measure), F.max(measure).over(prior_year_window))

    return _aggregate_by_period(
        daily_mart, year("trip_date").alias("pickup_year")
    ).withColumns(
        {
            "trips_growth_pct": compute_growth("total_trips"),
            "revenue_growth_pct": compute_growth("total_revenue"),
        }
    )


def record_periods(daily_mart: DataFrame) -> DataFrame:
    """Return the top month by trips, the top month by revenue and the day with the fewest trips.

    Ties go to the earliest period.
    """
    measures = ["trip_count", "total_revenue"]
    grains = {
        "month": clock.year_month("trip_date"),
        "day": col("trip_date").cast("string"),
    }
    period_totals = roll_up(
        daily_mart.withColumns(grains).unpivot(
            measures, list(grains), "grain", "period"
        ),
        "grain",
        "period",
    )
    grain_window = Window.partitionBy("grain")
    is_day = col("grain") == "day"

    def is_top_ranked(sort_order: Column) -> Column:
        return row_number().over(grain_window.orderBy(sort_order, "period")) == 1

    record_flags = {
        "best_month_trips": ~is_day & is_top_ranked(desc("trip_count")),
        "best_month_revenue": ~is_day & is_top_ranked(desc("total_revenue")),
        "quietest_day": is_day & is_top_ranked(asc("trip_count")),
    }
    pct_vs_mean = _percent_change(
        col("trip_count"), avg("trip_count").over(grain_window)
    )
    return (
        period_totals.withColumns(
            {**record_flags, "pct_vs_daily_mean": when(is_day, pct_vs_mean)}
        )
        .unpivot(
            ["period", *measures, "pct_vs_daily_mean"],
            list(record_flags),
            "record",
            "holds_it",
        )
        .filter("holds_it")
        .select("record", "period", *measures, "pct_vs_daily_mean")
    )


def headline_figures(
    totals: DataFrame,
    daily_mart: DataFrame,
    hourly_mart: DataFrame,
    zone_mart: DataFrame,
) -> DataFrame:
    """Build the report's front-page KPIs as ``kpi``, ``item``, ``position`` and ``value``."""
    null_position = lit(None).cast("int").alias("position")

    def select_kpi_series(
        kpi: str, df: DataFrame, item_col: str, value_col: str
    ) -> DataFrame:
        return df.select(
            lit(kpi).alias("kpi"),
            col(item_col).cast("string").alias("item"),
            "position" if "position" in df.columns else null_position,
            as_double(value_col).alias("value"),
        )

    def unpivot_kpis(df: DataFrame, *kpis: str) -> DataFrame:
        unpivoted = df.unpivot([], list(kpis), "kpi", "value")
        return unpivoted.select("kpi", lit("all").alias("item"), null_position, "value")

    top_zones = rank_rows(zone_mart, desc("total_trips"), "pu_location_id", top=10)
    overall_kpis = global_kpis(totals).withColumnRenamed(
        "avg_revenue", "avg_revenue_per_trip"
    )
    return union_all(
        [
            select_kpi_series(
                "monthly_trips", monthly_trend(daily_mart), "year_month", "total_trips"
            ),
            select_kpi_series(
                "peak_hours", peak_hours(hourly_mart), "pickup_hour", "trip_count"
            ),
            select_kpi_series(
                "top_pickup_zones", top_zones, "pu_location_id", "total_trips"
            ),
            unpivot_kpis(overall_kpis, "avg_revenue_per_trip", "avg_distance"),
            unpivot_kpis(daily_average(daily_mart), "trips_per_day", "revenue_per_day"),
        ]
    )


def _aggregate_by_period(daily_mart: DataFrame, period: Column) -> DataFrame:
    return daily_mart.groupBy(period).agg(
        F.sum("trip_count").alias("total_trips"),
        money.sum_of_sums("total_revenue").alias("total_revenue"),
    )


def _percent_change(value: Column, base: Column) -> Column:
    return safe_divide((value - base) * 100, base)
