"""Daily trip count forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expm1,
    lag,
    lit,
    log1p,
    median,
    sequence,
    weekday,
    zeroifnull,
)

from tripmart.functions.numbers import clamp
from tripmart.models.effects import Factor, fit_effects
from tripmart.operators.totals import trip_totals
from tripmart.session import checkpoint

# A 52-week lag aligns both the weekday and the time of year.
_WEEKS_PER_YEAR = 52


def forecast_daily_trips(
    trips: DataFrame,
    first_day: date = date(2024, 1, 1),
    cutoff: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Train on days before ``cutoff`` and return forecasts and actuals from then to ``last_day``.

    The trend is the median year-over-year change. Detrended demand is modeled with multiplicative
    weekday, month and calendar date effects. Days without trips count as zero.
    """
    if not first_day < cutoff <= last_day:
        raise ValueError("Expected first_day < cutoff <= last_day.")
    calendar = trips.sparkSession.tvf.explode(sequence(lit(first_day), lit(last_day)))
    daily_counts = checkpoint(
        calendar.toDF("trip_date")
        .join(
            trip_totals(trips, "trip_date", only=("trip_count",)), "trip_date", "left"
        )
        .select("trip_date", zeroifnull("trip_count").alias("actual_trips"))
    )
    is_history = col("trip_date") < cutoff
    history = daily_counts.filter(is_history).withColumn("level", log1p("actual_trips"))
    trend = datediff("trip_date", lit(cutoff)) * _estimate_daily_growth(history)
    model = fit_effects(history, col("level") - trend, _calendar_factors(), default=0.0)
    forecast = clamp(expm1(model.prediction() + trend), low=0)
    return daily_counts.filter(~is_history).withColumn("forecast_trips", forecast)


def _estimate_daily_growth(history: DataFrame) -> float:
    """Estimate the daily change in log demand, or return 0 with under a year of history."""
    weekday_window = Window.partitionBy(weekday("trip_date")).orderBy("trip_date")
    yoy_change = col("level") - lag("level", _WEEKS_PER_YEAR).over(weekday_window)
    (annual_growth,) = (
        history.select(yoy_change.alias("change")).agg(median("change")).first()
    )
    return (annual_growth or 0.0) / (7 * _WEEKS_PER_YEAR)


def _calendar_factors() -> list[Factor]:
    month = F.month("trip_date") - 1
    return [
        Factor(weekday("trip_date"), 7, shrinkage=0.5),
        Factor(month, 12, shrinkage=0.5),
        # Each date occurs only once a year, so shrink heavily but retain some holiday signal.
        Factor(month * 31 + dayofmonth("trip_date") - 1, 12 * 31, shrinkage=5),
    ]
