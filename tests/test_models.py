"""Test the models against brute-force reference implementations and on holdout trips."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.awkward import generate_valid_trips
from tests.building import make_df, make_metrics_df, trip
from tests.comparing import assert_same_rows, collect_by_key, run_sql, collect_tuples
from tripmart.models import (
    anomalies,
    estimates,
    fares,
    flow_rank,
    forecast,
    segments,
    speed_limits,
)
from tripmart.models.effects import Factor, fit_effects
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.frames import create_small_dataframe
from tripmart.operators.metrics import trip_metrics
from tripmart.queries import models
from tripmart.queries.expected import expected_sql
from tripmart.schemas import DROPOFF_COLUMN, PICKUP_COLUMN

CUTOFF = estimates.LAST_QUARTER_START


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def as_pandas(table) -> pd.DataFrame:
    decimal_columns = [
        field.name for field in table.schema if str(field.type).startswith("decimal")
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_columns, float))


def load_expected_trips(data_dir) -> pd.DataFrame:
    return as_pandas(run_sql(data_dir, expected_sql("trip_metrics")))


def mean_absolute_error(actual, predicted) -> float:
    return np.abs(actual - predicted).mean()


def test_effects_match_ridge_regression_on_one_hot_features(spark):
    rng = np.random.default_rng(0)
    levels = rng.integers(0, [3, 4, 2], (200, 3))
    target = rng.normal(5, 1, 200)
    df = create_small_dataframe(
        spark, zip(*levels.T, target, strict=True), "a INT, b INT, c INT, y DOUBLE"
    )
    factors = [
        Factor(col("a"), 3, 1),
        Factor(col("b"), 6, 20),
        Factor(col("c"), 2, 0.5),
    ]
    model = fit_effects(df, col("y"), factors, default=0)

    design = np.hstack(
        [np.eye(f.size)[codes] for f, codes in zip(factors, levels.T, strict=True)]
    )
    penalty = np.diag([f.shrinkage for f in factors for _ in range(f.size)])
    weights = np.linalg.solve(
        design.T @ design + penalty, design.T @ (target - target.mean())
    )
    predicted = [value for (value,) in df.select(model.prediction()).collect()]
    assert predicted == pytest.approx(target.mean() + design @ weights, abs=1e-6)


def test_rejects_invalid_parameters(spark):
    trips = make_metrics_df(spark, [trip()])
    with pytest.raises(ValueError, match="levels"):
        fit_effects(trips, lit(1), [Factor(lit(0), 2000, 1)] * 2, default=0)
    with pytest.raises(ValueError, match="Damping"):
        flow_rank.rank_zones(trips, damping=1)
    with pytest.raises(ValueError, match="cutoff"):
        forecast.forecast_daily_trips(trips, cutoff=date(2023, 1, 1))
    with pytest.raises(ValueError, match="standard deviation"):
        speed_limits.trim_speed_outliers(trips, deviations=0.5)


def test_fare_model_matches_least_squares_fit(spark, any_dir):
    fits_by_code = {
        row.rate_code_id: row[1:] for row in models.fare_model(spark, any_dir).collect()
    }
    for code, trips in load_expected_trips(any_dir).groupby(
        "rate_code_id", dropna=False
    ):
        design = np.c_[
            np.ones(len(trips)), trips.trip_distance, trips.trip_duration_minutes
        ]
        weights, _, rank, _ = np.linalg.lstsq(design, trips.fare_amount)
        rmse = np.sqrt(np.mean((design @ weights - trips.fare_amount) ** 2))
        expected_fit = (
            (*weights, rmse) if len(trips) >= 30 and rank == 3 else (None,) * 4
        )
        actual = fits_by_code.pop(None if pd.isna(code) else code)
        assert actual == pytest.approx((len(trips), *expected_fit), abs=6e-5)
    assert not fits_by_code


def test_flat_fare_has_zero_slopes_and_collinear_or_small_groups_have_no_fit(spark):
    base_rows = generate_valid_trips(30)
    rows = [
        *(row | {"ratecodeid": 2, "fare_amount": 70} for row in base_rows),
        *(row | {"ratecodeid": 3, "trip_distance": 0.1} for row in base_rows),
        *(
            trip(seconds=60 * n, trip_distance=0.3 * n + 1, ratecodeid=4)
            for n in range(1, 31)
        ),
        *(row | {"ratecodeid": 5} for row in base_rows[:29]),
    ]
    fits = fares.fit_fares(make_metrics_df(spark, rows))
    assert collect_by_key(
        fits, "rate_code_id", "base_fare", "per_mile", "per_minute", "rmse"
    ) == {
        2: (70, 0, 0, 0),
        **dict.fromkeys((3, 4, 5), (None,) * 4),
    }


def compute_trimmed_stats(speeds: np.ndarray) -> tuple:
    inliers = speeds
    for _ in range(10):
        inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()]
    return len(speeds), len(inliers), inliers.mean(), inliers.std(), inliers.max()


def test_speed_limits_match_row_level_outlier_trimming(spark, any_dir):
    trips = load_expected_trips(any_dir).query("trip_duration_minutes > 0")
    speeds = (trips.trip_distance / (trips.trip_duration_minutes / 60)).groupby(
        trips.pickup_hour
    )
    actual = {
        row[0]: row[1:]
        for row in models.speed_limits_by_trimming(spark, any_dir).collect()
    }
    assert actual == {
        hour: pytest.approx(compute_trimmed_stats(group.to_numpy()), abs=1e-9)
        for hour, group in speeds
    }


def test_trimming_stops_after_ten_iterations_and_retains_identical_speeds(spark):
    outliers = [
        trip(seconds=3600, trip_distance=99 / 5**exponent) for exponent in range(15)
    ]
    rows = [
        *outliers,
        *[trip(trip_distance=1e-15)] * 20,
        *[trip("2024-05-06 09:00", 700)] * 7,
    ]
    limits = speed_limits.trim_speed_outliers(make_metrics_df(spark, rows))
    assert collect_by_key(limits, "pickup_hour", "trip_count", "kept_trips") == {
        8: (35, 25),
        9: (7, 7),
    }
    assert collect_by_key(limits, "pickup_hour", "std_speed")[9] == 0


def test_zone_scores_match_exact_pagerank_solution(spark, any_dir):
    trips = load_expected_trips(any_dir)
    actual = (
        models.zone_flow_rank(spark, any_dir)
        .toArrow()
        .sort_by("location_id")
        .to_pydict()
    )
    zone_ids = sorted({*trips.pu_location_id, *trips.do_location_id})
    flows = np.zeros((len(zone_ids), len(zone_ids)))
    np.add.at(
        flows,
        tuple(np.searchsorted(zone_ids, [trips.pu_location_id, trips.do_location_id])),
        1,
    )
    assert actual["location_id"] == zone_ids
    assert (actual["trips_out"], actual["trips_in"]) == (
        list(flows.sum(1)),
        list(flows.sum(0)),
    )

    flows[flows.sum(axis=1) == 0] = 1
    transition_matrix = flows / flows.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transition_matrix.T, np.ones(len(zone_ids))
    )
    assert actual["score"] == pytest.approx(scores / scores.sum(), abs=1e-11)


@pytest.mark.parametrize("damping", [0.3, 0.85])
def test_pagerank_converges_on_two_zone_cycle(spark, damping):
    routes = [
        trip(pulocationid=src, dolocationid=dst)
        for src, dst in [(1, 2), (2, 1), (3, 1)]
    ]
    ranks = flow_rank.rank_zones(clean_trips(make_df(spark, routes)), damping)
    teleport_prob = (1 - damping) / 3
    zone_1_score = teleport_prob * (1 + 2 * damping) / (1 - damping**2)
    assert collect_by_key(ranks, "location_id", "score") == pytest.approx(
        {1: zone_1_score, 2: teleport_prob + damping * zone_1_score, 3: teleport_prob},
        abs=1e-12,
    )


def test_predicted_tip_scales_with_fare_without_cap(spark):
    cash_trips = [trip(payment_type=2, fare_amount=fare) for fare in (10, 500, 8000)]
    scored = estimates.estimate_tips(
        clean_trips(make_df(spark, [trip()] * 20 + cash_trips))
    )
    tips = collect_by_key(scored, "fare_amount", "predicted_tip")
    assert tips == pytest.approx({10: 2, 500: 100, 8000: 1600}, rel=1e-5)


def test_passenger_model_fits_separate_zone_effects_without_clipping_counts(spark):
    counts = {88: 1, 600: 21}
    train_rows = [
        trip(pulocationid=zone, passenger_count=counts[zone]) for zone in counts
    ] * 500
    unlabeled_rows = [
        trip(pulocationid=zone, passenger_count=None) for zone in (88, 600, 1112)
    ]
    scored = estimates.estimate_passengers(make_df(spark, train_rows + unlabeled_rows))
    # With 500 training rows, a zone's estimate shrinks halfway towards the global mean of 11.
    predicted = collect_by_key(scored, "pu_location_id", "predicted_passengers")
    assert predicted == pytest.approx({88: 6, 600: 16, 1112: 11})


def test_duration_model_beats_median_baseline_on_holdout(spark, medium_dir):
    train_trips = load_expected_trips(medium_dir).query("pickup_datetime < @CUTOFF")
    scored = as_pandas(models.trip_duration_model(spark, medium_dir).toArrow())
    baseline_mae = mean_absolute_error(
        scored.trip_duration_minutes, train_trips.trip_duration_minutes.median()
    )
    assert (
        mean_absolute_error(scored.trip_duration_minutes, scored.predicted_minutes)
        <= 0.6 * baseline_mae
    )


def test_tip_model_beats_mean_baseline_on_holdout_card_trips(spark, medium_dir):
    train_trips = load_expected_trips(medium_dir).query(
        "pickup_datetime < @CUTOFF and payment_type == 1"
    )
    scored = as_pandas(models.cash_tip_estimate(spark, medium_dir).toArrow())
    card_trips = scored[scored.payment_type == 1]
    baseline_mae = mean_absolute_error(
        card_trips.tip_amount, train_trips.tip_amount.mean()
    )
    assert (
        mean_absolute_error(card_trips.tip_amount, card_trips.predicted_tip)
        <= 0.8 * baseline_mae
    )


def test_passenger_model_beats_best_constant_baseline_on_holdout(spark, medium_dir):
    scored = as_pandas(models.passenger_count_estimate(spark, medium_dir).toArrow())
    labeled = scored[scored.passenger_count > 0]
    mse = ((labeled.passenger_count - labeled.predicted_passengers) ** 2).mean()
    assert mse < labeled.passenger_count.var(ddof=0)


def test_demand_forecast_beats_historical_mean_baseline(spark, medium_dir):
    train_trips = load_expected_trips(medium_dir).query("pickup_datetime < @CUTOFF")
    forecasts = as_pandas(models.daily_demand_forecast(spark, medium_dir).toArrow())
    baseline_mae = mean_absolute_error(
        forecasts.actual_trips,
        len(train_trips) / (CUTOFF.date() - date(2024, 1, 1)).days,
    )
    assert (
        mean_absolute_error(forecasts.actual_trips, forecasts.forecast_trips)
        <= 0.85 * baseline_mae
    )


@pytest.mark.parametrize(
    ("query", "scored", "least"),
    [
        (models.trip_duration_model, "is_later", math.ulp(0)),
        (
            models.cash_tip_estimate,
            "payment_type = 2 OR (payment_type = 1 AND is_later)",
            0,
        ),
        (
            models.passenger_count_estimate,
            "is_later OR coalesce(passenger_count, 0) <= 0",
            1,
        ),
    ],
)
def test_every_unseen_trip_has_valid_prediction(spark, any_dir, query, scored, least):
    trips_sql = f"SELECT *, {PICKUP_COLUMN} >= '{CUTOFF}' AS is_later FROM ({expected_sql('judged_trips')})"
    pickups_sql = f"SELECT {PICKUP_COLUMN} AS pickup_datetime FROM ({trips_sql}) WHERE is_clean AND ({scored})"
    actual = query(spark, any_dir).toArrow()
    assert_same_rows(actual.select(["pickup_datetime"]), run_sql(any_dir, pickups_sql))
    assert all(
        least <= prediction < math.inf for prediction in actual.columns[-1].to_pylist()
    )


def test_every_day_of_quarter_has_valid_forecast(spark, any_dir):
    daily_counts = load_expected_trips(any_dir).pickup_datetime.dt.date.value_counts()
    quarter_dates = [CUTOFF.date() + timedelta(days=offset) for offset in range(92)]
    actual = sorted(collect_tuples(models.daily_demand_forecast(spark, any_dir)))
    assert [row[:2] for row in actual] == [
        (day, daily_counts.get(day, 0)) for day in quarter_dates
    ]
    assert all(0 <= row[2] < math.inf for row in actual)


def test_predictions_have_no_target_leakage(spark):
    def collect_predictions(rows):
        raw = make_df(spark, rows)
        results = (
            estimates.predict_durations(trip_metrics(clean_trips(raw))),
            estimates.estimate_tips(clean_trips(raw)),
            estimates.estimate_passengers(raw),
        )
        return [
            collect_by_key(result, "pickup_datetime", result.columns[-1])
            for result in results
        ]

    def perturb_targets(row):
        if row[PICKUP_COLUMN] < CUTOFF:
            return row | {"tip_amount": 99} if row["payment_type"] == 2 else row
        dropoff = row[DROPOFF_COLUMN] + timedelta(hours=1)
        return row | {DROPOFF_COLUMN: dropoff, "tip_amount": 99, "passenger_count": 8}

    rows = generate_valid_trips(300)
    assert collect_predictions(rows) == collect_predictions(map(perturb_targets, rows))


def test_forecast_ignores_trips_in_forecast_horizon(spark):
    def collect_forecasts(rows):
        forecasts = forecast.forecast_daily_trips(clean_trips(make_df(spark, rows)))
        return collect_by_key(forecasts, "trip_date", "forecast_trips")

    rows = generate_valid_trips(600)
    assert collect_forecasts(rows) == collect_forecasts(
        rows + [trip("2025-10-01")] * 50
    )


def check_cluster_fit(trips: pd.DataFrame, clusters: list[tuple]) -> float:
    """Assert that the centroids have converged and return the fraction of unexplained variance."""
    log_features = np.log(
        trips.query("trip_duration_minutes > 0")[
            list(segments.FEATURE_COLUMNS.values())
        ]
    )
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    cluster_ids, counts, *coordinates = zip(*sorted(clusters), strict=True)
    centroids = np.array(coordinates).T
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert cluster_ids == (1, 2, 3, 4) and centroids.tolist() == sorted(
        centroids.tolist()
    )
    assert list(counts) == np.bincount(assignments).tolist()
    for i, centroid in enumerate(centroids):
        assert np.linalg.norm(points[assignments == i].mean(axis=0) - centroid) <= 0.05
    return squared_distances.min(axis=1).sum() / (points**2).sum()


def test_four_segments_explain_most_variance(spark, medium_dir):
    clusters = collect_tuples(models.trip_segments(spark, medium_dir))
    assert check_cluster_fit(load_expected_trips(medium_dir), clusters) <= 0.3


def test_segments_converge_despite_outliers(spark, awkward_dir):
    check_cluster_fit(
        load_expected_trips(awkward_dir),
        collect_tuples(models.trip_segments(spark, awkward_dir)),
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_segment_count_matches_distinct_trip_count_up_to_four(spark, distinct):
    rows = [trip(trip_distance=2 + i / 1000) for i in range(distinct)] * 5
    clusters = segments.segment_trips(make_metrics_df(spark, rows))
    assert collect_tuples(clusters, "trip_count") == [(5,)] * distinct


def test_anomalies_are_scored_per_route(spark):
    rng = random.Random(0)

    def make_route_trip(zone, miles, **overrides):
        defaults = {
            "seconds": round(miles * 300 * rng.uniform(0.8, 1.2)),
            "trip_distance": miles * rng.uniform(0.9, 1.1),
            "fare_amount": round(miles * 4 * rng.uniform(0.9, 1.1), 2),
        }
        return trip(dolocationid=zone, **defaults | overrides)

    rows = [
        *(
            make_route_trip(zone, miles)
            for zone, miles in ((2, 1), (3, 15))
            for _ in range(200)
        ),
        make_route_trip(2, 1, fare_amount=60, total_amount=1),
        make_route_trip(3, 15, fare_amount=4, total_amount=2),
        make_route_trip(2, 1, trip_distance=15.0, seconds=1200, total_amount=3),
    ]
    flagged = anomalies.score_anomalies(make_metrics_df(spark, rows)).where(
        "is_anomaly"
    )
    reasons = collect_by_key(flagged, "total_amount", "reason")
    assert reasons == {1: "high fare", 2: "low fare", 3: "high distance"}


def test_every_clean_trip_has_anomaly_score_and_reason(spark, any_dir):
    scored = as_pandas(models.trip_anomaly_scores(spark, any_dir).toArrow())
    assert len(scored) == len(load_expected_trips(any_dir))
    assert np.isfinite(scored.anomaly_score).all() and scored.reason.notna().all()


def test_flags_all_impossible_speeds_with_low_overall_anomaly_rate(spark, medium_dir):
    scored = as_pandas(models.trip_anomaly_scores(spark, medium_dir).toArrow())
    has_impossible_speed = (
        scored.trip_distance > 200 * scored.trip_duration_minutes / 60
    )
    assert has_impossible_speed.any() and scored.is_anomaly[has_impossible_speed].all()
    assert scored.is_anomaly.mean() < 0.02
