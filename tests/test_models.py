"""Test models and estimates against NumPy reference implementations and on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from crankline import schemas
from crankline.functions import clock
from crankline.models import habits, heart, phases
from crankline.plans.workouts import HEART_RATE_QUANTILES
from crankline.queries import health, learning, sql, usage
from crankline.sources.datasets import RIDERS, RIDES
from tests import fleet
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.1"


def table(data_dir, query):
    relation = query_duckdb(data_dir, query)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def add_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns]).astype(float)


def rmse(predicted, actual):
    return np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def test_power_rmse_is_no_worse_than_least_squares(spark, data):
    samples = table(data, sql.text("ride_samples")).dropna(subset=["rpm", "resistance"])
    is_train = samples.power.notna() & (samples.sample_time < learning.POWER_CUTOFF)
    result = learning.predict_power(spark, data).toPandas()
    assert_same_rows(
        *(zip(pdf.ride_id, pdf.msg_offset) for pdf in (result, samples[~is_train]))
    )
    assert (result.predicted_power >= 0).all()

    def build_features(pdf):
        return add_intercept(pdf.rpm, pdf.resistance, pdf.rpm * pdf.resistance)

    weights = np.linalg.lstsq(
        build_features(samples[is_train]), samples[is_train].power
    )[0]
    scored = result.dropna(subset="power")
    assert rmse(scored.predicted_power, scored.power) <= rmse(
        build_features(scored) @ weights, scored.power
    ) * (1 + 1e-6)


def test_calibration_matches_closed_form_ridge_solution(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rides = table(data_dir, sql.read_fact_sql("ride_power_levels")).dropna()
    bike_dummies = pd.get_dummies(rides.bike_id)
    X = np.hstack([bike_dummies, pd.get_dummies(rides.user_id)]).astype(float)
    effects = np.linalg.solve(
        X.T @ X + 2 * np.eye(X.shape[1]), X.T @ (rides.y - rides.y.mean())
    )
    result = (
        learning.bike_power_calibration(spark, data_dir)
        .toPandas()
        .sort_values("bike_id")
    )
    assert list(zip(result.bike_id, result.ride_count)) == list(
        bike_dummies.sum().items()
    )
    np.testing.assert_allclose(
        result.power_factor, np.exp(effects[: bike_dummies.shape[1]]), rtol=1e-8
    )


@pytest.mark.parametrize("spikes", [(), (65_535, 2**31 - 1)])
def test_heart_rate_limits_cover_90_percent_of_peaks_and_beat_global_quantile(
    spark, data, spikes
):
    riders = RIDERS.read_in(spark, data)
    user_id = (
        riders.where("age BETWEEN 20 AND 30 AND weight_kg BETWEEN 50 AND 90")
        .first()
        .user_id
    )
    outliers = [
        fleet.ride(-peak, user_id, datetime(2023, 12, 1), max_heart_rate_bpm=peak)
        for peak in spikes
    ]
    rides = RIDES.read_in(spark, data).union(
        fleet.make_dataframe(spark, outliers, schemas.RIDES)
    )
    limits = heart.predict_heart_rate_limits(
        rides, riders, datetime(2024, 1, 17)
    ).toPandas()
    examples = table(data, sql.read_fact_sql("heart_rate_examples")).merge(
        limits, how="left", validate="many_to_one"
    )
    training = examples[examples.trains]
    held_out = examples[~examples.trains]

    def pinball_loss(limit):
        residual = held_out.peak - limit
        return np.maximum(0.9 * residual, -0.1 * residual).mean(skipna=False)

    assert 0.89 <= (training.peak <= training.upper_limit).mean() <= 0.91
    assert pinball_loss(held_out.upper_limit) < pinball_loss(
        training.peak.quantile(0.9)
    )


def test_alert_risk_log_loss_is_no_worse_than_logistic_regression(spark, data):
    examples = table(data, sql.read_fact_sql("heart_rate_examples"))
    X = add_intercept(
        examples.age, examples.weight_kg, examples.resistance, examples.rpm
    )
    labels = (examples.peak > 220 - examples.age).to_numpy()
    is_train = examples.trains.to_numpy()
    weights, X_train = np.zeros(5), X[is_train]
    for _ in range(25):
        probs = 1 / (1 + np.exp(-X_train @ weights))
        weights += np.linalg.solve(
            X_train.T * (probs * (1 - probs)) @ X_train,
            X_train.T @ (labels[is_train] - probs),
        )

    def log_loss(risk):
        return -np.log(np.where(labels[~is_train], risk, 1 - risk)).mean()

    result = learning.predict_alert_risk(spark, data).toPandas()
    held_out = examples[~is_train].merge(result, how="left", validate="one_to_one")
    assert (
        len(result) == len(held_out) and (held_out.exceeded == labels[~is_train]).all()
    )
    assert log_loss(held_out.risk) <= 1.005 * log_loss(
        1 / (1 + np.exp(-X[~is_train] @ weights))
    )


def test_mahalanobis_distances_match_numpy(spark, data):
    points = (
        table(data, sql.read_fact_sql("effort_points"))
        .set_index("ride_id")
        .sort_index()
        .to_numpy(float)
    )
    centered = points - points.mean(axis=0)
    expected = np.sqrt(
        (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(axis=1)
    )
    result = learning.unusual_rides(spark, data).toPandas().sort_values("ride_id")
    np.testing.assert_allclose(result.distance, expected, rtol=1e-9)
    assert list(result.is_unusual) == list(expected > 5)


@pytest.mark.parametrize(
    "last", [lambda features: features[0] - 3 * features[1], lambda features: 61]
)
def test_distance_is_null_when_a_feature_is_constant_or_collinear(spark, last):
    values = np.random.default_rng(1).integers(50, 200, (40, 4)).tolist()
    rows = [
        fleet.ride(i, 1, **dict(zip(heart.EFFORT_FEATURES, [*v, last(v)])))
        for i, v in enumerate(values)
    ]
    result = heart.score_ride_anomalies(
        fleet.make_dataframe(spark, rows, schemas.RIDES)
    )
    assert_same_rows(result, [(ride_id, None, None) for ride_id in range(40)])


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_beats_recency_baseline_without_data_leakage(spark, data):
    result = learning.predict_rider_churn(spark, data)
    assert_matches_sql(
        result.drop("churn_probability"), data, sql.read_fact_sql("churn_outcomes")
    )
    riders = result.toPandas().sort_values("user_id")
    recency_auc = roc_auc(-riders.last_start.astype("int64"), riders.churned)
    assert roc_auc(riders.churn_probability, riders.churned) >= recency_auc + 0.01

    history = RIDES.read_in(spark, data).where(
        col("start_time") < clock.timestamp_lit(learning.RIDES_CUTOFF)
    )
    history_result = (
        habits.predict_churn(history, learning.RIDES_CUTOFF)
        .toPandas()
        .sort_values("user_id")
    )
    np.testing.assert_allclose(
        history_result.churn_probability, riders.churn_probability, atol=1e-9, rtol=0
    )


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data):
    result = learning.rider_segments(spark, data)
    assert_matches_sql(result.drop("segment"), data, sql.read_fact_sql("rider_means"))
    riders = result.toPandas()
    points = riders[list(habits.STYLE_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array([points[labels == label].mean(axis=0) for label in range(4)])

    inertias = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(100):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        inertias.append(compute_squared_distances(centroids).min(axis=1).sum())
    segment_distances = compute_squared_distances(
        compute_centroids(riders.segment.to_numpy())
    )
    assert (segment_distances.argmin(axis=1) == riders.segment).mean() >= 0.99
    assert segment_distances[
        np.arange(len(points)), riders.segment
    ].sum() <= 1.05 * min(inertias)


@pytest.mark.parametrize("styles", [1, 3, 4])
def test_assigns_one_segment_per_distinct_point_when_at_most_k(spark, styles):
    rows = [
        fleet.ride(user, user, avg_rpm=60 + max(0, styles - 1 - user) ** 9)
        for user in range(50)
    ]
    result = habits.cluster_riding_styles(
        fleet.make_dataframe(spark, rows, schemas.RIDES)
    )
    assert sorted(
        row.segment for row in result.select("mean_rpm", "segment").distinct().collect()
    ) == [*range(styles)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data):
    counts = (
        table(data, sql.read_fact_sql("hourly_ride_starts"))
        .set_index("hour_start")
        .starts
    )
    result = (
        learning.forecast_hourly_rides(spark, data).toPandas().sort_values("hour_start")
    )
    assert list(result.hour_start) == list(
        pd.date_range(learning.FORECAST_CUTOFF, periods=168, freq="h")
    )
    assert list(result.actual_rides) == list(
        counts.reindex(result.hour_start, fill_value=0)
    )
    last_week = counts.reindex(result.hour_start - timedelta(days=7), fill_value=0)
    assert rmse(result.forecast_rides, result.actual_rides) < 0.9 * rmse(
        last_week, result.actual_rides
    )

    history = RIDES.read_in(spark, data).where(
        col("start_time") < clock.timestamp_lit(learning.FORECAST_CUTOFF)
    )
    history_result = (
        habits.hourly_forecast(history, learning.FORECAST_CUTOFF)
        .toPandas()
        .sort_values("hour_start")
    )
    assert list(history_result.forecast_rides) == list(result.forecast_rides)


def test_detects_phases_of_interval_workout(spark, tiny_blocks):
    intervals = [
        (20, 60, 70),
        (25, 65, 80),
        (50, 90, 220),
        (55, 90, 240),
        (20, 60, 75),
        (20, 0, 0),
        (50, 90, 230),
    ]
    lines = []
    for resistance, rpm, watts in intervals:
        for jitter in (0.95, 1.0, 1.05):
            lines += [
                fleet.ride_line(0, 1, resistance),
                fleet.telemetry_line(0, 120, rpm, f"{watts * jitter:.8f}"),
            ]
    lines.append(fleet.telemetry_line(0, rpm="", power="nan"))
    result = phases.detect_workout_phases(
        fleet.make_dataframe(
            spark, fleet.make_staged_rows(lines) * 2, schemas.STAGED_LOGS
        )
    )
    assert [
        (row.phase_no, row.phase, row.readings) for row in sorted(result.collect())
    ] == [
        (1, "warm_up", 6),
        (2, "work", 6),
        (3, "recovery", 3),
        (4, "pause", 3),
        (5, "work", 4),
    ]


def test_phases_without_power_fall_back_to_cadence_and_resistance_then_heart_rate(
    spark,
):
    rpm_lines, hrt_lines = [], []
    for resistance, rpm, hrt in [
        (20, 60, 90),
        (50, 90, 160),
        (21, 60, 95),
        (52, 90, 165),
    ]:
        rpm_lines += [
            fleet.ride_line(0, 1, resistance),
            fleet.telemetry_line(0, 99, rpm, power=""),
        ]
        hrt_lines += [
            fleet.ride_line(0, 1, resistance),
            fleet.telemetry_line(0, hrt, rpm="", power=""),
        ]
    staged = fleet.make_dataframe(
        spark,
        fleet.make_staged_rows(rpm_lines)
        + fleet.make_staged_rows(hrt_lines, ride_id=2),
        schemas.STAGED_LOGS,
    )
    labels = [
        row.phase for row in sorted(phases.detect_workout_phases(staged).collect())
    ]
    assert labels == ["warm_up", "work", "recovery", "work"] * 2


def test_phases_cover_every_reading_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = (
        learning.workout_phases(spark, data_dir)
        .toPandas()
        .sort_values(["ride_id", "phase_no"])
    )
    reading_counts = table(data_dir, sql.text("ride_samples")).ride_id.value_counts()
    assert (
        result.groupby("ride_id").readings.sum().to_dict() == reading_counts.to_dict()
    )
    assert not (
        result.first_offset <= result.groupby("ride_id").last_offset.shift()
    ).any()
    power_by_phase = result.groupby("phase").mean_power.mean()
    assert power_by_phase["work"] > max(
        power_by_phase["warm_up"], power_by_phase["recovery"]
    )
    assert ((result.phase == "pause") == (result.mean_rpm == 0)).all()


def test_approx_active_riders_are_within_tolerance(spark, data):
    exact_rows = sorted(
        query_duckdb(data, sql.read_fact_sql("exact_active_riders")).fetchall()
    )
    for estimated, exact in zip(
        sorted(usage.approx_active_riders(spark, data).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)


def test_approx_heart_rate_percentiles_are_within_rank_tolerance(spark, data):
    hrt_by_age = {
        age: group.hrt
        for age, group in table(data, sql.read_fact_sql("readings_by_age")).groupby(
            "age"
        )
    }
    result = health.approx_heart_rate_percentiles(spark, data).collect()
    assert sorted(row.age for row in result) == sorted(hrt_by_age)
    for row in result:
        values = hrt_by_age[row.age]
        assert (row.readings, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in HEART_RATE_QUANTILES.items():
            assert (values == row[name]).any()
            assert (
                (values < row[name]).mean() - 0.002
                <= quantile
                <= (values <= row[name]).mean() + 0.002
            )
