"""Tests that validate models against exact solutions, injected effects and holdout data."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from loamline import scratch
from loamline.functions.times import UTC
from loamline.models import faults
from loamline.models.drift import detect_drift_periods
from loamline.models.forecast import FEATURES, ForecastModel, build_forecast_examples
from loamline.models.imputation import impute
from loamline.models.levels import compute_adjusted_levels
from loamline.models.logistic import fit_logistic
from loamline.models.microclimates import cluster_profiles
from loamline.models.units import repair_units
from loamline.queries import learning, learning_sql
from loamline.rules import DEFAULT_RANGES, Rules
from tests import samples
from tests.comparing import assert_same_rows, run_sql
from tests.samples import make_dataframe

HOLDOUT_FILTER = pc.field("date") >= learning.HOLDOUT_START_DATE
DAILY_SCHEMA = "sensor_id string, reading_type string, date date, daily_avg double"
TIME_SERIES_SCHEMA = (
    "sensor_id string, reading_type string, instant timestamp, value_calibrated double"
)
START_TIME = datetime(2025, 6, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def day(offset):
    return date(2025, 6, 1) + timedelta(offset)


def test_fault_scores_rank_faulty_holdout_days_highest(spark, data_dir, medium_dir):
    scored = learning.classify_faulty_days(spark, data_dir).toArrow()
    expected = run_sql(data_dir, learning_sql.LABELLED_DAYS).filter(HOLDOUT_FILTER)
    assert_same_rows(scored.drop_columns("score"), expected)
    scored_pdf = scored.to_pandas()
    assert scored_pdf.score.between(0, 1).all()
    if data_dir == medium_dir:
        faulty_scores, healthy_scores = (
            scored_pdf.score[scored_pdf.label.eq(label)].values
            for label in (True, False)
        )
        assert np.greater.outer(faulty_scores, healthy_scores).mean() >= 0.9


def test_holdout_labels_do_not_affect_scores(spark, awkward_dir, tmp_path):
    tables = samples.make_edge_case_tables()
    train_filter = pc.field("local_date") < learning.HOLDOUT_START_DATE
    tables["fault_labels"] = tables["fault_labels"].filter(train_filter)
    with_all_labels, with_train_labels = (
        sorted(learning.classify_faulty_days(spark, input_dir).drop("label").collect())
        for input_dir in (awkward_dir, samples.write_tables(tmp_path, tables))
    )
    assert with_all_labels and with_all_labels == with_train_labels


def test_fault_model_learns_predictive_feature(spark):
    examples = [(1.0, 0.0, 0.0, 0.0, False), (0.0, 1.0, 0.0, 0.0, True)] * 50
    features_ddl = ", ".join(f"{name} double" for name in faults.FAULT_FEATURES)
    train_df = make_dataframe(spark, examples, f"{features_ddl}, label boolean")
    scores = {
        row.label: row.score
        for row in faults.FaultModel.fit(train_df).score(train_df).collect()
    }
    assert scores[False] < 0.05 and scores[True] > 0.95


def test_logistic_fit_converges_from_poor_prior(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.01, 500)
    labels = rng.random(500) < 1 / (1 + np.exp(1 - 150 * x))
    train_df = make_dataframe(
        spark, [*zip(x, labels), (None, True), (1.0, None)], "x double, label boolean"
    )
    intercept, slope = fit_logistic(
        train_df, {"intercept": 12.0, "x": 0.0}, 1e-4
    ).values()
    errors = 1 / (1 + np.exp(-intercept - slope * x)) - labels
    gradient = errors.sum() + 1e-4 * (intercept - 12), errors @ x + 1e-4 * slope
    assert gradient == pytest.approx((0, 0), abs=1e-6) and 100 < slope < 200


def test_models_saved_to_model_path_load_in_new_session(spark, awkward_dir, tmp_path):
    with scratch.scope():
        learning.classify_faulty_days(
            spark, awkward_dir, model_path=str(tmp_path / "faults")
        )
        learning.forecast_daily_average(
            spark, awkward_dir, model_path=str(tmp_path / "forecast")
        )
    new_session = spark.newSession()
    features_df = new_session.range(1).select(
        *(F.lit(0.5).alias(name) for name in faults.FAULT_FEATURES)
    )
    assert (
        0
        < faults.FaultModel.load(new_session, str(tmp_path / "faults"))
        .score(features_df)
        .first()
        .score
    )
    assert isinstance(
        ForecastModel.load(new_session, str(tmp_path / "forecast")), ForecastModel
    )


def test_forecasts_outperform_rolling_mean_on_holdout_days(spark, data_dir, medium_dir):
    forecasts = learning.forecast_daily_average(spark, data_dir).toArrow()
    expected = (
        run_sql(data_dir, learning_sql.VALID_DAILY_AVERAGES)
        .filter(HOLDOUT_FILTER)
        .drop_null()
    )
    assert_same_rows(forecasts.drop_columns("forecast"), expected)
    forecasts_pdf = forecasts.to_pandas()
    assert np.isfinite(forecasts_pdf.forecast).all()
    if data_dir == medium_dir:
        errors = (
            forecasts_pdf[["forecast", "baseline"]]
            .sub(forecasts_pdf.actual, axis=0)
            .abs()
        )
        errors = errors.groupby(forecasts_pdf.reading_type).mean()
        assert (errors.forecast / errors.baseline).mean() <= 0.8


def test_forecast_features_do_not_leak_same_day_or_future_values(spark):
    def build_features(delta):
        values = {
            (s, n): n * n + ord(s) + delta * (n >= 5) for s in "ab" for n in range(9)
        }
        daily_df = make_dataframe(
            spark,
            [(s, "t", day(n), v * 1.0) for (s, n), v in values.items()],
            DAILY_SCHEMA,
        )
        examples_df = build_forecast_examples(daily_df, days=7).where(
            F.col("date") <= day(5)
        )
        return examples_df.select("sensor_id", "date", "baseline", *FEATURES)

    assert_same_rows(build_features(delta=0), build_features(delta=1000))


def test_imputation_outperforms_series_mean_on_holdout_values(
    spark, data_dir, medium_dir
):
    imputed = learning.impute_missing_values(spark, data_dir).toArrow()
    expected = run_sql(data_dir, learning_sql.ROWS_TO_IMPUTE)
    assert_same_rows(
        imputed.drop_columns("estimate"), expected.drop_columns("naive_guess")
    )
    merged_pdf = imputed.to_pandas().merge(expected.to_pandas())
    for reading_type, group in merged_pdf.groupby("reading_type"):
        assert group.estimate.between(*DEFAULT_RANGES[reading_type]).all()
        mae = group[["estimate", "naive_guess"]].sub(group.actual, axis=0).abs().mean()
        assert data_dir != medium_dir or mae.estimate <= mae.naive_guess / 2


def test_imputation_follows_fleet_trend_without_leaking_masked_value(spark):
    series = {"a": [10.0, 40.0, 10.0], "b": [20.0, 99.0, 20.0], "never": [None]}
    rows = [
        (
            sensor_id,
            "humidity",
            START_TIME + timedelta(hours=hour + 9 * (sensor_id == "never")),
            value,
        )
        for sensor_id, values in series.items()
        for hour, value in enumerate(values)
    ]
    imputed_df = impute(
        make_dataframe(spark, rows, TIME_SERIES_SCHEMA),
        Rules(),
        F.col("value_calibrated") == 99,
    )
    assert {row.sensor_id: row.estimate for row in imputed_df.collect()} == {
        "b": 45,
        "never": 50,
    }


def test_adjusted_levels_match_dense_least_squares_fit(spark, data_dir):
    levels = learning.weather_adjusted_levels(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in levels}
    observations = run_sql(data_dir, learning_sql.VALID_DAILY_AVERAGES).to_pandas()
    assert len(actual) == len(observations.groupby(["sensor_id", "reading_type"]))
    for reading_type, type_pdf in observations.groupby("reading_type"):
        day_dummies = pd.get_dummies(type_pdf.date, dtype=float)
        # With this scaling, the minimum-norm solution is the one with zero-mean day effects.
        day_dummies = day_dummies / np.sqrt(day_dummies.sum())
        centred = day_dummies - day_dummies.groupby(type_pdf.sensor_id).transform(
            "mean"
        )
        day_effects = (
            day_dummies.values
            @ np.linalg.lstsq(centred, type_pdf.actual, rcond=1e-10)[0]
        )
        for sensor_id, sensor_pdf in type_pdf.assign(
            level=type_pdf.actual - day_effects
        ).groupby("sensor_id"):
            expected = (
                len(sensor_pdf),
                sensor_pdf.actual.mean(),
                sensor_pdf.level.mean(),
            )
            assert actual[sensor_id, reading_type] == pytest.approx(expected, rel=1e-9)


def test_adjusted_levels_handle_chained_overlaps_and_disconnected_groups(spark):
    chain_rows = [
        (f"c{n}", "t", day(n + k), 10.0 * n + (n + k) ** 2)
        for n in range(4)
        for k in (0, 1)
    ]
    disconnected_rows = [
        ("x", "t", day(50), 1.0),
        ("x", "t", day(51), 3.0),
        ("y", "t", day(51), 9.0),
    ]
    actual = compute_adjusted_levels(
        make_dataframe(spark, chain_rows + disconnected_rows, DAILY_SCHEMA)
    ).collect()
    expected = {f"c{n}": 10 * n + 5.5 for n in range(4)} | {"x": 7 / 3, "y": 25 / 3}
    assert {row.sensor_id: row.adjusted_level for row in actual} == pytest.approx(
        expected
    )


def compute_best_clustering_cost(points, num_restarts=300):
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(num_restarts):
        centroids = rng.permutation(points)[:4]
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in set(assignments)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_microclimate_clustering_is_near_optimal(spark, data_dir):
    clusters_pdf = (
        learning.cluster_daily_profiles(spark, data_dir)
        .toPandas()
        .set_index("sensor_id")
    )
    hourly_pdf = run_sql(data_dir, learning_sql.HOURLY_TEMPERATURES).to_pandas()
    curves = hourly_pdf.pivot(
        index="sensor_id", columns="hour_of_day", values="mean"
    ).dropna()
    clusters_pdf = clusters_pdf.sort_index()
    assert list(clusters_pdf.index) == list(curves.index)
    if len(clusters_pdf):
        profiles = curves.sub(curves.mean(axis=1), axis=0)
        residuals = profiles - profiles.groupby(clusters_pdf.cluster).transform("mean")
        assert clusters_pdf.distance.values == pytest.approx(
            np.linalg.norm(residuals, axis=1), abs=1e-8
        )
        assert clusters_pdf.swing.values == pytest.approx(
            np.ptp(profiles.values, axis=1)
        )
        assert list(clusters_pdf.cluster.unique()) == list(
            range(min(4, len(clusters_pdf)))
        )
        centroids = profiles.groupby(clusters_pdf.cluster).mean().values
        assignments = (
            ((profiles.values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert list(assignments) == list(clusters_pdf.cluster)
        assert (clusters_pdf.distance**2).sum() <= 1.1 * compute_best_clustering_cost(
            profiles.values
        ) + 1e-9


def test_identical_profiles_share_a_cluster(spark):
    profiles = [(f"s{n}", [float(n % 2), -float(n % 2)] * 12) for n in range(6)]
    clusters_df = cluster_profiles(
        make_dataframe(spark, profiles, "sensor_id string, profile array<double>")
    )
    assert [row.cluster for row in sorted(clusters_df.collect())] == [0, 1] * 3


def test_distinguishes_drift_from_step_changes_noise_and_weather(spark):
    rng = random.Random(5)
    injected_effects = {
        "creeping": lambda days: -0.3 * max(0, days - 8),
        "repaired": lambda days: 1.0 * (days - 10) * (10 < days < 16),
        "jumped": lambda days: 6.0 * (days > 14),
        "noisy": lambda days: rng.gauss(0, 3),
        **{f"early-{n}": lambda days, n=n: 0.3 * max(0, days - n) for n in range(3)},
    }
    rows = [
        (
            sensor_id,
            "temperature",
            START_TIME + timedelta(hours=hour),
            20
            + sensor_index % 5
            + 4 * math.sin(hour * math.tau / 24)
            + 3 * math.sin(hour / 70)
            + rng.gauss(0, 0.3)
            + injected_effects.get(sensor_id, lambda days: 0)(hour / 24),
        )
        for sensor_index, sensor_id in enumerate(
            [*injected_effects, *(f"sound-{n}" for n in range(30))]
        )
        for hour in range(28 * 24)
    ]
    flagged_df = make_dataframe(spark, rows, TIME_SERIES_SCHEMA).withColumn(
        "anomalous_reading", F.lit(False)
    )
    gradual_drift, *early_drifts, repaired_drift = sorted(
        detect_drift_periods(flagged_df, UTC).collect()
    )

    assert [period.sensor_id for period in early_drifts] == [
        "early-0",
        "early-1",
        "early-2",
    ]
    for start_day, period in enumerate(early_drifts):
        assert abs((period.started_on - day(start_day)).days) <= 2
        assert period.correction == pytest.approx(-0.3 * (27.5 - start_day), rel=0.1)
    assert (gradual_drift.sensor_id, gradual_drift.ongoing) == ("creeping", True)
    assert day(8) <= gradual_drift.started_on <= day(10)
    assert gradual_drift.drift_per_day == pytest.approx(-0.3, rel=0.1)
    assert gradual_drift.correction == pytest.approx(0.3 * 19.5, rel=0.1)
    assert (repaired_drift.sensor_id, repaired_drift.ongoing) == ("repaired", False)
    assert repaired_drift.last_seen_on == day(15)


def test_soil_drying_cycles_are_not_flagged_as_drift(spark):
    rows = [
        (
            f"s{n}",
            "soil_moisture",
            START_TIME + timedelta(hours=hour),
            0.9 - (hour + 37 * n) % 200 / 900,
        )
        for n in range(12)
        for hour in range(0, 28 * 24, 3)
    ]
    flagged_df = make_dataframe(spark, rows, TIME_SERIES_SCHEMA).withColumn(
        "anomalous_reading", F.lit(False)
    )
    assert detect_drift_periods(flagged_df, UTC).collect() == []


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_drift_detection_handles_edge_case_and_empty_tables(spark, request, folder):
    assert (
        learning.detect_sensor_drift(spark, request.getfixturevalue(folder)).collect()
        == []
    )


def test_inferred_units_match_unambiguous_cases(spark, data_dir):
    actual = learning.repair_unit_mixups(spark, data_dir).toArrow()
    expected = run_sql(data_dir, learning_sql.UNIT_EVIDENCE)
    assert_same_rows(
        actual.select(expected.column_names[:-1]), expected.drop_columns("evidence")
    )
    merged_pdf = actual.to_pandas().merge(expected.to_pandas())
    value = merged_pdf.value
    conversions = {
        "native": value,
        "fahrenheit": (value - 32) / 1.8,
        "percent": value / 100,
    }
    expected_values = np.select(
        [merged_pdf.unit == unit for unit in conversions],
        [*conversions.values()],
        np.nan,
    )
    assert np.array_equal(merged_pdf.value_repaired, expected_values)
    for evidence, group in merged_pdf.groupby("evidence"):
        accuracy = (
            group.unit == (evidence if evidence in conversions else "native")
        ).mean()
        assert len(group) < 200 or accuracy >= (
            0.999 if evidence == "ordinary" else 0.95
        ), evidence


def test_distinguishes_fahrenheit_from_offsets_and_spikes(spark):
    def simulate_reading(hour):
        celsius = 22 + 5 * math.sin(hour * math.tau / 24)
        if 90 <= hour < 150 or 250 <= hour < 255 or hour == 30:
            return celsius * 1.8 + 32
        return celsius + 50 * (160 <= hour < 220)

    rows = [
        ("s", "temperature", START_TIME + timedelta(hours=h), simulate_reading(h))
        for h in range(300)
    ]
    readings_df = make_dataframe(spark, rows, TIME_SERIES_SCHEMA).withColumnRenamed(
        "value_calibrated", "value"
    )
    units = [
        row.unit for row in repair_units(readings_df, UTC).orderBy("instant").collect()
    ]
    fahrenheit_hours = [hour for hour, unit in enumerate(units) if unit == "fahrenheit"]
    assert fahrenheit_hours == [*range(90, 150), *range(250, 255)]
