"""Queries that fit models to the readings. Any evaluation uses held-out days or rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.models import calibration, faults, forecast, microclimates
from loamline.models.drift import detect_drift_periods
from loamline.models.imputation import impute
from loamline.models.levels import compute_adjusted_levels
from loamline.models.units import repair_units
from loamline.operators.cleaning import deduplicate_by_arrival
from loamline.operators.enrich import (
    calibrate,
    filter_valid_timestamps,
    with_date,
    with_instant,
)
from loamline.operators.trends import compute_daily_averages
from loamline.queries.inputs import (
    read_calibrated_values,
    read_clean_values,
    read_flagged_values,
    read_raw_rows,
)
from loamline.rules import Rules
from loamline.schema import READING_KEY, SERIES_DAY_KEY
from loamline.scratch import materialize, create_scratch_folder
from loamline.sources.tables import read_rules, read_table

# Models are trained on the days before this date and applied from this date onwards.
HOLDOUT_START_DATE = date(2025, 3, 27)


def learn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write a calibration per bench-checked sensor, with fitted and default-rule RMSE."""
    rules = read_rules(spark, data_dir, ranges=False)
    path = create_scratch_folder(spark, "calibrations").path
    calibrations = calibration.fit_calibrations(
        read_table(spark, data_dir, "bench_checks"), rules
    )
    calibrations.write.parquet(path)
    return spark.read.schema(calibrations.schema).parquet(path)


def learned_calibration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the fitted calibrations would change each series' values and anomaly flags."""
    rules = read_rules(spark, data_dir)
    calibrations = calibration.fit_calibrations(
        read_table(spark, data_dir, "bench_checks"), rules
    )
    return calibration.compute_calibration_impact(
        read_clean_values(spark, data_dir), calibrations, rules
    )


def weather_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' weather-adjusted level, to compare sensors active on different days."""
    return compute_adjusted_levels(
        _compute_valid_daily_averages(spark, data_dir, read_rules(spark, data_dir))
    )


def classify_faulty_days(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Score each series-day from ``holdout_start`` onwards with a model trained on earlier labels.

    The model is saved to the new folder ``model_path``, or else to a scratch folder until app exit.
    """
    rules = read_rules(spark, data_dir)
    path = model_path or create_scratch_folder(spark, "fault-model").path
    features = faults.build_daily_features(
        read_flagged_values(spark, data_dir, rules), rules.clock
    )
    labels = faults.build_daily_labels(read_table(spark, data_dir, "fault_labels"))
    examples = materialize(features.join(labels, list(SERIES_DAY_KEY), "left"))
    is_holdout = F.col("date") >= holdout_start
    faults.FaultModel.fit(examples.filter(~is_holdout)).save(spark, path)
    scored = faults.FaultModel.load(spark, path).score(examples.filter(is_holdout))
    return scored.select(*SERIES_DAY_KEY, "row_count", "label", "score")


def forecast_daily_average(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each series-day from ``holdout_start`` on, with actuals and a rolling-mean baseline.

    The model is saved to the new folder ``model_path``, or else to a scratch folder until app exit.
    """
    rules = read_rules(spark, data_dir)
    path = model_path or create_scratch_folder(spark, "forecast-model").path
    daily_averages = _compute_valid_daily_averages(spark, data_dir, rules)
    examples = forecast.build_forecast_examples(daily_averages, rules.trend_days)
    is_holdout = F.col("date") >= holdout_start
    forecast.ForecastModel.fit(examples.filter(~is_holdout), rules).save(spark, path)
    predictions = forecast.ForecastModel.load(spark, path).predict(
        examples.filter(is_holdout), rules
    )
    return predictions.select(*SERIES_DAY_KEY, "actual", "baseline", "forecast")


def impute_missing_values(
    spark: SparkSession, data_dir: str, holdout_every: int = 20
) -> DataFrame:
    """Impute missing values, plus one in ``holdout_every`` valid values to measure accuracy."""
    rules = read_rules(spark, data_dir)
    value = F.col("value_calibrated")
    deduplicated = deduplicate_by_arrival(
        read_raw_rows(spark, data_dir).drop("battery_level")
    )
    readings = filter_valid_timestamps(
        calibrate(deduplicated.dropna(subset="sensor_id"), rules)
    )
    is_holdout = (F.col("file_row") % holdout_every == 0) & rules.in_range(
        value
    ).eqNullSafe(True)
    rows = readings.select(*READING_KEY, "instant", value, is_holdout.alias("held_out"))
    imputed = impute(rows, rules, hidden=F.col("held_out"))
    return imputed.select(*READING_KEY, "held_out", value.alias("actual"), "estimate")


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four microclimates by the shape of their daily temperature curve."""
    rules = read_rules(spark, data_dir)
    valid_readings = read_flagged_values(spark, data_dir, rules).filter(
        ~F.col("anomalous_reading")
    )
    temperatures = valid_readings.filter(F.col("reading_type") == "temperature")
    return microclimates.cluster_profiles(
        microclimates.build_daily_profiles(temperatures, rules.clock)
    )


def detect_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a series drifted while in range, with the correction for each."""
    rules = read_rules(spark, data_dir)
    return detect_drift_periods(
        read_flagged_values(spark, data_dir, rules), rules.clock
    )


def repair_unit_mixups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fleets' temperature and soil moisture, fixing Fahrenheit and percent values."""
    rules = read_rules(spark, data_dir, ranges=False)

    def repair_table(table: str) -> DataFrame:
        readings = with_instant(
            read_clean_values(spark, data_dir, table).select(*READING_KEY, "value")
        )
        return repair_units(readings, rules.clock).select(
            F.lit(table).alias("origin"), "*"
        )

    repaired = (
        repair_table("readings")
        .unionByName(repair_table("retrofit_readings"))
        .drop("instant")
    )
    return repaired.withColumn(
        "value_calibrated", rules.calibrated(F.col("value_repaired"))
    )


def _compute_valid_daily_averages(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    calibrated = read_calibrated_values(spark, data_dir, rules)
    valid_readings = calibrated.filter(rules.in_range(F.col("value_calibrated")))
    return compute_daily_averages(
        with_date(valid_readings, rules.clock), "value_calibrated"
    )
