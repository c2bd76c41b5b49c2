"""Per-sensor calibration, fitted to bench checks against a reference instrument."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.functions.numbers import finite_or_null
from loamline.operators.relational import null_safe_join
from loamline.rules import Rules
from loamline.schema import SERIES_KEY
from loamline.scratch import materialize, materialize_with_join_hint

# Errors below this are far under any sensor's resolution and are reported as 0.
RMSE_TOLERANCE = 0.0001


def fit_calibrations(bench_checks: DataFrame, rules: Rules) -> DataFrame:
    """Fit a least-squares regression of ``true_value`` on ``raw_value`` for each checked series.

    A series needs two distinct raw values to be ``fitted``; otherwise it falls back to the rule for
    its type. ``rmse`` and ``rule_rmse`` are the errors of the returned calibration and of that rule.
    """
    raw_value = F.col("raw_value")
    true_value = F.col("true_value")
    finite_cols = finite_or_null(raw_value).alias("raw_value"), finite_or_null(
        true_value
    ).alias("true_value")
    checks = materialize(
        bench_checks.select("check_id", *SERIES_KEY, *finite_cols).dropna().distinct()
    )

    can_fit = F.min(raw_value) < F.max(raw_value)
    slope = F.when(can_fit, F.regr_slope(true_value, raw_value)).otherwise(
        rules.multiplier()
    )
    intercept = F.when(can_fit, F.regr_intercept(true_value, raw_value)).otherwise(
        rules.value_offset()
    )
    coefficients = checks.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("checks"),
        can_fit.alias("fitted"),
        slope.alias("multiplier"),
        intercept.alias("value_offset"),
    )
    fit_rmse = _rmse(_apply_linear_calibration(raw_value) - true_value)
    rule_rmse = _rmse(rules.calibrated(raw_value) - true_value)
    return (
        null_safe_join(
            checks, materialize_with_join_hint(coefficients), SERIES_KEY, "inner"
        )
        .groupBy(*coefficients.columns)
        .agg(F.least(fit_rmse, rule_rmse).alias("rmse"), rule_rmse.alias("rule_rmse"))
    )


def apply_calibrations(
    readings: DataFrame, calibrations: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``value_recalibrated`` using the series' fitted calibration, or else its type's rule."""
    value = finite_or_null(F.col("value"))
    coefficients = materialize_with_join_hint(
        calibrations.filter("fitted").select(*SERIES_KEY, "multiplier", "value_offset")
    )
    return (
        readings.join(coefficients, list(SERIES_KEY), "left")
        .withColumn(
            "value_recalibrated",
            F.coalesce(_apply_linear_calibration(value), rules.calibrated(value)),
        )
        .drop("multiplier", "value_offset")
    )


def compute_calibration_impact(
    clean_readings: DataFrame, calibrations: DataFrame, rules: Rules
) -> DataFrame:
    """Return each series' mean shift and the anomalies cleared or raised by recalibration."""
    rule_value = rules.calibrated(F.col("value"))
    recalibrated_value = F.col("value_recalibrated")
    was_anomalous = rules.anomalous(rule_value)
    is_anomalous = rules.anomalous(recalibrated_value)
    return (
        apply_calibrations(clean_readings, calibrations, rules)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(recalibrated_value - rule_value).alias("mean_shift"),
            F.count_if(was_anomalous & ~is_anomalous).alias("anomalies_cleared"),
            F.count_if(is_anomalous & ~was_anomalous).alias("anomalies_raised"),
        )
    )


def _apply_linear_calibration(value: Column) -> Column:
    return value * F.col("multiplier") + F.col("value_offset")


def _rmse(error: Column) -> Column:
    rmse = F.sqrt(F.avg(error * error))
    return F.when(rmse < RMSE_TOLERANCE, 0.0).otherwise(rmse)
