"""Outlier detection using each reading type's mean and standard deviation across all sensors.

The statistics are aggregated and joined back, because a window partitioned by type would send the
whole table to a few tasks. The input is therefore read twice, so pass materialized tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.functions.moments import (
    MOMENT_COLUMNS,
    is_outlier,
    moment_aggregates,
    sigma_bounds,
    zscore,
)
from loamline.functions.numbers import clamp
from loamline.operators.relational import null_safe_join
from loamline.scratch import materialize_with_join_hint

BY_TYPE = ("reading_type",)


def compute_pooled_moments(
    calibrated_df: DataFrame, group_cols: Sequence[str] = BY_TYPE
) -> DataFrame:
    """Build a lookup table of the count, mean and stddev of ``value_calibrated`` per group."""
    return materialize_with_join_hint(
        calibrated_df.groupBy(*group_cols).agg(
            *moment_aggregates(F.col("value_calibrated"))
        )
    )


def with_moments(df: DataFrame, moments_df: DataFrame) -> DataFrame:
    """Left-join ``moments_df`` onto ``df``, using its non-moment columns as the join keys."""
    join_keys = [name for name in moments_df.columns if name not in MOMENT_COLUMNS]
    return null_safe_join(df, moments_df, join_keys, "left")


def score_and_clip(
    calibrated_df: DataFrame, moments_df: DataFrame, sigmas: float
) -> DataFrame:
    """Add ``zscore``, ``is_outlier`` and ``value_corrected`` without dropping any rows.

    The corrected value is the calibrated value clamped to ``sigmas`` standard deviations from the mean.
    """
    value = F.col("value_calibrated")
    outlier_flag = is_outlier(value, sigmas)
    score_cols = {
        "zscore": zscore(value),
        "is_outlier": outlier_flag,
        "value_corrected": F.when(
            outlier_flag, clamp(value, *sigma_bounds(sigmas))
        ).otherwise(value),
    }
    return (
        with_moments(calibrated_df, moments_df)
        .withColumns(score_cols)
        .drop(*MOMENT_COLUMNS)
    )


def compute_type_moments(calibrated_df: DataFrame, sigmas: float) -> DataFrame:
    """Compute each type's moments, clipping bounds, and outlier counts beyond each bound."""
    value = F.col("value_calibrated")
    outlier_flag = is_outlier(value, sigmas)
    lower, upper = sigma_bounds(sigmas)
    return (
        with_moments(calibrated_df, compute_pooled_moments(calibrated_df))
        .groupBy(*BY_TYPE, *MOMENT_COLUMNS)
        .agg(
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            F.count_if(outlier_flag & (value < lower)).alias("outliers_below"),
            F.count_if(outlier_flag & (value > upper)).alias("outliers_above"),
        )
    )


def compare_scopes(calibrated_df: DataFrame, sigmas: float) -> DataFrame:
    """Count outliers per ``delivery_day`` and type using both daily and full-history statistics.

    ``verdicts_differ`` counts rows whose flag depends on whether days are processed alone or together.
    """
    daily_keys = ("delivery_day", *BY_TYPE)
    outlier_flag = is_outlier(F.col("value_calibrated"), sigmas)
    flagged_df = with_moments(
        calibrated_df, compute_pooled_moments(calibrated_df)
    ).withColumn("in_history", outlier_flag)
    return (
        with_moments(
            flagged_df.drop(*MOMENT_COLUMNS),
            compute_pooled_moments(calibrated_df, daily_keys),
        )
        .groupBy(*daily_keys, *MOMENT_COLUMNS)
        .agg(
            F.count_if(outlier_flag).alias("outliers_in_day"),
            F.count_if("in_history").alias("outliers_in_history"),
            F.count_if(outlier_flag != F.col("in_history")).alias("verdicts_differ"),
        )
    )
