"""Mean, standard deviation and z-score expressions.

:func:`moment_aggregates` produces the ``row_count``, ``mean_value`` and ``stddev_value`` columns.
The other expressions expect those columns on the row being scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_COLUMNS = ("row_count", "mean_value", "stddev_value")

# Smaller groups have no meaningful standard deviation, so their rows get a z-score of 0.
MIN_ROWS_TO_SCORE = 3

# A value that differs from nine equal values is exactly three standard deviations from the mean.
# This tolerance prevents floating-point error from pushing it over that threshold.
ROUNDING_MARGIN = 1e-11


def moment_aggregates(value: Column) -> list[Column]:
    """Return aggregates for the count, mean and population standard deviation of ``value``.

    A constant column gets its exact value as the mean and a standard deviation of exactly 0.
    Merging partial aggregates could otherwise leave 1e-17, making rounding noise look like a spike.
    """
    is_constant = F.min(value) == F.max(value)
    return [
        F.count(value).alias("row_count"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias("stddev_value"),
    ]


def zscore(value: Column) -> Column:
    """Return the z-score of ``value``, or 0 if its group is constant or too small."""
    can_score = (F.col("stddev_value") > 0) & (F.col("row_count") >= MIN_ROWS_TO_SCORE)
    return F.when(
        can_score, (value - F.col("mean_value")) / F.col("stddev_value")
    ).otherwise(0.0)


def is_outlier(value: Column, sigmas: float) -> Column:
    """Check if ``value`` is strictly more than ``sigmas`` standard deviations from the mean."""
    return F.abs(zscore(value)) > sigmas + ROUNDING_MARGIN


def sigma_bounds(sigmas: float) -> tuple[Column, Column]:
    """Return the lower and upper bounds at ``sigmas`` standard deviations from the mean."""
    margin = F.col("stddev_value") * sigmas
    return F.col("mean_value") - margin, F.col("mean_value") + margin
