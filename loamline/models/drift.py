"""Detect sensors that drift from their own baseline and from the fleet while still in range."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.numbers import clamp
from loamline.functions.times import LocalClock
from loamline.models.residuals import compute_hourly_residuals
from loamline.operators.robust import MAD_SCALE
from loamline.schema import SERIES_KEY, SERIES_DAY_KEY
from loamline.scratch import materialize, materialize_with_join_hint

# Minimum R-squared of the linear fit for a period to count as drift rather than a step change.
MIN_LINEARITY = 0.7

# Days used to estimate a series' initial level: the fewest whose median is robust to one outlier.
OPENING_DAYS = 3


def detect_drift_periods(
    flagged_readings: DataFrame,
    clock: LocalClock,
    baseline_days: int = 7,
    threshold: float = 4.0,
    min_days: int = 3,
) -> DataFrame:
    """Return one row per period in which a series moves steadily away from its baseline.

    A day's offset is its median residual against the fleet, relative to the series' first
    ``baseline_days`` observed days. A drift period is at least ``min_days`` consecutive observed
    days whose offsets exceed ``threshold`` times the series' noise in the same direction, and over
    which the offset also grows by that amount. This excludes step changes such as a change of unit.

    ``drift_per_day`` is the slope of the period's trend line, and ``started_on`` is the day that
    line left the baseline. Adding ``correction`` to the calibrated values of the period's last day
    removes the drift. ``severity`` is that correction in units of noise, and ``ongoing`` is true if
    the period extends to the series' last day with in-range values.
    """
    daily_offsets = _compute_daily_offsets(
        flagged_readings.filter(~F.col("anomalous_reading")), clock, baseline_days
    )
    offset = F.col("offset")
    noise = F.col("noise")
    direction = F.col("side")
    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    new_period_flag = F.when(
        direction == F.lag(direction).over(ordered_window), 0
    ).otherwise(1)
    epoch_day = F.unix_date("date")
    slope = F.regr_slope(offset, epoch_day)
    zero_crossing = F.ceil(F.avg(epoch_day) - F.try_divide(F.avg(offset), slope))
    start_day = clamp(
        zero_crossing, F.unix_date(F.min("first_date")), F.min(epoch_day)
    ).try_cast("int")
    periods = (
        daily_offsets.withColumn(
            "side", F.when(F.abs(offset) > threshold * noise, F.signum(offset))
        )
        .withColumns(
            {
                "starts": new_period_flag,
                "is_last": F.lead("date").over(ordered_window).isNull(),
            }
        )
        .withColumn("spell_no", F.sum("starts").over(ordered_window))
        .dropna(subset="side")
        .groupBy(*SERIES_KEY, "spell_no", direction, noise)
        .agg(
            F.date_from_unix_date(start_day).alias("started_on"),
            F.max("date").alias("last_seen_on"),
            F.count("*").alias("days_observed"),
            F.bool_or("is_last").alias("ongoing"),
            slope.alias("drift_per_day"),
            (-F.avg(offset) - slope * (F.max(epoch_day) - F.avg(epoch_day))).alias(
                "correction"
            ),
            F.regr_r2(offset, epoch_day).alias("linearity"),
        )
    )
    growth = (
        direction * F.col("drift_per_day") * F.datediff("last_seen_on", "started_on")
    )
    min_growth = F.greatest(threshold * noise, F.abs("correction") / 4)
    return (
        periods.filter(F.col("days_observed") >= min_days)
        .filter((growth > min_growth) & (F.col("linearity") >= MIN_LINEARITY))
        .withColumn("severity", F.abs("correction") / noise)
        .drop("spell_no", "side", "noise", "linearity")
    )


def _compute_daily_offsets(
    flagged_readings: DataFrame, clock: LocalClock, baseline_days: int
) -> DataFrame:
    """Compute the ``offset`` from baseline per series and date, along with the series' ``noise``.

    Noise is the largest of three estimates: the detrended spread of the baseline days, the spread
    of second differences over the whole series, and the typical variation of the reading type
    (e.g. soil between waterings). Steady drift affects none of them, however early it begins. Days
    that already deviate from the initial level are excluded from the baseline.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("date")
    residual = F.col("residual")
    day_number = F.col("age")
    jitter = F.col("jitter")

    def initial_median(value: Column, days: int = baseline_days) -> Column:
        return F.median(F.when(day_number <= days, value)).over(series_window)

    detrended = residual - day_number * F.col("trend")
    jitter_estimate = F.greatest(
        initial_median(F.abs("scatter")) / MAD_SCALE,
        F.median(F.abs("bend")).over(series_window) / MAD_SCALE / math.sqrt(6),
        1e-6 * (1 + F.avg("size").over(series_window)),
    )
    near_initial_level = F.abs(residual - F.col("opening")) <= 3 * jitter
    noise = F.greatest(
        jitter, F.median("wander").over(series_window) / MAD_SCALE
    ).alias("noise")
    return (
        _compute_daily_residuals(flagged_readings, clock)
        .withColumn("age", F.row_number().over(ordered_window))
        .withColumn("rise", residual - F.lag(residual).over(ordered_window))
        .withColumn("bend", F.lead("rise").over(ordered_window) - F.col("rise"))
        .withColumn("trend", initial_median(F.col("rise")))
        .withColumn("scatter", detrended - initial_median(detrended))
        .withColumns(
            {
                "jitter": jitter_estimate,
                "opening": initial_median(residual, OPENING_DAYS),
            }
        )
        .withColumn(
            "offset", residual - initial_median(F.when(near_initial_level, residual))
        )
        .select(
            *SERIES_DAY_KEY,
            "offset",
            noise,
            F.min("date").over(series_window).alias("first_date"),
        )
    )


def _compute_daily_residuals(
    flagged_readings: DataFrame, clock: LocalClock
) -> DataFrame:
    """Compute each series' daily median residual, centered on the fleet median.

    Drifting sensors bias the fleet mean, which would make the others appear to drift the other way.
    """
    residual = F.col("residual")
    fleet_day_key = ["reading_type", "date"]
    daily_residuals = materialize(
        compute_hourly_residuals(flagged_readings, clock)
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.median(residual).alias("residual"), F.avg(F.abs("mean")).alias("size"))
    )
    fleet_medians = daily_residuals.groupBy(*fleet_day_key).agg(
        F.percentile_approx(residual, 0.5).alias("middle"),
        F.percentile_approx(F.abs(residual), 0.5).alias("wander"),
    )
    centered = residual - F.col("middle")
    return daily_residuals.join(
        materialize_with_join_hint(fleet_medians), fleet_day_key
    ).withColumn("residual", centered)
