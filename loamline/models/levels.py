"""Per-sensor baseline levels, adjusted for the weather on the days each sensor reported.

For each reading type, the two-way fixed effects model ``daily average = sensor level + day effect``
is fitted by least squares. Given the day effects, each level is a simple mean, which leaves a linear
system in the day effects alone. It is solved with the conjugate gradient method. The solver's
vectors are columns of a table with one row per type and date, so nothing is collected to the driver
and window sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.schema import SERIES_KEY
from loamline.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_join_hint,
)

# Convergence threshold for the residual norm, relative to the norm of the observations.
TOLERANCE = 1e-13

_DAY_KEY = ["reading_type", "date"]


def compute_adjusted_levels(daily: DataFrame) -> DataFrame:
    """Compute ``days_observed``, ``plain_mean`` and ``adjusted_level`` for each series.

    Within each group of sensors connected by shared dates, the day effects average 0 over the
    group's observations, so levels stay on the scale of the readings.
    """
    daily_avg = F.col("daily_avg")
    series_mean = F.avg(daily_avg).over(Window.partitionBy(*SERIES_KEY))
    observations = materialize(daily.withColumn("above_mean", daily_avg - series_mean))
    day_stats = observations.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("sensors"),
        F.sum("above_mean").alias("residual"),
        F.sum(daily_avg**2).alias("squares"),
    )
    # Group sensors by date set: identical sets contribute identically, and most sensors share one.
    calendars = observations.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list("date")).alias("on")
    )
    calendars = materialize(
        calendars.groupBy("reading_type", "on")
        .agg(
            F.min("sensor_id").alias("calendar"),
            (F.count("*") / F.size("on")).alias("weight"),
        )
        .select("reading_type", "calendar", "weight", F.explode("on").alias("date"))
    )
    return (
        observations.join(_solve_day_effects(day_stats, calendars), _DAY_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("days_observed"),
            F.avg(daily_avg).alias("plain_mean"),
            F.avg(daily_avg - F.col("effect")).alias("adjusted_level"),
        )
    )


def _solve_day_effects(day_stats: DataFrame, calendars: DataFrame) -> DataFrame:
    """Solve for the day effects of all types at once, using preconditioned conjugate gradients.

    The preconditioner is the sensor count per day. Each connected group's effects are identified
    only up to a constant. Starting from zero, the iteration preserves each group's sensor-weighted
    mean effect, so it reaches the zero-mean solution without computing the groups.
    """
    sensor_count = F.col("sensors")
    residual = F.col("residual")
    direction = F.col("direction")
    norm_sq, step_size = F.col("size"), F.col("step")
    new_norm_sq = _sum_over_reading_type(residual**2 / sensor_count)
    not_converged = ~F.isnan(norm_sq) & (norm_sq > F.col("goal"))
    matvec = sensor_count * direction - F.col("absorbed")
    curvature = _sum_over_reading_type(direction * matvec)
    initial_columns = {
        "effect": F.lit(0.0),
        "direction": residual / sensor_count,
        "size": new_norm_sq,
        "goal": TOLERANCE**2 * _sum_over_reading_type(F.col("squares")),
    }
    updates = {
        "effect": F.col("effect") + step_size * direction,
        "residual": residual - step_size * matvec,
    }
    new_direction = (
        residual / sensor_count
        + F.zeroifnull(F.try_divide(new_norm_sq, norm_sq)) * direction
    )

    checkpointer = IterationCheckpointer(day_stats.sparkSession)
    state = materialize_with_join_hint(
        day_stats.withColumns(initial_columns), checkpointer.advance
    )
    while not state.filter(not_converged).isEmpty():
        new_state = (
            _sum_sensor_mean_directions(calendars, state)
            .join(state, _DAY_KEY)
            .withColumn("step", F.when(not_converged, norm_sq / curvature).otherwise(0))
            .withColumns(updates)
            .withColumns({"direction": new_direction, "size": new_norm_sq})
        )
        state = materialize_with_join_hint(
            new_state.select(*state.columns), checkpointer.advance
        )
    return state.select(*_DAY_KEY, "effect")


def _sum_sensor_mean_directions(calendars: DataFrame, state: DataFrame) -> DataFrame:
    """For each day, sum the mean ``direction`` of every sensor that reported on it."""
    direction_sum = F.sum("direction").over(
        Window.partitionBy("reading_type", "calendar")
    )
    contributions = calendars.join(state, _DAY_KEY).withColumn(
        "share", F.col("weight") * direction_sum
    )
    return contributions.groupBy(*_DAY_KEY).agg(F.sum("share").alias("absorbed"))


def _sum_over_reading_type(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("reading_type"))
