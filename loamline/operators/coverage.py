"""Reporting coverage and gap detection on an hourly UTC grid.

All operators require an ``instant`` column. They first aggregate to one row per series and hour,
so window sizes are bounded by the date range. Empty hours are generated from the gap to the next
covered hour instead of by joining against a full time grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamline.functions.numbers import finite_or_null
from loamline.functions.times import (
    MICROS_PER_HOUR,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
)
from loamline.operators.relational import expand_range
from loamline.schema import ARRIVAL_ORDER, SERIES_KEY
from loamline.scratch import materialize


def compute_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Return the row count and coverage flag for every hour from a series' first to its last."""
    is_covered = F.col("step") == 0
    return _with_empty_hours(_aggregate_covered_hours(readings)).select(
        *SERIES_KEY,
        "hour_utc",
        F.when(is_covered, F.col("row_count")).otherwise(0).alias("row_count"),
        is_covered.alias("covered"),
    )


def find_outage_intervals(readings: DataFrame) -> DataFrame:
    """Return one row per run of empty hours between two covered hours of a series."""
    hour = F.col("hour_no")
    empty_hours = F.col("empty_hours")
    return (
        _aggregate_covered_hours(readings)
        .filter(empty_hours > 0)
        .select(
            *SERIES_KEY,
            from_epoch_hour(hour + 1).alias("first_missing_hour"),
            from_epoch_hour(hour + empty_hours).alias("last_missing_hour"),
            empty_hours.alias("missing_hours"),
        )
    )


def compute_reporting_cadence(readings: DataFrame) -> DataFrame:
    """Compute each series' median reporting interval and the reports missed at that cadence.

    An hourly gap count treats a sensor configured to report every third hour as missing two thirds
    of its hours. Here a gap is measured in whole multiples of the median interval instead. Series
    with a single covered hour have no interval and are excluded.
    """
    interval = F.col("step")
    median_interval = F.col("usual_step_hours")
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step)")
    missed_reports = F.greatest(F.floor(interval / median_interval) - 1, F.lit(0))
    return (
        _aggregate_covered_hours(readings)
        .withColumn(
            "step",
            F.lead("hour_no").over(_hour_order_window(*SERIES_KEY)) - F.col("hour_no"),
        )
        .dropna(subset="step")
        .withColumn(
            "usual_step_hours",
            lower_median.over(Window.partitionBy(*SERIES_KEY)).cast("long"),
        )
        .groupBy(*SERIES_KEY, median_interval)
        .agg(
            (F.count("*") + 1).alias("covered_hours"),
            F.sum(missed_reports).alias("missed_reports"),
            F.max(interval).alias("longest_step_hours"),
        )
    )


def interpolate_hours(readings: DataFrame, value_column: str) -> DataFrame:
    """Compute the hourly mean of ``value_column`` per series, linearly interpolating empty hours.

    ``gap_hours`` is the length of the gap containing the hour, or 0 for an observed hour.
    """
    offset = F.col("step")
    prev_mean = F.col("mean")
    next_mean = F.col("next_mean")
    hourly = _aggregate_covered_hours(readings, F.avg(value_column).alias("mean"))
    hourly = hourly.withColumn(
        "next_mean", F.lead(prev_mean).over(_hour_order_window(*SERIES_KEY))
    )
    interpolated = prev_mean + (next_mean - prev_mean) * offset / (
        F.col("empty_hours") + 1
    )
    return _with_empty_hours(hourly).select(
        *SERIES_KEY,
        "hour_utc",
        F.when(offset == 0, prev_mean).otherwise(interpolated).alias("hourly_value"),
        F.when(offset == 0, 0).otherwise(F.col("empty_hours")).alias("gap_hours"),
    )


def compute_fleet_availability(readings: DataFrame) -> DataFrame:
    """Count the active and reporting series per type and hour, and compute their ratio.

    A series is active from its first hour to its last. The active count is a running sum of series
    starts minus ends, which avoids expanding each series to its full time range.
    """
    hourly = _aggregate_covered_hours(readings).withColumns(
        {
            "starts": F.lag("hour_no").over(_hour_order_window(*SERIES_KEY)).isNull(),
            "ends": F.lead("hour_no").over(_hour_order_window(*SERIES_KEY)).isNull(),
        }
    )
    fleet_counts = hourly.groupBy("reading_type", "hour_no").agg(
        F.count("*").alias("reporting"),
        F.count_if("starts").alias("started"),
        F.count_if("ends").alias("ended"),
    )
    active_after_hour = F.sum(F.col("started") - F.col("ended")).over(
        _hour_order_window("reading_type")
    )
    fleet_counts = fleet_counts.withColumns(
        {
            "staying": active_after_hour,
            "empty_hours": F.when(
                active_after_hour > 0, _count_empty_hours_after("reading_type")
            ).otherwise(0),
        }
    )
    is_covered = F.col("step") == 0
    expected_count = F.col("staying") + F.when(is_covered, F.col("ended")).otherwise(0)
    reporting_count = F.when(is_covered, F.col("reporting")).otherwise(0)
    return _with_empty_hours(fleet_counts).select(
        "reading_type",
        "hour_utc",
        expected_count.alias("expected_sensors"),
        reporting_count.alias("reporting_sensors"),
        (reporting_count / expected_count).alias("availability"),
    )


def find_inactive_series(readings: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Return the series last seen more than ``threshold_hours`` before the table's latest reading.

    ``whole_sensor`` distinguishes a fully inactive sensor from a single failed probe, and
    ``last_battery`` helps diagnose the cause.
    """
    battery_level = finite_or_null(F.col("battery_level"))
    battery_sort_key = F.when(
        battery_level.isNotNull(), F.struct("instant", *ARRIVAL_ORDER)
    )
    series = materialize(
        readings.groupBy(*SERIES_KEY).agg(
            F.max("instant").alias("last_seen"),
            F.max_by(battery_level, battery_sort_key).alias("last_battery"),
        )
    )
    latest_instant = series.agg(F.max("last_seen")).scalar()
    inactive_micros = F.col("silence")
    threshold_micros = threshold_hours * MICROS_PER_HOUR
    series = series.withColumn(
        "silence", micros_between(F.col("last_seen"), latest_instant)
    )
    sensors = series.groupBy("sensor_id").agg(
        (F.min(inactive_micros) > threshold_micros).alias("whole_sensor")
    )
    return (
        series.filter(inactive_micros > threshold_micros)
        .join(sensors, "sensor_id")
        .select(
            *SERIES_KEY,
            "last_seen",
            F.call_function("div", inactive_micros, F.lit(MICROS_PER_HOUR)).alias(
                "silent_hours"
            ),
            "whole_sensor",
            "last_battery",
        )
    )


def _aggregate_covered_hours(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by series and hour, adding the number of ``empty_hours`` after each covered hour."""
    return (
        readings.groupBy(*SERIES_KEY, to_epoch_hour(F.col("instant")).alias("hour_no"))
        .agg(F.count("*").alias("row_count"), *aggregates)
        .withColumn("empty_hours", _count_empty_hours_after(*SERIES_KEY))
    )


def _count_empty_hours_after(*partition_by: str) -> Column:
    hours_to_next = F.lead("hour_no").over(_hour_order_window(*partition_by)) - F.col(
        "hour_no"
    )
    return F.coalesce(hours_to_next - 1, F.lit(0))


def _with_empty_hours(hourly: DataFrame) -> DataFrame:
    """Copy each covered hour (``step`` 0) into the empty hours after it, and add ``hour_utc``."""
    grid = expand_range(hourly, "step", F.lit(0), F.col("empty_hours"))
    return grid.withColumn(
        "hour_utc", from_epoch_hour(F.col("hour_no") + F.col("step"))
    )


def _hour_order_window(*partition_by: str) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy("hour_no")
