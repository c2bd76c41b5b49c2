"""Per-series residuals after removing the fleet-wide weather signal.

All computations use one row per series and hour, so windows and exact medians are bounded by the
date range and sensors are weighted equally regardless of their reporting rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock, to_epoch_hour
from loamline.operators.relational import null_safe_join
from loamline.schema import SERIES_KEY, SERIES_DAY_KEY
from loamline.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_join_hint,
)

# Approximate number of readings that one task aggregates by hour and sorts in memory.
ROWS_PER_TASK = 750_000

_SERIES_HOUR_KEY = (*SERIES_DAY_KEY, "hour_no")
_FLEET_HOUR_KEY = ["reading_type", "hour_no"]


def with_fleet_swing(hours: DataFrame) -> DataFrame:
    """Add each series' ``level`` and the ``fleet_swing`` to rows with ``hour_no`` and ``sound``.

    ``sound`` is the hourly mean of valid values, or null if there are none. ``level`` is its mean
    over the series, and ``fleet_swing`` is the mean deviation from ``level`` per type and hour.
    """
    hours = materialize(hours, "zstd")
    levels = materialize_with_join_hint(
        hours.groupBy(*SERIES_KEY).agg(F.avg("sound").alias("level"))
    )
    hours = null_safe_join(hours, levels, SERIES_KEY, "left")
    return hours.join(_compute_fleet_swings(hours), _FLEET_HOUR_KEY)


def compute_hourly_residuals(flagged: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute the ``residual`` after removing the fleet swing and each series' daily seasonality.

    Returns one row per series, local date and hour, which also has the ``row_count``,
    ``anomalous_share`` and ``lowest`` value.
    """
    series_counts = flagged.groupBy(F.xxhash64(*SERIES_KEY).alias("hash")).count()
    series_counts, metrics = materialize_with_metrics(
        series_counts, rows=F.zeroifnull(F.sum("count"))
    )
    parallelism = flagged.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["rows"] // ROWS_PER_TASK + 1)
    skewed_hashes = [
        row.hash
        for row in series_counts.filter(F.col("count") > ROWS_PER_TASK / 8).collect()
    ]

    hourly = _compute_hourly_means(
        _preaggregate_skewed_series(flagged, clock, skewed_hashes).repartition(
            num_partitions, *SERIES_KEY
        )
    )
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    # Sorting by time improves compression, both in the materialized table and in the next shuffle.
    ordered_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("hour_no", "date")
        .rowsBetween(*full_frame)
    )
    hourly = materialize(
        hourly.withColumn("level", F.avg("sound").over(ordered_window)), "zstd"
    )
    # Repartition by series once; the window below and the callers' windows reuse this shuffle.
    hourly = hourly.repartition(num_partitions, *SERIES_KEY).join(
        _compute_fleet_swings(hourly), _FLEET_HOUR_KEY
    )
    adjusted_mean = F.col("mean") - F.col("fleet_swing")
    hour_of_day_window = Window.partitionBy(*SERIES_KEY, F.pmod("hour_no", 24))
    return hourly.withColumn(
        "residual", adjusted_mean - F.median(adjusted_mean).over(hour_of_day_window)
    )


def _compute_fleet_swings(hours: DataFrame) -> DataFrame:
    mean_deviation = F.coalesce(F.avg(F.col("sound") - F.col("level")), F.lit(0.0))
    return materialize_with_join_hint(
        hours.groupBy(*_FLEET_HOUR_KEY).agg(mean_deviation.alias("fleet_swing"))
    )


def _preaggregate_skewed_series(
    flagged: DataFrame, clock: LocalClock, skewed_hashes: Sequence[int]
) -> DataFrame:
    """Convert readings to hourly partial aggregates, combining only series in ``skewed_hashes``.

    Most series report about once an hour, so aggregating them before the shuffle would only spill.
    """
    value = F.col("value_calibrated")
    instant = F.col("instant")
    partials = flagged.select(
        *SERIES_KEY,
        clock.date(instant).alias("date"),
        to_epoch_hour(instant).alias("hour_no"),
        "anomalous_reading",
        F.lit(1).alias("row_count"),
        value.isNotNull().cast("int").alias("value_count"),
        value.alias("total"),
        value.alias("lowest"),
    )
    is_skewed = F.xxhash64(*SERIES_KEY).isin(list(skewed_hashes))
    sums = [F.sum(name).alias(name) for name in ("row_count", "value_count", "total")]
    skewed_by_hour = partials.filter(is_skewed).groupBy(
        *_SERIES_HOUR_KEY, "anomalous_reading"
    )
    return partials.filter(~is_skewed).unionByName(
        skewed_by_hour.agg(*sums, F.min("lowest").alias("lowest"))
    )


def _compute_hourly_means(partials: DataFrame) -> DataFrame:
    is_anomalous = F.col("anomalous_reading")
    row_count = F.col("row_count")

    def mean_if(condition: Column) -> Column:
        total, count = (
            F.sum(F.when(condition, F.col(name))) for name in ("total", "value_count")
        )
        return F.try_divide(total, count)

    evaluated_count = F.sum(F.when(is_anomalous.isNotNull(), row_count))
    return partials.groupBy(*_SERIES_HOUR_KEY).agg(
        F.sum(row_count).alias("row_count"),
        (F.sum(row_count * is_anomalous.cast("int")) / evaluated_count).alias(
            "anomalous_share"
        ),
        F.min("lowest").alias("lowest"),
        mean_if(F.lit(True)).alias("mean"),
        mean_if(~is_anomalous).alias("sound"),
    )
