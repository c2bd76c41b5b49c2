"""Runs of consecutive readings: anomaly episodes, stuck values and reporting sessions."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.times import MICROS_PER_HOUR, to_epoch_hour, micros_between
from loamline.operators.ordered import Slices, sample_for_slicing, aggregate_runs
from loamline.schema import SERIES_KEY, TIME_ORDER

# Inclusive: a gap of exactly this length does not start a new session.
MAX_GAP_HOURS = 2


def find_anomaly_episodes(
    flagged_df: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Return the runs of consecutive anomalous rows per series, numbered from 1 in time order.

    Only an in-range row ends a run; a time gap or a switch between too high and too low does not.
    See :meth:`Slices.fit` for ``probes``.
    """
    slices = Slices.fit(
        probes or sample_for_slicing(flagged_df), SERIES_KEY, TIME_ORDER
    )
    runs_df = aggregate_runs(
        flagged_df,
        slices,
        "anomalous_reading",
        operator.eq,
        measured="value_calibrated",
    )
    # Normal and anomalous runs alternate, so every second run is an episode.
    return runs_df.filter("first_state").select(
        *SERIES_KEY,
        F.ceil(F.col("run_no") / 2).alias("episode_no"),
        "started_at",
        "ended_at",
        "row_count",
        F.col("lowest").alias("min_calibrated"),
        F.col("highest").alias("max_calibrated"),
    )


def find_stuck_runs(
    readings_df: DataFrame,
    min_rows: int = 6,
    min_hours: int = 18,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Return each series' runs of a constant raw value that reach ``min_rows`` and ``min_hours``."""
    slices = Slices.fit(
        probes or sample_for_slicing(readings_df), SERIES_KEY, TIME_ORDER
    )
    runs_df = aggregate_runs(
        readings_df,
        slices,
        "value",
        operator.eq,
        measured="value",
        single_rows=min_rows < 2,
    )
    meets_min_duration = (
        micros_between(F.col("started_at"), F.col("ended_at"))
        >= min_hours * MICROS_PER_HOUR
    )
    return runs_df.filter(meets_min_duration & (F.col("row_count") >= min_rows)).select(
        *SERIES_KEY,
        "started_at",
        "ended_at",
        "row_count",
        F.col("first_state").alias("value"),
    )


def to_single_row_sessions(readings_df: DataFrame) -> DataFrame:
    """Convert each row with a sensor id to a single-row session for :func:`merge_sessions`."""
    return readings_df.dropna(subset="sensor_id").select(
        "sensor_id",
        F.col("instant").alias("started_at"),
        F.col("instant").alias("ended_at"),
        F.lit(1).cast("long").alias("row_count"),
    )


def merge_sessions(
    sessions_df: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Merge each sensor's sessions that overlap or are at most ``max_gap_hours`` apart.

    Sessions that start in the same ``max_gap_hours`` bucket always merge, so they are aggregated
    first. The window then processes one row per bucket, regardless of reporting frequency.
    """
    bucket = F.floor(to_epoch_hour(F.col("started_at")) / max_gap_hours).alias("block")
    buckets_df = sessions_df.groupBy("sensor_id", bucket).agg(
        *_session_merge_aggregates()
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("block")
    previous_max_end = F.max("ended_at").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        micros_between(previous_max_end, F.col("started_at"))
        <= max_gap_hours * MICROS_PER_HOUR
    )
    return (
        buckets_df.withColumn("starts", F.when(continues_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("starts").over(sensor_window))
        .groupBy("sensor_id", "session_no")
        .agg(*_session_merge_aggregates())
        .drop("session_no")
    )


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("row_count").alias("row_count"),
    ]
