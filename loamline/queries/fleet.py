"""Fleet health queries: coverage, outages, faults, batteries and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamline.operators import battery, coverage, crops, episodes, fleet, lineage
from loamline.operators.cleaning import clean_readings
from loamline.operators.enrich import filter_valid_timestamps
from loamline.queries.inputs import (
    read_calibrated_values,
    read_clean_values,
    compute_clipped_daily_averages,
    read_flagged_values,
    read_raw_rows,
    sample_timed_rows,
)
from loamline.sources.tables import read_rules


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly grid for each series, flagging the hours that have a reading."""
    return coverage.compute_hourly_coverage(
        filter_valid_timestamps(read_clean_values(spark, data_dir))
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each series as outage intervals with a start, end and duration."""
    return coverage.find_outage_intervals(
        filter_valid_timestamps(read_clean_values(spark, data_dir))
    )


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical reporting interval and the number of missed reports it implies.

    Rows affected by a clock reset use their estimated event time, not the one months earlier.
    """
    readings = filter_valid_timestamps(read_clean_values(spark, data_dir))
    return coverage.compute_reporting_cadence(
        lineage.with_reset_clocks_restamped(readings)
    )


def fleet_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of in-service sensors that reported, per hour and reading type."""
    return coverage.compute_fleet_availability(
        filter_valid_timestamps(read_clean_values(spark, data_dir))
    )


def silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that have been inactive for over a day, which the gap report cannot detect."""
    return coverage.find_inactive_series(
        filter_valid_timestamps(clean_readings(read_raw_rows(spark, data_dir)))
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a regular hourly grid, interpolating across gaps."""
    calibrated = read_calibrated_values(
        spark, data_dir, read_rules(spark, data_dir, ranges=False)
    )
    return coverage.interpolate_hours(
        filter_valid_timestamps(calibrated), "value_calibrated"
    )


def hourly_sensor_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per sensor and local hour, with one column per reading type."""
    rules = read_rules(spark, data_dir)
    return fleet.pivot_hourly_conditions(
        read_flagged_values(spark, data_dir, rules), rules.clock
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of out-of-range readings, to distinguish isolated spikes from persistent faults."""
    flagged = read_flagged_values(spark, data_dir, read_rules(spark, data_dir))
    return episodes.find_anomaly_episodes(
        flagged, probes=sample_timed_rows(spark, data_dir)
    )


def most_anomalous_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten sensors by anomaly rate per day and reading type, to prioritise repairs."""
    rules = read_rules(spark, data_dir)
    return fleet.rank_anomalous_sensors(
        read_flagged_values(spark, data_dir, rules), rules.clock
    )


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 18 hours in which a series reported a constant value."""
    readings = filter_valid_timestamps(read_clean_values(spark, data_dir))
    return episodes.find_stuck_runs(readings, probes=sample_timed_rows(spark, data_dir))


def battery_discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's battery history at replacements and compute each cycle's daily drain."""
    readings = filter_valid_timestamps(clean_readings(read_raw_rows(spark, data_dir)))
    return battery.discharge_cycles(readings, probes=sample_timed_rows(spark, data_dir))


def fleet_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet's daily averages per reading type by day, by week and overall."""
    rules = read_rules(spark, data_dir, ranges=False)
    return fleet.summarise_by_period(
        compute_clipped_daily_averages(spark, data_dir, rules)
    )


def crop_weather_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative growing degree days and vapour pressure deficit per sensor."""
    rules = read_rules(spark, data_dir)
    valid_readings = read_flagged_values(spark, data_dir, rules).filter(
        "NOT anomalous_reading"
    )
    return crops.compute_weather_indices(
        valid_readings, rules.clock, probes=sample_timed_rows(spark, data_dir)
    )
