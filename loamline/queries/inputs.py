"""Input DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamline.operators.cleaning import clean_readings
from loamline.operators.enrich import (
    calibrate,
    flag_anomalies,
    filter_valid_timestamps,
    with_date,
)
from loamline.operators.ordered import sample_for_slicing
from loamline.operators.outliers import compute_pooled_moments, score_and_clip
from loamline.operators.trends import compute_daily_averages
from loamline.rules import Rules
from loamline.schema import SERIES_DAY_KEY
from loamline.scratch import materialize
from loamline.sources.tables import read_table


def read_raw_rows(
    spark: SparkSession, data_dir: str, table: str = "readings"
) -> DataFrame:
    """Read all raw rows from ``table``."""
    return read_table(spark, data_dir, table)


def sample_timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample raw rows to pick slice boundaries for time-ordered scans. Does not affect results."""
    return filter_valid_timestamps(sample_for_slicing(read_raw_rows(spark, data_dir)))


def read_clean_values(
    spark: SparkSession, data_dir: str, table: str = "readings"
) -> DataFrame:
    """Read cleaned rows, dropping ``battery_level`` first so it is neither scanned nor shuffled."""
    return clean_readings(read_raw_rows(spark, data_dir, table).drop("battery_level"))


def read_calibrated_values(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Read cleaned rows and add ``value_calibrated``."""
    return calibrate(read_clean_values(spark, data_dir), rules)


def read_flagged_values(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read cleaned, calibrated rows that have a valid ``instant`` and add ``anomalous_reading``."""
    return filter_valid_timestamps(
        flag_anomalies(read_calibrated_values(spark, data_dir, rules), rules)
    )


def compute_clipped_daily_averages(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Clip calibrated values per reading type, then compute the daily mean of each series."""
    readings = with_date(read_calibrated_values(spark, data_dir, rules), rules.clock)
    values = materialize(readings.select(*SERIES_DAY_KEY, "value_calibrated"))
    clipped = score_and_clip(values, compute_pooled_moments(values), rules.sigmas)
    return compute_daily_averages(clipped, "value_corrected")
