"""Robust and approximate statistics for tuning the rules and estimating feed volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamline.functions.times import LocalClock
from loamline.operators import robust, sketches
from loamline.operators.enrich import filter_valid_timestamps
from loamline.queries.inputs import read_calibrated_values, read_raw_rows
from loamline.schema import READING_KEY
from loamline.scratch import materialize, create_scratch_folder
from loamline.sources.tables import read_rules


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calibrated value percentiles per reading type, to validate the expected ranges."""
    rules = read_rules(spark, data_dir, ranges=False)
    return sketches.estimate_value_quantiles(
        read_calibrated_values(spark, data_dir, rules)
    )


def approx_weekly_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sensor sketch per type and day, then estimate daily and weekly active sensors."""
    path = create_scratch_folder(spark, "sketches").path
    sketch_df = sketches.build_daily_sensor_sketches(
        filter_valid_timestamps(read_raw_rows(spark, data_dir)), LocalClock()
    )
    sketch_df.write.parquet(path)
    return sketches.estimate_active_sensors(
        spark.read.schema(sketch_df.schema).parquet(path)
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that account for more than 1% of all rows."""
    return sketches.find_heavy_hitter_sensors(read_raw_rows(spark, data_dir))


def iterative_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per reading type after iterative three-sigma clipping converges."""
    rules = read_rules(spark, data_dir, ranges=False)
    return robust.sigma_clip(
        read_calibrated_values(spark, data_dir, rules), rules.sigmas
    )


def robust_series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series using its median and median absolute deviation (MAD)."""
    rules = read_rules(spark, data_dir, ranges=False)
    values_df = read_calibrated_values(spark, data_dir, rules).select(
        *READING_KEY, "value_calibrated"
    )
    outliers_df = robust.find_series_outliers(
        materialize(values_df, "zstd"), rules.sigmas
    )
    return outliers_df.select(
        *values_df.columns, "series_median", "series_mad", "robust_z"
    )
