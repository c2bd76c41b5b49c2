"""Queries for the transform and its steps: cleaning, calibration, outliers, local time, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamline.functions.times import LocalClock
from loamline.operators import battery, cleaning, enrich, outliers, trends
from loamline.operators.ordered import sample_for_slicing
from loamline.plans.transform import transform
from loamline.queries.inputs import (
    read_calibrated_values,
    read_clean_values,
    compute_clipped_daily_averages,
    read_raw_rows,
    sample_timed_rows,
)
from loamline.schema import ARRIVAL_ORDER, FILE_SCHEMA, READING_KEY, SERIES_KEY
from loamline.scratch import materialize, create_scratch_folder, scope
from loamline.sources.tables import read_as_stored, read_rules


def transform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all readings as one batch into the processed store's 16-column schema."""
    return transform(read_raw_rows(spark, data_dir), read_rules(spark, data_dir))


def union_mixed_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union gateway and memory-card logger readings, which are stored with different data types."""
    feed_names = ("readings", "logger_readings")
    return cleaning.union_feeds(
        {name: read_as_stored(spark, data_dir, name) for name in feed_names}
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by reading key, keeping the first arrival and the row count in ``copies``."""
    return cleaning.deduplicate_by_arrival(
        read_raw_rows(spark, data_dir), count_as="copies"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first arrival per key, then drop rows with an incomplete key or a missing value."""
    return cleaning.clean_readings(read_raw_rows(spark, data_dir))


def dedup_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean rows by series and parsed timestamp, regardless of timestamp format."""
    deduped_df = cleaning.deduplicate_by_parsed_timestamp(
        read_clean_values(spark, data_dir)
    )
    return deduped_df.select(
        *SERIES_KEY, "instant", "timestamp", "value", *ARRIVAL_ORDER, "spellings"
    )


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined rows separately, and return the quarantined rows."""
    path = create_scratch_folder(spark, "quarantine").path
    with scope():
        clean_df, dropped_df = cleaning.split_quarantine(read_raw_rows(spark, data_dir))
        clean_df.write.parquet(f"{path}/clean")
        dropped_df.write.parquet(f"{path}/dropped")
    quarantine_df = spark.read.schema(dropped_df.schema).parquet(f"{path}/dropped")
    return quarantine_df.select(*ARRIVAL_ORDER, *FILE_SCHEMA.names, "reason")


def fill_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing battery levels in clean rows, in arrival order across the whole table."""
    raw_df = read_raw_rows(spark, data_dir)
    battery_df = cleaning.clean_readings(raw_df).select(
        *ARRIVAL_ORDER, "sensor_id", "battery_level"
    )
    return battery.fill_battery(battery_df, probes=sample_for_slicing(raw_df))


def fill_battery_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing battery levels in clean rows, per sensor in event-time order."""
    valid_df = enrich.filter_valid_timestamps(
        cleaning.clean_readings(read_raw_rows(spark, data_dir))
    )
    battery_df = valid_df.select(
        *ARRIVAL_ORDER, "sensor_id", "instant", "battery_level"
    )
    return battery.fill_battery_by_sensor(
        battery_df, sample_timed_rows(spark, data_dir)
    )


def calibrate_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate every raw row and flag out-of-range values."""
    rules = read_rules(spark, data_dir)
    flagged_df = enrich.flag_anomalies(
        enrich.calibrate(read_raw_rows(spark, data_dir), rules), rules
    )
    return flagged_df.select(
        *ARRIVAL_ORDER, "reading_type", "value", "value_calibrated", "anomalous_reading"
    )


def type_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, clipping bounds and outlier counts per reading type."""
    rules = read_rules(spark, data_dir, ranges=False)
    values_df = read_calibrated_values(spark, data_dir, rules).select(
        "reading_type", "value_calibrated"
    )
    return outliers.compute_type_moments(materialize(values_df), rules.sigmas)


def score_and_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean row with its z-score, outlier flag and clipped value."""
    rules = read_rules(spark, data_dir, ranges=False)
    values_df = read_calibrated_values(spark, data_dir, rules).select(
        *READING_KEY, "value_calibrated"
    )
    values_df = materialize(values_df)
    return outliers.score_and_clip(
        values_df, outliers.compute_pooled_moments(values_df), rules.sigmas
    )


def local_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw timestamp and derive its local time, ISO string, date and hour."""
    timestamps_df = read_raw_rows(spark, data_dir).select(*ARRIVAL_ORDER, "timestamp")
    return enrich.with_local_time(enrich.with_instant(timestamps_df), LocalClock())


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average of calibrated, clipped values per series."""
    return compute_clipped_daily_averages(
        spark, data_dir, read_rules(spark, data_dir, ranges=False)
    )


def rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of the last seven observed daily averages per series."""
    rules = read_rules(spark, data_dir, ranges=False)
    daily_df = compute_clipped_daily_averages(spark, data_dir, rules)
    return trends.compute_rolling_trend(daily_df.drop("row_count"), rules.trend_days)


def rolling_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling mean over seven calendar days per series, including days without data."""
    rules = read_rules(spark, data_dir, ranges=False)
    return trends.compute_calendar_trend(
        compute_clipped_daily_averages(spark, data_dir, rules), rules.trend_days
    )
