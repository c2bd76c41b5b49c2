"""Row-level derived columns. These transformations need no shuffle and support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.functions.numbers import finite_or_null
from loamline.functions.times import LocalClock, coerce_timestamp
from loamline.rules import Rules


def calibrate(readings: DataFrame, rules: Rules) -> DataFrame:
    """Add ``value_calibrated``, which is null where the value is missing."""
    return readings.withColumn(
        "value_calibrated", rules.calibrated(finite_or_null(F.col("value")))
    )


def flag_anomalies(calibrated: DataFrame, rules: Rules) -> DataFrame:
    """Add ``anomalous_reading``: whether ``value_calibrated`` is outside its type's range."""
    return calibrated.withColumn(
        "anomalous_reading", rules.anomalous(F.col("value_calibrated"))
    )


def build_range_alerts(calibrated: DataFrame, rules: Rules) -> DataFrame:
    """Return the anomalous rows, with the ``side`` (low or high) and the ``bound`` they violate."""
    value = F.col("value_calibrated")
    is_below_min = value < rules.min_value()
    return calibrated.filter(rules.anomalous(value)).withColumns(
        {
            "side": F.when(is_below_min, "low").otherwise("high"),
            "bound": F.when(is_below_min, rules.min_value()).otherwise(
                rules.max_value()
            ),
        }
    )


def with_instant(readings: DataFrame) -> DataFrame:
    """Add ``instant``, the parsed ``timestamp``, or null if the timestamp is invalid."""
    if "instant" in readings.columns:
        return readings
    instant = coerce_timestamp(
        F.col("timestamp"), readings.schema["timestamp"].dataType
    )
    # The explode stops predicate pushdown from inlining the parse into filters and running it twice.
    return readings.withColumn("instant", F.explode(F.array(instant)))


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, adding the parsed ``instant``."""
    return with_instant(readings).filter(F.col("instant").isNotNull())


def with_date(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Add ``date``, the local date of ``timestamp``, or null if the timestamp is invalid."""
    date = clock.date(F.col("instant")).alias("date")
    return with_instant(readings).select(*readings.columns, date)


def with_local_time(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Add the local timestamp, ISO string, date and start of hour derived from ``instant``."""
    instant = F.col("instant")
    return readings.withColumns(
        {
            "timestamp_ist": clock.time(instant),
            "timestamp_iso": clock.iso_text(instant),
            "date": clock.date(instant),
            "hour": clock.hour(instant),
        }
    )
