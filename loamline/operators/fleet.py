"""Fleet-level reporting views for analysts and maintenance crews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock
from loamline.rules import DEFAULT_RANGES

STANDARD_TYPES = tuple(DEFAULT_RANGES)


def pivot_hourly_conditions(
    flagged_df: DataFrame,
    clock: LocalClock,
    reading_types: Sequence[str] = STANDARD_TYPES,
) -> DataFrame:
    """Average the non-anomalous values per sensor and local hour, with one column per type."""
    valid_value = F.when(~F.col("anomalous_reading"), F.col("value_calibrated"))
    return flagged_df.groupBy(
        "sensor_id", clock.hour(F.col("instant")).alias("hour")
    ).agg(
        *(
            F.avg(F.when(F.col("reading_type") == name, valid_value)).alias(name)
            for name in reading_types
        ),
        F.count("*").alias("row_count"),
        F.count_if("anomalous_reading").alias("anomalous_rows"),
    )


def rank_anomalous_sensors(
    flagged_df: DataFrame, clock: LocalClock, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sensors by share of anomalous rows for each local date and type.

    Spark applies the rank limit within each task before the shuffle, so the final sort processes
    a few rows per task instead of the whole fleet.
    """
    counts_df = flagged_df.groupBy(
        clock.date(F.col("instant")).alias("date"), "reading_type", "sensor_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("anomalous_reading").alias("anomalous_rows"),
    )
    rank_window = Window.partitionBy("date", "reading_type").orderBy(
        F.desc("anomalous_share"), F.desc("anomalous_rows"), "sensor_id"
    )
    detail_cols = ("sensor_id", "row_count", "anomalous_rows", "anomalous_share")
    return (
        counts_df.filter(F.col("anomalous_rows") > 0)
        .withColumn("anomalous_share", F.col("anomalous_rows") / F.col("row_count"))
        .select(
            "date",
            "reading_type",
            F.row_number().over(rank_window).alias("place"),
            *detail_cols,
        )
        .filter(F.col("place") <= top_n)
    )


def summarise_by_period(daily_df: DataFrame) -> DataFrame:
    """Summarise daily averages per type by day, by week (starting Monday), and overall.

    Each sensor-day has equal weight, regardless of its number of readings.
    """
    period_starts = {
        "day": F.col("date"),
        "week": F.date_sub("date", F.weekday("date")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_df.select(
            "reading_type", "sensor_id", "daily_avg", F.inline(F.array(*periods))
        )
        .groupBy("reading_type", "grain", "period_start")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.count("*").alias("sensor_days"),
            F.avg("daily_avg").alias("mean_daily_avg"),
            F.min("daily_avg").alias("min_daily_avg"),
            F.max("daily_avg").alias("max_daily_avg"),
        )
    )


def summarise_by_sensor(processed_df: DataFrame) -> DataFrame:
    """Summarise stored rows of one reading type per sensor, with the latest rolling average."""
    return processed_df.groupBy("sensor_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date").alias("days_observed"),
        F.count_if("anomalous_reading").alias("anomalous_rows"),
        F.avg("value_corrected").alias("mean_corrected"),
        F.max_by("rolling_7d", "date").alias("last_rolling_7d"),
    )
