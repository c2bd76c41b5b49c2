"""Daily averages and the rolling trends derived from them.

Readings are first aggregated to one row per series and day. The windows run over those rows, so
partition size is bounded by the number of days, regardless of reporting frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamline.operators.relational import expand_range
from loamline.schema import SERIES_KEY, SERIES_DAY_KEY


def compute_daily_averages(
    readings_df: DataFrame, value_col: str, series_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute ``row_count`` and ``daily_avg`` per series and date, skipping null dates."""
    return (
        readings_df.filter(F.col("date").isNotNull())
        .groupBy(*series_cols, "date")
        .agg(F.count("*").alias("row_count"), F.avg(value_col).alias("daily_avg"))
    )


def observed_days_window(
    window_days: int, series_cols: Sequence[str] = SERIES_KEY
) -> WindowSpec:
    """Return a trailing window of ``window_days`` rows per series, skipping days without data."""
    return (
        Window.partitionBy(*series_cols)
        .orderBy("date")
        .rowsBetween(1 - window_days, Window.currentRow)
    )


def compute_rolling_trend(
    daily_df: DataFrame, window_days: int, series_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``rolling_7d``, the unweighted mean of ``daily_avg`` over ``window_days`` observed days.

    ``days_used`` and ``first_date`` give the trailing window's number of days and earliest date.
    """
    window = observed_days_window(window_days, series_cols)
    return daily_df.withColumns(
        {
            "rolling_7d": F.avg("daily_avg").over(window),
            "days_used": F.count("*").over(window).cast("int"),
            "first_date": F.min("date").over(window),
        }
    )


def compute_calendar_trend(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Fill each series' date gaps and compute ``week_avg`` over ``window_days`` calendar days."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    gap_days = F.datediff(F.lead("date").over(series_window), "date") - 1
    gaps_df = daily_df.withColumn("silent_days", F.coalesce(gap_days, F.lit(0)))
    calendar_df = expand_range(gaps_df, "step", F.lit(0), F.col("silent_days")).select(
        *SERIES_KEY,
        F.date_add("date", "step").alias("date"),
        F.when(F.col("step") == 0, F.col("daily_avg")).alias("daily_avg"),
    )
    rolling_window = observed_days_window(window_days)
    return calendar_df.withColumns(
        {
            "days_used": F.count("daily_avg").over(rolling_window).cast("int"),
            "week_avg": F.avg("daily_avg").over(rolling_window),
        }
    )


def restate_trends(
    stored_df: DataFrame, updates_df: DataFrame, window_days: int
) -> DataFrame:
    """Recompute the trend rows affected by upserting ``updates_df`` into ``stored_df``.

    Returns the updated days and every observed day whose rolling mean includes one of them.
    Materialize ``updates_df`` with a join hint, so its measured size determines the join strategy.
    """
    columns = (*SERIES_DAY_KEY, "row_count", "daily_avg")
    history_df = stored_df.join(updates_df, list(SERIES_KEY), "left_semi")
    versions_df = history_df.select(
        *columns, F.lit(False).alias("changed")
    ).unionByName(updates_df.select(*columns, F.lit(True).alias("changed")))
    # This window shares its shuffle and sort with the rolling trend window.
    same_day_window = Window.partitionBy(*SERIES_KEY).orderBy("date").rangeBetween(0, 0)
    is_current = F.col("changed") == F.bool_or("changed").over(same_day_window)
    daily_df = versions_df.withColumn("current", is_current).filter("current")
    return (
        compute_rolling_trend(daily_df, window_days)
        .withColumn(
            "restated", F.bool_or("changed").over(observed_days_window(window_days))
        )
        .filter("restated")
        .select(*columns, "rolling_7d")
    )
