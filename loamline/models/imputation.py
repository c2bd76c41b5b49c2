"""Imputation of missing sensor values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.numbers import clamp
from loamline.functions.times import to_epoch_hour
from loamline.models.residuals import with_fleet_swing
from loamline.rules import Rules
from loamline.schema import SERIES_KEY
from loamline.scratch import materialize


def impute(
    readings: DataFrame, rules: Rules, hidden: Column | None = None
) -> DataFrame:
    """Return rows with a null ``value_calibrated``, adding an ``estimate`` clamped to the type's range.

    The estimate is the hourly fleet swing plus the series' offset from the fleet, which is linearly
    interpolated between its nearest hours with valid values. Subtracting the swing before
    interpolating lets estimates track sunrise or cloud cover even in the middle of a long gap.

    Rows matching ``hidden`` are held out: their values are masked and imputed too, so that accuracy
    can be evaluated. Reading types without a configured range are excluded.
    """
    value = F.col("value_calibrated")
    needs_imputation = value.isNull() if hidden is None else value.isNull() | hidden
    marked = materialize(
        readings.filter(rules.min_value().isNotNull()).withColumns(
            {"hour_no": to_epoch_hour(F.col("instant")), "wanted": needs_imputation}
        ),
        "zstd",
    )
    hourly = marked.groupBy(*SERIES_KEY, "hour_no").agg(
        F.avg(F.when(rules.in_range(value) & ~F.col("wanted"), value)).alias("sound"),
        F.bool_or("wanted").alias("wanted"),
    )

    hour = F.col("hour_no")
    fleet_swing = F.col("fleet_swing")
    known_point = F.when(
        F.isnotnull("sound"),
        F.struct(hour, (F.col("sound") - fleet_swing).alias("own")),
    )
    series_window = Window.partitionBy(*SERIES_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbour_columns = {
        "before": F.last(known_point, ignorenulls=True).over(
            series_window.orderBy(hour)
        ),
        "after": F.last(known_point, ignorenulls=True).over(
            series_window.orderBy(hour.desc())
        ),
    }
    before, after = F.col("before"), F.col("after")
    gap_fraction = F.try_divide(
        hour - before["hour_no"], after["hour_no"] - before["hour_no"]
    )
    interpolated = before["own"] + (after["own"] - before["own"]) * gap_fraction
    min_value = rules.min_value()
    max_value = rules.max_value()
    series_offset = F.coalesce(
        interpolated, before["own"], after["own"], (min_value + max_value) / 2
    )
    estimates = (
        with_fleet_swing(hourly)
        .withColumns(neighbour_columns)
        .filter("wanted")
        .select(*SERIES_KEY, hour, (fleet_swing + series_offset).alias("estimate"))
        .withColumn("estimate", clamp(F.col("estimate"), min_value, max_value))
    )
    return (
        marked.filter("wanted")
        .join(estimates, [*SERIES_KEY, "hour_no"])
        .drop("hour_no", "wanted")
    )
