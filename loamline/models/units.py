"""Detection and repair of unit mismatches, as distinct from offset faults and spikes.

A unit mismatch and an offset fault both elevate a series above its plausible maximum, but only the
mismatch also scales its daily variation. A spike affects a single timestamp. Classification uses
one row per series and hour, so window sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock, to_epoch_hour
from loamline.operators.relational import null_safe_join
from loamline.schema import SERIES_KEY
from loamline.scratch import materialize, materialize_with_join_hint

NATIVE_UNIT = "native"

# Hours needed to compute a day's IQR, and the fraction of elevated hours that makes a day elevated.
_MIN_DAY_HOURS = 12
_ELEVATED_DAY_FRACTION = 0.75

_SERIES_HOUR_KEY = [*SERIES_KEY, "date", "hour_no"]


class UnitConversion(NamedTuple):
    """An alternate unit, ``native * scale + zero``; ``ceiling`` is the plausible native maximum."""

    name: str
    scale: float
    zero: float
    ceiling: float


DEFAULT_UNITS = {
    "temperature": UnitConversion("fahrenheit", 1.8, 32.0, 45.0),
    "soil_moisture": UnitConversion("percent", 100.0, 0.0, 1.0),
}


def repair_units(
    readings: DataFrame,
    clock: LocalClock,
    units: Mapping[str, UnitConversion] = DEFAULT_UNITS,
) -> DataFrame:
    """Return readings of the types in ``units``, with the detected ``unit`` and ``value_repaired``.

    ``readings`` must be clean and have a nullable ``instant``. An elevated row with a null instant
    is assumed to use the alternate unit if most elevated hours of its series do.
    """

    def lookup_unit_field(field: str) -> Column:
        reading_type = F.col("reading_type")
        return F.coalesce(
            *(
                F.when(reading_type == k, getattr(unit, field))
                for k, unit in units.items()
            )
        )

    value, instant = F.col("value"), F.col("instant")
    derived_columns = {
        "raised": value > lookup_unit_field("ceiling"),
        "converted": (value - lookup_unit_field("zero")) / lookup_unit_field("scale"),
        "scale": lookup_unit_field("scale"),
        "date": clock.date(instant),
        "hour_no": to_epoch_hour(instant),
    }
    enriched = materialize(
        readings.filter(F.col("reading_type").isin(*units))
    ).withColumns(derived_columns)
    hourly_flags = materialize(
        _classify_hourly_units(enriched.filter(instant.isNotNull()))
    )
    majority_vote = F.avg(F.col("foreign").cast("int")) > 0.5
    series_flags = hourly_flags.groupBy(*SERIES_KEY).agg(majority_vote.alias("foreign"))
    mismatches = materialize_with_join_hint(
        hourly_flags.unionByName(series_flags, allowMissingColumns=True).filter(
            "foreign"
        )
    )
    needs_conversion = F.col("raised") & F.col("foreign")
    return null_safe_join(enriched, mismatches, _SERIES_HOUR_KEY, "left").select(
        *readings.columns,
        F.when(needs_conversion, lookup_unit_field("name"))
        .otherwise(NATIVE_UNIT)
        .alias("unit"),
        F.when(needs_conversion, F.col("converted"))
        .otherwise(value)
        .alias("value_repaired"),
    )


def _classify_hourly_units(readings: DataFrame) -> DataFrame:
    """Flag whether each hour with mostly elevated rows uses the alternate unit (``foreign``).

    An elevated day is classified by comparing its interquartile range (IQR) with that of the
    series' normal days. Other hours in a run of elevated hours are forward-filled, then
    back-filled, from those days. A run with no classified day is flagged if it spans more than one
    timestamp and its converted values fit the series better than the raw ones.
    """
    is_elevated = F.col("raised")
    mean = F.col("mean")
    iqr_flag = F.col("by_swing")
    series_window = Window.partitionBy(*SERIES_KEY)
    day_window = Window.partitionBy(*SERIES_KEY, "date")
    ordered_window = series_window.orderBy("hour_no", "date")
    run_window = Window.partitionBy(*SERIES_KEY, "spell_no")
    forward_window = run_window.orderBy("hour_no", "date")
    backward_window = run_window.orderBy(F.desc("hour_no"), F.desc("date"))

    quartiles = F.percentile(mean, [0.25, 0.75]).over(day_window)
    daily_iqr = F.when(
        F.count("*").over(day_window) >= _MIN_DAY_HOURS, quartiles[1] - quartiles[0]
    )
    elevated_fraction = F.col("raised_share")
    iqr_ratio = F.try_divide("swing", "usual_swing")
    is_normal_day = elevated_fraction <= 1 - _ELEVATED_DAY_FRACTION
    series_columns = {
        "usual_swing": F.median(F.when(is_normal_day, F.col("swing"))).over(
            series_window
        ),
        "usual_level": F.median(F.when(~is_elevated, mean)).over(series_window),
        "spell_no": F.count_if("starts").over(ordered_window),
    }
    is_sustained = F.min("first_at").over(run_window) < F.max("last_at").over(
        run_window
    )
    baseline = F.col("usual_level")
    conversion_fits = (
        F.avg(F.abs(F.col("converted") - baseline) - F.abs(mean - baseline)).over(
            run_window
        )
        < 0
    )
    is_mismatch = F.coalesce(
        F.last(iqr_flag, ignorenulls=True).over(forward_window),
        F.last(iqr_flag, ignorenulls=True).over(backward_window),
        is_sustained & (baseline.isNull() | conversion_fits),
    )
    return (
        _aggregate_hourly(readings)
        .withColumn(
            "starts", ~is_elevated.eqNullSafe(F.lag(is_elevated).over(ordered_window))
        )
        .withColumns(
            {
                "swing": daily_iqr,
                "raised_share": F.avg(is_elevated.cast("int")).over(day_window),
            }
        )
        .withColumns(series_columns)
        .filter(is_elevated)
        .withColumn(
            "by_swing",
            F.when(
                elevated_fraction >= _ELEVATED_DAY_FRACTION, iqr_ratio > F.sqrt("scale")
            ),
        )
        .select(*_SERIES_HOUR_KEY, is_mismatch.alias("foreign"))
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate each series and hour over its majority group of rows, elevated or not."""
    group_stats = readings.groupBy(*_SERIES_HOUR_KEY, "scale", "raised").agg(
        F.count("*").alias("row_count"),
        F.avg("value").alias("mean"),
        F.avg("converted").alias("converted"),
        F.min("instant").alias("first_at"),
        F.max("instant").alias("last_at"),
    )
    rank_window = Window.partitionBy(*_SERIES_HOUR_KEY).orderBy(
        F.desc("row_count"), F.desc("raised")
    )
    ranked = group_stats.repartition(*SERIES_KEY).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") == 1)
