"""Agronomic indices: growing degree days and vapour pressure deficit (VPD)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.times import MICROS_PER_HOUR, LocalClock, micros_between
from loamline.operators.ordered import Slices, last_non_null, sample_for_slicing, scan
from loamline.schema import ARRIVAL_ORDER

# Sort humidity first on ties, so temperatures can pair with humidity from the same instant.
_PAIRING_ORDER = ("instant", "is_temperature", *ARRIVAL_ORDER)


def vapour_pressure_deficit(celsius: Column, relative_humidity: Column) -> Column:
    """Compute the vapour pressure deficit in kPa using the Tetens equation."""
    saturation_pressure = 0.6108 * F.exp(F.try_divide(17.27 * celsius, celsius + 237.3))
    return saturation_pressure * (1 - relative_humidity / 100)


def compute_weather_indices(
    readings: DataFrame,
    clock: LocalClock,
    base_temperature: float = 10.0,
    max_humidity_age_hours: int = 2,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Compute temperature extremes, growing degree days and VPD per sensor and local date.

    Dates without a temperature are omitted. Each temperature is paired with the sensor's latest
    humidity, if that is at most ``max_humidity_age_hours`` old. This as-of join runs as a sliced
    scan in time order, so a high-volume sensor is spread across many tasks.
    """
    value = F.col("value_calibrated")
    is_temperature = F.col("is_temperature")
    air_readings = _filter_air_readings(readings).select(
        "sensor_id", *_PAIRING_ORDER, value
    )
    slices = Slices.fit(
        _filter_air_readings(probes or sample_for_slicing(readings)),
        ("sensor_id",),
        _PAIRING_ORDER,
    )
    humidity = F.when(~is_temperature, F.struct("instant", value.alias("percent")))
    humidity_age_micros = micros_between(F.col("humidity.instant"), F.col("instant"))
    vpd = F.when(
        humidity_age_micros <= max_humidity_age_hours * MICROS_PER_HOUR,
        vapour_pressure_deficit(value, F.col("humidity.percent")),
    )
    degree_days = F.greatest(
        (F.min(value) + F.max(value)) / 2 - base_temperature, F.lit(0.0)
    )
    cumulative_window = Window.partitionBy("sensor_id").orderBy("date")
    return (
        scan(air_readings, slices, humidity=last_non_null(humidity))
        .filter(is_temperature)
        .withColumns({"date": clock.date(F.col("instant")), "deficit": vpd})
        .groupBy("sensor_id", "date")
        .agg(
            F.min(value).alias("min_temperature"),
            F.max(value).alias("max_temperature"),
            degree_days.alias("degree_days"),
            F.sum(degree_days).over(cumulative_window).alias("degree_days_total"),
            F.count("deficit").alias("paired_rows"),
            F.avg("deficit").alias("mean_deficit"),
            F.max("deficit").alias("max_deficit"),
        )
    )


def _filter_air_readings(readings: DataFrame) -> DataFrame:
    reading_type = F.col("reading_type")
    air_readings = readings.filter(reading_type.isin("temperature", "humidity"))
    return air_readings.withColumn("is_temperature", reading_type == "temperature")
