"""Fleet configuration: calibrations, expected ranges, outlier threshold, trend window and clock."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock


class Calibration(NamedTuple):
    """A linear correction: ``value * multiplier + value_offset``."""

    multiplier: float
    value_offset: float


class ExpectedRange(NamedTuple):
    """Inclusive bounds for calibrated values."""

    min_value: float
    max_value: float


# Factory calibration for each reading type.
DEFAULT_CALIBRATIONS = {
    "temperature": Calibration(1.01, -0.2),
    "humidity": Calibration(1.0, 0.0),
    "soil_moisture": Calibration(0.98, 0.5),
    "light_intensity": Calibration(1.0, 0.0),
}

# Expected range of calibrated values for each reading type.
DEFAULT_RANGES = {
    "temperature": ExpectedRange(-10.0, 60.0),
    "humidity": ExpectedRange(0.0, 100.0),
    "soil_moisture": ExpectedRange(0.0, 1.0),
    "light_intensity": ExpectedRange(0.0, 2000.0),
    "battery_level": ExpectedRange(0.0, 100.0),
}


@dataclass(frozen=True)
class Rules:
    """Sensor fleet configuration shared by all jobs.

    The methods build column expressions over ``reading_type``. They need no join, so they avoid a
    shuffle, are unaffected by skew and also work on streaming DataFrames. Reading types are matched
    exactly and case-sensitively: ``Temperature`` has no rule.
    """

    calibrations: Mapping[str, Calibration] = field(
        default_factory=DEFAULT_CALIBRATIONS.copy
    )
    ranges: Mapping[str, ExpectedRange] = field(default_factory=DEFAULT_RANGES.copy)
    sigmas: float = 3.0
    trend_days: int = 7
    clock: LocalClock = LocalClock()

    @classmethod
    def from_tables(
        cls, calibrations: DataFrame, ranges: DataFrame | None = None
    ) -> Rules:
        """Load the configuration tables, with one row per ``reading_type``. Ranges are optional."""
        return cls(
            calibrations=_load_rules(calibrations, Calibration),
            ranges={} if ranges is None else _load_rules(ranges, ExpectedRange),
        )

    def multiplier(self) -> Column:
        """Return the calibration multiplier for the row's reading type, defaulting to 1."""
        return F.coalesce(_lookup_by_type(self.calibrations, "multiplier"), F.lit(1.0))

    def value_offset(self) -> Column:
        """Return the calibration offset for the row's reading type, defaulting to 0."""
        return F.coalesce(
            _lookup_by_type(self.calibrations, "value_offset"), F.lit(0.0)
        )

    def calibrated(self, value: Column) -> Column:
        """Apply the calibration for the row's reading type to ``value``."""
        return value * self.multiplier() + self.value_offset()

    def min_value(self) -> Column:
        """Return the lower bound for the row's reading type, or null if it has no range."""
        return _lookup_by_type(self.ranges, "min_value")

    def max_value(self) -> Column:
        """Return the upper bound for the row's reading type, or null if it has no range."""
        return _lookup_by_type(self.ranges, "max_value")

    def in_range(self, value: Column) -> Column:
        """Return whether ``value`` is within its expected range, or null if either is missing."""
        return value.between(self.min_value(), self.max_value())

    def anomalous(self, value: Column) -> Column:
        """Return whether ``value`` is strictly outside its expected range; never null."""
        return F.coalesce(~self.in_range(value), F.lit(False))


def _lookup_by_type(rules: Mapping[str, tuple], field_name: str) -> Column:
    entries = [
        F.lit(x)
        for reading_type, rule in rules.items()
        for x in (reading_type, getattr(rule, field_name))
    ]
    lookup_map = F.create_map(*entries).cast("map<string,double>")
    return F.try_element_at(lookup_map, F.col("reading_type"))


def _load_rules(
    df: DataFrame, rule_cls: type[Calibration] | type[ExpectedRange]
) -> dict:
    rows = df.select("reading_type", *rule_cls._fields).collect()
    return {reading_type: rule_cls(*values) for reading_type, *values in rows}
