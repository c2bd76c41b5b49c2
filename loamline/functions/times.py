"""Timestamp parsing and arithmetic.

Spark's ``date_trunc``, ``to_date`` and ``date_format`` depend on the session time zone. These
expressions use epoch arithmetic instead, so results are independent of the session configuration.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:?\d\d)"


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid.

    The format is ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an optional fraction of up to six
    digits and an optional offset (``Z``, ``+HH:MM`` or ``+HHMM``) that defaults to UTC. A plain
    cast would also accept ``2025`` and would default to the session time zone.
    """
    zoned = F.when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return zoned.when(
        text.rlike(_DATETIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text
    ).try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``YYYY-MM-DD``, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def coerce_timestamp(column: Column, data_type: DataType) -> Column:
    """Convert a column of any type to a timestamp, assuming UTC if it has no time zone."""
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_seconds(
            (column - _micros_to_timestamp_ntz(F.lit(0))).cast("decimal(18,6)")
        )
    return parse_timestamp(column.cast("string"))


def format_timestamp(column: Column, data_type: DataType) -> Column:
    """Format timestamps as UTC ``YYYY-MM-DD HH:MM:SS[.ffffff]``; cast other types to string."""
    if not isinstance(data_type, (TimestampType, TimestampNTZType)):
        return column.cast("string")
    micros = F.unix_micros(coerce_timestamp(column, data_type))
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    suffix = F.when(
        fraction > 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    )
    return F.concat(
        _micros_to_timestamp_ntz(micros - fraction).cast("string"), suffix.otherwise("")
    )


def to_epoch_hour(ts: Column) -> Column:
    """Return the number of hours from the Unix epoch to ``ts``, rounded down."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of ``epoch_hour`` (see :func:`to_epoch_hour`)."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


@dataclass(frozen=True)
class LocalClock:
    """Converts timestamps to the farms' local time. Defaults to India Standard Time.

    ``zone`` is either a fixed offset such as ``+05:30``, applied arithmetically, or a region such
    as ``Europe/Berlin``, which requires a daylight saving lookup for every row.
    """

    zone: str = "+05:30"

    def time(self, ts: Column) -> Column:
        """Return the local time of ``ts`` as a timestamp without time zone."""
        return _micros_to_timestamp_ntz(
            F.unix_micros(ts) + self._offset(ts) * MICROS_PER_SECOND
        )

    def iso_text(self, ts: Column) -> Column:
        """Format the local time to second precision, e.g. ``2025-03-09T06:30:00+0530``."""
        offset = self._offset(ts)
        minutes = F.floor(F.abs(offset) / 60)
        sign = F.when(offset < 0, "-").otherwise("+")
        suffix = F.format_string(
            "%s%02d%02d", sign, F.floor(minutes / 60), minutes % 60
        )
        local_time = _micros_to_timestamp_ntz(
            self._seconds(ts) * MICROS_PER_SECOND
        ).cast("string")
        return F.concat(F.replace(local_time, F.lit(" "), F.lit("T")), suffix)

    def date(self, ts: Column) -> Column:
        """Return the local date."""
        return F.date_from_unix_date(
            F.floor(self._seconds(ts) / SECONDS_PER_DAY).cast("int")
        )

    def hour(self, ts: Column) -> Column:
        """Return the start of the local hour as a timestamp without time zone."""
        return _micros_to_timestamp_ntz(self._hours(ts) * MICROS_PER_HOUR)

    def hour_of_day(self, ts: Column) -> Column:
        """Return the local hour of the day, from 0 to 23."""
        return F.pmod(self._hours(ts), F.lit(24)).cast("int")

    def _offset(self, ts: Column) -> Column:
        """Return the UTC offset at ``ts`` in seconds."""
        if self.zone.startswith(("+", "-")):
            fixed_offset = datetime.strptime(self.zone, "%z").utcoffset()
            return F.lit(fixed_offset.total_seconds()).cast("long")
        return F.unix_seconds(F.from_utc_timestamp(ts, self.zone)) - F.unix_seconds(ts)

    def _seconds(self, ts: Column) -> Column:
        return F.unix_seconds(ts) + self._offset(ts)

    def _hours(self, ts: Column) -> Column:
        return F.floor(self._seconds(ts) / SECONDS_PER_HOUR)


UTC = LocalClock("+00:00")


def _micros_to_timestamp_ntz(micros: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL '0.000001' SECOND") * micros
