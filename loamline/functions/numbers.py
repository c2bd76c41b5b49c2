"""Numeric parsing and validation. Null, NaN and infinite values are all treated as *missing*."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

_DECIMAL_PATTERN = r"\A *[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *\z"


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_missing(value: Column) -> Column:
    """Check if ``value`` is null, NaN or infinite."""
    return finite_or_null(value).isNull()


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; invalid input (``23,4``, ``NaN``, ``1d``) gives null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_finite_double(column: Column, data_type: DataType) -> Column:
    """Cast a column of any type to double, returning null for invalid or non-finite values."""
    is_string = isinstance(data_type, StringType)
    return finite_or_null(
        parse_number(column) if is_string else column.try_cast("double")
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null values stay null, and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def double_array_literal(values: list, depth: int = 1) -> Column:
    """Build a double array nested ``depth`` levels deep from one literal, not one per element."""
    return F.from_json(
        F.lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth
    )
