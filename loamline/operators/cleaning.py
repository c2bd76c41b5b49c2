"""Deduplication and validation of raw readings.

A *clean* row is the first to arrive for its reading key, and has no null key column or missing
value. Deduplication runs before validation, so a later duplicate never replaces a first arrival
whose value is missing.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loamline.functions.numbers import to_finite_double, is_missing
from loamline.functions.times import format_timestamp
from loamline.operators.enrich import filter_valid_timestamps
from loamline.operators.relational import hint_shuffle_join
from loamline.operators.sieve import BloomFilter, deduplicate_with_bloom_filter
from loamline.schema import ARRIVAL_ORDER, FILE_SCHEMA, READING_KEY, SERIES_KEY
from loamline.scratch import materialize

_NUMERIC_COLUMNS = ("value", "battery_level")


def cast_numeric_columns(readings: DataFrame) -> DataFrame:
    """Cast ``value`` and ``battery_level`` from any source type to finite doubles."""
    numeric_fields = (
        field for field in readings.schema if field.name in _NUMERIC_COLUMNS
    )
    return readings.withColumns(
        {f.name: to_finite_double(F.col(f.name), f.dataType) for f in numeric_fields}
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Conform named feeds to the declared schema and union them, keeping every row.

    ``origin`` is the feed name. ``bad_value_text`` flags strings that are not finite numbers.
    """

    def conform_schema(origin: str, feed: DataFrame) -> DataFrame:
        value = F.col("value")
        value_type = feed.schema["value"].dataType
        is_string = F.lit(isinstance(value_type, StringType))
        tagged = feed.withColumns(
            {
                "origin": F.lit(origin),
                "timestamp": format_timestamp(
                    F.col("timestamp"), feed.schema["timestamp"].dataType
                ),
                "bad_value_text": (
                    is_string
                    & value.isNotNull()
                    & to_finite_double(value, value_type).isNull()
                ),
            }
        )
        columns = ("origin", *ARRIVAL_ORDER, *FILE_SCHEMA.names, "bad_value_text")
        return cast_numeric_columns(tagged).select(*columns)

    return reduce(
        DataFrame.unionByName, (conform_schema(*feed) for feed in feeds.items())
    )


def deduplicate_by_arrival(
    readings: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    batch_key: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row to arrive for each reading key within each ``batch_key`` group.

    ``readings`` is scanned more than once, so it must be deterministic.
    """
    return deduplicate_with_bloom_filter(
        readings, (*batch_key, *READING_KEY), order_by, count_as
    )


def incomplete_reason() -> Column:
    """Return ``no_<column>`` for the first missing required column, or null for a complete row."""
    null_key_reasons = [
        F.when(F.col(name).isNull(), f"no_{name}") for name in READING_KEY
    ]
    return F.coalesce(*null_key_reasons, F.when(is_missing(F.col("value")), "no_value"))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop rows with a null in the reading key or a missing value."""
    has_key = reduce(operator.and_, map(F.isnotnull, READING_KEY))
    return readings.filter(has_key & ~is_missing(F.col("value")))


def clean_readings(
    readings: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    batch_key: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``readings`` and drop incomplete rows, leaving all columns unchanged."""
    return drop_incomplete(deduplicate_by_arrival(readings, order_by, batch_key))


def split_quarantine(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``readings`` into clean rows and quarantined rows, the latter with a ``reason``.

    Duplicates are found by an anti join on the unique arrival position rather than the reading
    key, so heavily duplicated keys do not skew the join.
    """
    unique, candidates = BloomFilter.of_repeats(readings, READING_KEY).split(readings)
    candidates = materialize(candidates, "zstd")
    deduplicated = materialize(deduplicate_by_arrival(candidates))
    duplicates = candidates.join(
        hint_shuffle_join(deduplicated), list(ARRIVAL_ORDER), "left_anti"
    )
    deduplicated = unique.unionByName(deduplicated)
    incomplete = deduplicated.withColumn("reason", incomplete_reason()).dropna(
        subset="reason"
    )
    quarantine = incomplete.unionByName(
        duplicates.withColumn("reason", F.lit("duplicate"))
    )
    return drop_incomplete(deduplicated), quarantine


def deduplicate_by_parsed_timestamp(cleaned: DataFrame) -> DataFrame:
    """Keep the first clean row per series and instant, with the group's row count in ``spellings``."""
    parsed = materialize(filter_valid_timestamps(cleaned), "zstd")
    return deduplicate_with_bloom_filter(
        parsed, (*SERIES_KEY, "instant"), ARRIVAL_ORDER, count_as="spellings"
    )
