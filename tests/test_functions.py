"""Unit tests for numeric, timestamp, partition name and rule expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loamline.functions.names import safe_partition_name
from loamline.functions.numbers import to_finite_double, clamp
from loamline.functions.times import LocalClock, parse_date, parse_timestamp
from loamline.operators.enrich import (
    calibrate,
    flag_anomalies,
    with_instant,
    with_local_time,
)
from loamline.rules import Rules
from loamline.sources.tables import read_rules
from tests.samples import INVALID_TIMESTAMPS, NAN, EDGE_CASE_STRINGS, make_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression(F.col("x"))).toArrow()[0].to_pylist()


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    # This wall-clock time does not exist in the session time zone.
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.0",
        "2025-03-09T02:30:00.000000Z",
        "2025-03-09T08:00:00+05:30",
        "2025-03-09T08:00:00+0530",
        "2025-03-08 22:30:00-04:00",
    ]
    expected = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    assert evaluate_expression(spark, parse_timestamp, timestamps) == [expected] * len(
        timestamps
    )


def test_invalid_timestamps_parse_to_null(spark):
    near_misses = [
        "2025-03-10T10:00:60",
        "2025-03-10t10:00:00",
        "2025-03-10T10:00:00+05:60",
    ]
    assert set(
        evaluate_expression(spark, parse_timestamp, [*INVALID_TIMESTAMPS, *near_misses])
    ) == {None}


def test_parse_date_accepts_only_valid_dates(spark):
    date_strings = ["2024-02-29", "2025-02-29", "2025-3-1", "2025", "manual upl"]
    assert evaluate_expression(spark, parse_date, date_strings) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "zone, text, iso",
    [
        ("+05:30", "2025-06-01T18:29:59.9", "2025-06-01T23:59:59+0530"),
        ("+05:30", "2025-06-01T18:30:00", "2025-06-02T00:00:00+0530"),
        ("+05:30", "2025-03-08T21:00:00", "2025-03-09T02:30:00+0530"),
        ("-03:30", "1970-01-01T00:10:00", "1969-12-31T20:40:00-0330"),
        ("Europe/Berlin", "2025-03-30T00:59:59", "2025-03-30T01:59:59+0100"),
        ("Europe/Berlin", "2025-03-30T01:00:00", "2025-03-30T03:00:00+0200"),
    ],
)
def test_local_time_fields(spark, zone, text, iso):
    timestamps_df = with_instant(make_dataframe(spark, [(text,)], "timestamp string"))
    row = with_local_time(timestamps_df, LocalClock(zone)).first()
    hour = datetime.fromisoformat(f"{iso[:13]}:00")
    assert (row.timestamp_iso, row.hour, row.date) == (iso, hour, hour.date())


def test_to_finite_double_parses_only_decimal_strings(spark):
    expected = {" 23.4 ": 23.4, "-.5": -0.5, "2E+01": 20.0, "7.": 7.0}
    expected |= dict.fromkeys(
        ["23,4", "NaN", "Infinity", "", "1d", "0x10", "1e999", ".", "1\n"]
    )
    parsed = evaluate_expression(
        spark, lambda col: to_finite_double(col, StringType()), expected
    )
    assert parsed == list(expected.values())


def test_clamp_preserves_null(spark):
    def clamp_to_unit_interval(col):
        return clamp(col, F.lit(0.0), F.lit(1.0))

    assert evaluate_expression(
        spark, clamp_to_unit_interval, [-1.0, 0.5, 2.0, None], "double"
    ) == [0.0, 0.5, 1.0, None]


def test_partition_names_are_path_safe_and_unique_ignoring_case(spark):
    names = evaluate_expression(
        spark, safe_partition_name, ["sn-1", "soil_moisture", *EDGE_CASE_STRINGS]
    )
    assert names[:2] == ["sn-1", "soil_moisture"]
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and 0 < len(name) <= 64 and "/" not in name for name in names
    )


def test_ranges_are_inclusive_and_apply_to_the_calibrated_value(spark):
    cases = {
        ("humidity", 0.0): False,
        ("humidity", 100.0): False,
        ("humidity", 100.01): True,
        ("humidity", NAN): False,
        ("humidity ", 1e9): False,
        (None, 1e9): False,
        ("soil_moisture", 0.51): False,
        ("soil_moisture", 0.52): True,
    }
    df = make_dataframe(spark, list(cases), "reading_type string, value double")
    flagged_df = flag_anomalies(calibrate(df, Rules()), Rules())
    assert [row.anomalous_reading for row in flagged_df.collect()] == list(
        cases.values()
    )


def test_rule_tables_match_default_rules(spark, small_dir):
    assert read_rules(spark, small_dir) == Rules()


def test_large_rule_table_loads_without_truncation(spark):
    columns = ("string(id) reading_type", "1D multiplier", "id value_offset")
    rules_df = spark.range(20_000).selectExpr(*columns)
    assert len(Rules.from_tables(rules_df).calibrations) == 20_000
