"""Sliced scans match a single pass over each group, regardless of slice boundaries."""

import itertools
import operator
import random
import statistics

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loamline.operators import ordered
from loamline.operators.ordered import Slices, sample_for_slicing, aggregate_runs, scan
from loamline.operators.robust import compute_exact_medians
from tests.samples import make_dataframe

SCHEMA = "sensor string, instant long, x long, is_probe boolean"

few_examples = settings(
    max_examples=6, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)


def table_strategy(values):
    sensors = st.sampled_from(["busy", "busy", "busy", "", None])
    return st.lists(st.tuples(sensors, values, st.booleans()), min_size=25, max_size=60)


def make_sliced_inputs(spark, records):
    """Return a randomly ordered DataFrame, its slices, and each sensor's rows in time order."""
    rows = [
        (sensor, instant, x, is_probe)
        for instant, (sensor, x, is_probe) in enumerate(records)
    ]
    df = make_dataframe(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)
    groups = {row[0]: [(r[1], r[2]) for r in rows if r[0] == row[0]] for row in rows}
    return df, Slices.fit(df.filter("is_probe"), ["sensor"], ["instant"]), groups


@few_examples
@given(table_strategy(st.one_of(st.none(), st.integers(0, 9))))
@example([("busy", None, True)] * 9 + [("busy", 4, True)] + [("busy", None, True)] * 9)
@example([("busy", 1, False), ("busy", None, False)])
def test_scan_matches_single_pass_per_group(spark, records):
    df, slices, groups = make_sliced_inputs(spark, records)
    x, x_or_zero = F.col("x"), F.zeroifnull("x")
    measures = {
        "last": ordered.last_non_null(x),
        "first": ordered.first_non_null(x),
        "so_far": ordered.running_sum(x_or_zero),
        "total": ordered.group_sum(x_or_zero),
    }
    actual_df = scan(df, slices, **measures).select("instant", *measures)

    expected = []
    for rows in groups.values():
        non_null = [value for _, value in rows if value is not None]
        for instant, _ in rows:
            seen = [value for ts, value in rows if ts <= instant and value is not None]
            last_and_first = (
                seen[-1] if seen else None,
                non_null[0] if non_null else None,
            )
            expected.append((instant, *last_and_first, sum(seen), sum(non_null)))
    assert sorted(actual_df.collect()) == sorted(expected)


@few_examples
@given(table_strategy(st.integers(0, 1)), st.booleans())
@example([("busy", 1, True)] * 20, False)
def test_aggregate_runs_matches_single_pass_per_group(
    spark, records, include_singletons
):
    df, slices, groups = make_sliced_inputs(spark, records)
    runs_df = aggregate_runs(
        df, slices, "x", operator.eq, "instant", include_singletons
    )
    min_length = 1 if include_singletons else 2

    expected = set()
    for sensor, rows in groups.items():
        for run_no, (x, run) in enumerate(
            itertools.groupby(rows, key=lambda row: row[1]), 1
        ):
            instants = [instant for instant, _ in run]
            span = (instants[0], instants[-1])
            if len(instants) >= min_length:
                expected.add((sensor, run_no, len(instants), *span, x, x, *span))
    assert {
        tuple(row) for row in runs_df.collect() if row.row_count >= min_length
    } == expected


@pytest.mark.parametrize("group", [["sensor"], []])
def test_skewed_group_is_split_even_with_identical_timestamps(spark, group):
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(60_000).select(
        F.when(is_hot_key, -1).otherwise(F.col("id") % 500).alias("sensor"),
        F.timestamp_micros(F.when(is_hot_key, 1).otherwise(F.col("id"))).alias(
            "instant"
        ),
        "id",
    )
    slices = Slices.fit(sample_for_slicing(df), group, ["instant", "id"])
    max_rows = (
        slices.assign(df).groupBy(*slices.piece).count().agg(F.max("count")).first()[0]
    )
    assert max_rows < 60_000 / 12


def test_exact_medians_of_odd_and_even_counts(spark):
    rng = random.Random(1)
    histogram = [
        (group, value * 0.5, rng.randint(1, 3))
        for group, size in enumerate([1, 2, 3, 4, 150])
        for value in rng.sample(range(-200, 200), size)
    ]
    df = make_dataframe(spark, histogram, "group long, value double, count long")
    actual = {
        row.group: row.median
        for row in compute_exact_medians(df, ["group"], df).collect()
    }
    assert actual == {
        group: statistics.median(
            v for g, v, n in histogram if g == group for _ in range(n)
        )
        for group in range(5)
    }
