"""Tests for core operators and edge cases not covered by the shared sample tables."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loamline.operators.cleaning import split_quarantine
from loamline.operators.components import connected_components
from loamline.operators.coverage import compute_reporting_cadence
from loamline.operators.enrich import filter_valid_timestamps
from loamline.operators.episodes import merge_sessions, to_single_row_sessions
from loamline.operators.relational import expand_range
from loamline.operators.robust import sigma_clip
from loamline.queries.inputs import read_raw_rows
from tests.comparing import assert_same_rows
from tests.samples import make_dataframe, readings


def test_every_row_is_either_clean_or_quarantined(spark, awkward_dir):
    raw_df = read_raw_rows(spark, awkward_dir)
    clean_df, quarantine_df = split_quarantine(raw_df)
    assert_same_rows(clean_df.unionByName(quarantine_df.drop("reason")), raw_df)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
    ]
    roots = dict(
        connected_components(
            make_dataframe(spark, edges, "one long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(401, 450), 500], 400
    )


def test_expand_range_emits_each_value_once_across_chunks(spark):
    rows = (
        expand_range(spark.range(1), "n", F.lit(5), F.lit(10_000)).select("n").collect()
    )
    assert sorted(row.n for row in rows) == list(range(5, 10_001))


def test_expand_range_balances_large_range_across_partitions(spark):
    expanded_df = expand_range(
        spark.range(1, numPartitions=1), "n", F.lit(1), F.lit(10**6)
    )
    partition_sizes = [
        row["count"]
        for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 10**6
        and max(partition_sizes) < 1.1 * 10**6 / spark.sparkContext.defaultParallelism
    )


def test_gap_equal_to_max_gap_does_not_split_session(spark):
    start = datetime(2025, 6, 1, 1, tzinfo=timezone.utc)
    max_gap = timedelta(hours=2)
    timestamps = [
        start,
        start + max_gap,
        start + 2 * max_gap + timedelta(microseconds=1),
    ]
    df = make_dataframe(
        spark, [("s", ts) for ts in timestamps], "sensor_id string, instant timestamp"
    )
    sessions = (
        merge_sessions(to_single_row_sessions(df)).orderBy("started_at").collect()
    )
    assert [session.row_count for session in sessions] == [2, 1]


def test_sigma_clip_iteratively_removes_outliers_masked_by_larger_ones(spark):
    inliers = [1e9 + n % 5 for n in range(100)]
    values = [*inliers, 1e9 + 50, 2e9, 1e15]
    df = make_dataframe(
        spark,
        [("t", v) for v in values],
        "reading_type string, value_calibrated double",
    )
    result = sigma_clip(df, sigmas=3.0).first()
    assert (result.rounds, result.kept_rows, result.removed_rows) == (3, 100, 3)
    assert result.stddev_value == pytest.approx(2**0.5)
