"""Optimisations that reduce shuffled data return the same results as a full shuffle."""

from datetime import date
from glob import glob

import pytest
from pyspark.sql import functions as F

from loamline import Store, scratch
from loamline.functions.times import UTC
from loamline.models import residuals
from loamline.operators import episodes, ordered, sieve, trends
from loamline.operators.relational import keep_first_per_key, null_safe_join
from loamline.plans.retention import TieredHistory
from loamline.streaming.feed import simulate_deliveries
from tests.comparing import assert_same_rows
from tests.test_scale import get_physical_plan


@pytest.mark.parametrize("words, cleared", [(sieve.MAX_WORDS, 80_000), (1, 0)])
def test_bloom_filter_misses_no_duplicates_even_when_saturated(
    spark, monkeypatch, words, cleared
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 0 THEN id - 1 ELSE id END"
    )
    df = spark.range(150_000).select(key.cast("string").alias("key"), "id")
    assert sieve.BloomFilter.of_repeats(df, ["key"]).split(df)[0].count() >= cleared
    args = df, ["key"], ["id"], "copies"
    assert_same_rows(
        sieve.deduplicate_with_bloom_filter(*args), keep_first_per_key(*args)
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_bloom_filter_join_matches_null_safe_join(spark, monkeypatch, how, key_type):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(5000).selectExpr("nullif(id % 2500, 0) AS key", "id")
    lookup_df = spark.range(0, 3000, 50).selectExpr(
        f"CAST(nullif(id, 0) AS {key_type}) AS key", "id n"
    )
    assert_same_rows(
        sieve.join_with_bloom_filter(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


def test_replayed_feed_is_written_incrementally_without_sorting(spark):
    temp_file_pattern = f"{scratch.get_application_folder(spark).path}/replay-*/waiting/_temporary/**/part-*"

    def expect_open_files(batches):
        yield from batches
        if len(glob(temp_file_pattern, recursive=True)) != 2:
            raise ValueError("the rows were held back")

    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "CAST(id % 2 AS STRING) AS source_file",
        "id AS file_row",
        "repeat('s', 60) AS sensor_id",
    )
    with scratch.scope():
        assert (
            len(
                list(
                    simulate_deliveries(
                        df.mapInArrow(expect_open_files, df.schema), ["1"]
                    )
                )
            )
            == 2
        )


def test_readings_are_aggregated_before_archive_join(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "'s' AS sensor_id",
        "'t' AS reading_type",
        "date_from_unix_date(CAST(id % 2 AS INT)) AS date",
        "CAST(id AS DOUBLE) AS value_calibrated",
        "id > 90 AS anomalous_reading",
    )
    store = Store(spark, str(tmp_path / "store"), df.schema)
    store.append(df)
    history = TieredHistory(spark, store, str(tmp_path / "archive"))
    history.archive_before(date(1970, 1, 2))
    plan = get_physical_plan(history.read())
    assert plan.index("SortMergeJoin") < plan.index("partial_avg(value_calibrated")
    daily_rows = (
        history.read()
        .orderBy("date")
        .select("tier", "row_count", "mean_value")
        .collect()
    )
    assert daily_rows == [("archive", 50, 49.0), ("detail", 50, 50.0)]


def test_hourly_residuals_are_unaffected_by_task_size_and_skew(spark, monkeypatch):
    flagged_df = spark.range(6000).selectExpr(
        "IF(id < 3000, NULL, CAST(id % 150 AS STRING)) AS sensor_id",
        "'t' AS reading_type",
        "timestamp_seconds(id % 3000 * 97) AS instant",
        "IF(id % 31 = 0, NULL, CAST(id % 53 AS DOUBLE)) AS value_calibrated",
        "IF(id % 43 = 0, NULL, id % 11 = 0) AS anomalous_reading",
    )
    expected_df = residuals.compute_hourly_residuals(flagged_df, UTC)
    monkeypatch.setattr(residuals, "ROWS_PER_TASK", 200)
    hourly_df = residuals.compute_hourly_residuals(flagged_df, UTC)
    assert hourly_df.rdd.getNumPartitions() >= 30
    assert_same_rows(hourly_df, expected_df)

    baseline_df = flagged_df.groupBy(
        "sensor_id", F.expr("unix_seconds(instant) DIV 3600 AS hour_no")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(CAST(anomalous_reading AS INT)) AS anomalous_share"),
        F.expr("min(value_calibrated) AS lowest"),
        F.expr("avg(value_calibrated) AS mean"),
        F.expr("avg(IF(NOT anomalous_reading, value_calibrated, NULL)) AS sound"),
    )
    assert_same_rows(hourly_df.select(baseline_df.columns), baseline_df)


def test_restate_trends_replaces_changed_days_without_extra_join(spark, monkeypatch):
    def make_daily_averages(start, end, average):
        return spark.range(start, end).selectExpr(
            "CAST(id % 2 AS STRING) AS sensor_id",
            "CAST(id % 2 AS STRING) AS reading_type",
            "date_from_unix_date(CAST(id DIV 2 AS INT)) AS date",
            "1L AS row_count",
            f"{average}D AS daily_avg",
        )

    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    restated_df = trends.restate_trends(
        make_daily_averages(0, 10, 1),
        scratch.materialize_with_join_hint(make_daily_averages(4, 5, 3)),
        2,
    )
    assert get_physical_plan(restated_df).count("Join") == 1
    rows = (
        restated_df.orderBy("date")
        .select(F.day("date"), "daily_avg", "rolling_7d")
        .collect()
    )
    assert rows == [(3, 3.0, 2.0), (4, 1.0, 2.0)]


def test_run_detection_sort_parallelism_scales_with_row_count(spark, monkeypatch):
    readings_df = spark.range(20_000).selectExpr(
        "CAST(greatest(id DIV 100, 100) AS STRING) AS sensor_id",
        "'t' AS reading_type",
        "timestamp_seconds(id * 3600) AS instant",
        "'a' AS source_file",
        "id AS file_row",
        "CAST(id DIV 50 AS DOUBLE) AS value",
    )
    readings_df = scratch.materialize(readings_df)
    expected = episodes.find_stuck_runs(readings_df).toArrow()
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(scratch.materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    assert_same_rows(episodes.find_stuck_runs(readings_df), expected)
    assert expected.num_rows == 400 and len(materialized_dfs[0].inputFiles()) >= 20
