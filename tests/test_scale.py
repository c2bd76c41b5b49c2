"""Tests for cluster-scale behaviour: physical plans, size checks and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loamline import Store, scratch
from loamline.operators.relational import null_safe_join
from loamline.queries import fleet, transforms, transforms_sql
from tests.comparing import assert_same_rows, run_sql


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [transforms.calibrate_and_flag, transforms.local_time_fields]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, small_dir))
    )


def test_dedup_partially_aggregates_before_its_only_shuffle(spark, small_dir):
    reduce_side, map_side = get_physical_plan(
        transforms.dedup_keep_first(spark, small_dir)
    ).split("Exchange")
    assert "partial_min" in map_side and "Window" not in reduce_side


def test_most_anomalous_sensors_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(fleet.most_anomalous_sensors(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookup_table_is_broadcast_only_below_size_limit(spark, monkeypatch):
    large_df = spark.range(10**6)
    assert "Broadcast" in get_physical_plan(
        large_df.join(scratch.materialize_with_join_hint(spark.range(1000)), "id")
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        large_df.join(scratch.materialize_with_join_hint(spark.range(1000)), "id")
    )


@pytest.mark.parametrize(
    "padding", ["repeat('x', 3000)", "array(struct(array_repeat(0L, 400)))"]
)
def test_lookup_table_with_large_uncompressed_size_is_not_broadcast(spark, padding):
    padded_df = spark.range(30_000).withColumn("padding", F.expr(padding))
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**6).join(scratch.materialize_with_join_hint(padded_df), "id")
    )


def test_skewed_key_is_split_in_join_between_aggregations(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    settings("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000, numPartitions=6).select(
        key.alias("key"), F.rand(0).alias("x")
    )
    means_df = df.groupBy("key").agg(F.avg("x").alias("mean"))
    joined_df = null_safe_join(df, means_df, ["key"], "inner")
    result_df = joined_df.groupBy("key").agg(F.max(F.col("x") - F.col("mean")))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(60_000, numPartitions=6).select(
        F.current_date().alias("date"), "id"
    )
    store = Store(spark, str(tmp_path), df.schema)
    store.append(df)
    assert store.file_counts().first().files > 1 and store.read().count() == 60_000


def test_transform_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, settings, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "13")
    settings("spark.sql.ansi.enabled", "false")
    expected = run_sql(awkward_dir, transforms_sql.TRANSFORM_READINGS)
    assert_same_rows(transforms.transform_readings(spark, awkward_dir), expected)


def test_trend_join_does_not_shuffle_derived_columns(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 3000)
    plan = get_physical_plan(transforms.transform_readings(spark, awkward_dir))
    join_plan = plan[plan.index("SortMergeJoin") :]
    assert not re.search(
        "timestamp_iso|timestamp_ist|zscore|value_corrected", join_plan
    )


def test_query_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    conf_before = session.conf.getAll
    transforms.daily_average(session, awkward_dir).collect()
    assert session.conf.getAll == conf_before


def test_scope_deletes_only_its_own_tables_from_shared_folder(spark):
    def list_input_files(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    outer_files = list_input_files(scratch.materialize(spark.range(3)))
    with scratch.scope():
        scoped_files = list_input_files(
            scratch.materialize(spark.range(3).select(F.col("id") + 1))
        )
        assert all(
            spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in str(file)
            for file in scoped_files
        )
    assert all(map(Path.exists, outer_files)) and not any(
        map(Path.exists, scoped_files)
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    first_files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert checkpointer.advance(first_df.filter("id > 0")).count() == 2
    assert not any(map(Path.exists, first_files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
