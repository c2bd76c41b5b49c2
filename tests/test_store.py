"""Tests for the partitioned store: round trips, write modes, compaction and recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamline import BY_DATE, BY_SENSOR, BY_TYPE, Rules, Store
from loamline.operators.cleaning import clean_readings
from loamline.plans.trend_table import TrendTable
from loamline.sinks import small_files
from tests.comparing import assert_same_rows
from tests.samples import EDGE_CASE_STRINGS, make_dataframe, readings
from tests.test_scale import get_physical_plan

SCHEMA = "sensor_id string, reading_type string, date date, value double"
KEY_COLUMNS = ("sensor_id", "reading_type", "date")
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
ROWS = [("a", "t", MONDAY, 1.0), ("b", "t", MONDAY, 2.0), ("a", "t", TUESDAY, 3.0)]
ROWS += [("a", "t", None, 4.0), ("a", "u", MONDAY, 5.0)]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def filled(spark, tmp_path):
    def make_store(layout=BY_DATE, rows=ROWS):
        store = Store(
            spark, str(tmp_path / "store"), StructType.fromDDL(SCHEMA), layout
        )
        store.overwrite_partitions(make_dataframe(spark, rows, SCHEMA))
        return store

    return make_store


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame passed to Store._write during a test."""
    plans, original_write = [], Store._write

    def write_spy(store, df, mode):
        plans.append(get_physical_plan(df))
        original_write(store, df, mode)

    monkeypatch.setattr(Store, "_write", write_spy)
    return plans


def values(df):
    return sorted(row.value for row in df.collect())


def list_data_files(store, partition_glob="date=*"):
    return set(Path(store.path).glob(f"{partition_glob}/**/*.parquet"))


@pytest.mark.parametrize("layout", [BY_SENSOR, BY_TYPE, BY_DATE])
def test_edge_case_strings_round_trip_in_every_layout(spark, filled, layout):
    rows = [
        (text, text, day, 1.0)
        for text in (*EDGE_CASE_STRINGS, None)
        for day in (MONDAY, None)
    ]
    store = filled(layout, rows)
    assert_same_rows(store.read(), make_dataframe(spark, rows, SCHEMA))

    reopened = Store.open(spark, store.path)
    assert reopened.partition_by == layout
    assert_same_rows(reopened.read().select(*store.schema.names), store.read())
    assert (
        pq.read_metadata(min(list_data_files(store))).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_open_preserves_schema_when_all_dates_are_null(spark, filled):
    store = filled(rows=[("a", "t", None, 4.0)])
    assert dict(Store.open(spark, store.path).read().dtypes) == dict(
        store.read().dtypes
    )


def test_empty_dataframe_writes_no_files(filled):
    store = filled(BY_SENSOR, [])
    assert not list_data_files(store)
    assert store.read().count() == 0


def test_filtered_read_prunes_partitions(filled):
    store = filled(BY_TYPE)
    for file in list_data_files(store) - list_data_files(
        store, "date=2025-06-02/reading_type_folder=t"
    ):
        file.write_bytes(b"would fail if it were read")
    assert values(store.read([MONDAY, date(1999, 1, 1)], reading_type="t")) == [1, 2]


def test_read_filters_on_non_partition_columns(filled):
    assert values(filled(BY_DATE).read(reading_type="t", sensor_id="a")) == [1, 3, 4]


def test_overwrite_partitions_is_idempotent_and_preserves_other_partitions(
    spark, filled
):
    store = filled(BY_SENSOR)
    for _ in range(2):
        store.overwrite_partitions(
            make_dataframe(spark, [("a", "t", MONDAY, 9.0)], SCHEMA)
        )
        assert values(store.read()) == [2, 3, 4, 5, 9]


def test_overwrite_all_removes_stale_partitions(spark, filled):
    store = filled()
    store.overwrite_all(make_dataframe(spark, [("a", "t", MONDAY, 9.0)], SCHEMA))
    assert values(store.read()) == [9]


@pytest.mark.parametrize(
    "method, after", [("overwrite_all", [9]), ("overwrite_partitions", [3, 4, 9])]
)
def test_overwrite_is_atomic_on_failure(spark, filled, monkeypatch, method, after):
    store = filled()
    overwrite = getattr(store, method)
    new_df = make_dataframe(spark, [("a", "t", MONDAY, 9.0)], SCHEMA)
    with pytest.raises(Exception, match="executor lost"):
        overwrite(
            new_df.repartition(1).withColumn(
                "value", F.raise_error("executor lost") + 1.0
            )
        )
    assert values(store.read()) == [1, 2, 3, 4, 5]

    def crash_during_commit(df, mode):
        for file in list_data_files(
            store, "date=*" if mode == "static" else "date=2025-06-02"
        ):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "_write", crash_during_commit)
        overwrite(new_df)
    assert values(store.read()) == values(Store.open(spark, store.path).read()) == after

    store.append(make_dataframe(spark, [("b", "t", TUESDAY, 10.0)], SCHEMA))
    assert (
        values(store.read()) == values(spark.read.parquet(store.path)) == [*after, 10]
    )


@pytest.mark.parametrize("layout", [BY_DATE, BY_TYPE])
def test_overwrite_clears_included_partitions_with_no_new_rows(spark, filled, layout):
    store = filled(layout)
    new_df = make_dataframe(spark, [("a", "t", TUESDAY, 9.0)], SCHEMA)
    store.overwrite_partitions(
        new_df, including=["2025-06-02", "2025-06-03", "2025-06-04"]
    )
    assert values(store.read()) == [4, 9]
    store.append(new_df)
    assert values(Store.open(spark, store.path).read()) == [4, 9, 9]


def test_overwrite_rejects_non_store_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    store = Store(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    with pytest.raises(ValueError, match="thesis.txt"):
        store.overwrite_all(make_dataframe(spark, ROWS, SCHEMA))
    assert (tmp_path / "thesis.txt").exists()


def test_write_rejects_mismatched_partition_layout(spark, filled):
    store = filled(BY_TYPE)
    with pytest.raises(ValueError, match="partitioned by"):
        Store(spark, store.path, store.schema, BY_DATE).append(
            make_dataframe(spark, ROWS, SCHEMA)
        )


def test_compaction_rejects_schema_that_drops_columns(spark, filled):
    store = filled()
    store.append(make_dataframe(spark, ROWS, SCHEMA))
    with pytest.raises(ValueError, match="lose its columns.*value"):
        Store(spark, store.path, store.schema[:-1]).compact()


def test_insert_new_preserves_existing_rows_and_files(spark, filled):
    store = filled()
    files_before = list_data_files(store)
    late_rows = [
        ("a", "t", MONDAY, 9.0),
        ("a", "t", None, 9.0),
        ("c", "t", MONDAY, 6.0),
    ]
    for _ in range(2):
        store.insert_new(make_dataframe(spark, late_rows, SCHEMA), KEY_COLUMNS)
        assert values(store.read()) == [1, 2, 3, 4, 5, 6]
        assert len(
            list_data_files(store) - files_before
        ) == 1 and files_before < list_data_files(store)


def test_orphaned_temp_files_are_not_committed_by_next_write(spark, filled):
    store = filled()
    late_df = make_dataframe(spark, [("c", "t", MONDAY, 6.0)], SCHEMA)
    late_df.write.partitionBy("date").parquet(
        f"{store.path}/_temporary/0/task_1_0001_m_000000"
    )
    store.insert_new(late_df, KEY_COLUMNS)
    assert values(store.read()) == [1, 2, 3, 4, 5, 6]


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    store = filled(BY_TYPE)
    unaffected_files = list_data_files(store) - list_data_files(
        store, "date=2025-06-02/reading_type_folder=t"
    )
    store.upsert(make_dataframe(spark, [("a", "t", MONDAY, 9.0)], SCHEMA), KEY_COLUMNS)
    assert values(store.read()) == [2, 3, 4, 5, 9]
    assert unaffected_files < list_data_files(store)
    assert not list(Path(store.path).glob("_pending/*"))


@pytest.mark.parametrize("drops_partition", [False, True])
def test_crash_during_compaction_loses_no_rows(
    spark, filled, monkeypatch, drops_partition
):
    store = filled()
    store.append(make_dataframe(spark, [("c", "t", MONDAY, 6.0)], SCHEMA))

    def crash_during_commit(df, mode):
        for file in (
            list_data_files(store, "date=2025-06-02") if drops_partition else ()
        ):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "_write", crash_during_commit)
        store.compact()
    assert values(store.read()) == [1, 2, 3, 4, 5, 6]
    assert values(store.read([TUESDAY, None])) == [3, 4]

    store.append(make_dataframe(spark, [("d", "t", MONDAY, 7.0)], SCHEMA))
    store.compact()
    assert values(store.read()) == [1, 2, 3, 4, 5, 6, 7]
    assert len(list_data_files(store, "date=2025-06-02")) == 1


def test_large_partition_is_compacted_into_multiple_files(spark, filled, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = filled(rows=[])
    df = make_dataframe(
        spark, [("a", "t", MONDAY, float(n)) for n in range(600)], SCHEMA
    )
    store.append(df.repartition(12), rebalance=False)
    store.compact(target_bytes=store.file_counts().first().bytes // 4 + 1)
    assert 1 < len(list_data_files(store)) <= 4
    assert_same_rows(store.read(), df)


def test_trend_refresh_is_idempotent(spark, tmp_path):
    def make_batch(*days):
        rows = [
            ("s", f"2025-06-{day:02}T01:00:00", "t", day * 1.0, 1.0) for day in days
        ]
        return clean_readings(readings(spark, rows))

    table = TrendTable(spark, str(tmp_path), Rules())
    table.refresh(make_batch(1, *range(3, 12)), batch_id=1)
    for _ in range(2):
        restated = table.refresh(make_batch(1, 2), batch_id=2).orderBy("date").collect()
        assert [(row.date.day, row.added_rows) for row in restated[:2]] == [
            (2, 1),
            (3, 0),
        ]
        assert len(restated) == 7
        trend = [row.rolling_7d for row in table.read().orderBy("date").collect()]
        assert trend == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6, 7, 8]


def test_sensor_partitions_use_arrow_writer_and_commit_only_if_all_tasks_succeed(
    spark, filled
):
    store = filled(BY_SENSOR)
    files_before = list_data_files(store)
    assert len(files_before) == 5 and all(
        "arrow" in pq.read_metadata(f).created_by for f in files_before
    )

    failing_expr = F.when(
        F.col("value") == 5, F.raise_error("executor lost")
    ).otherwise(F.col("value"))
    with pytest.raises(Exception, match="executor lost"):
        store.append(store.read().withColumn("value", failing_expr), rebalance=False)
    assert list_data_files(store) == files_before

    store.append(
        make_dataframe(spark, ROWS * 3, SCHEMA).repartition(4), rebalance=False
    )
    assert values(store.read()) == values(spark.read.parquet(store.path))
    assert values(store.read()) == sorted([1, 2, 3, 4, 5] * 4)


def test_multiple_arrow_batches_produce_one_file_per_partition(spark, filled, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    store = filled(BY_SENSOR, [])
    df = make_dataframe(spark, ROWS * 20, SCHEMA)
    store.append(df.coalesce(1), rebalance=False)
    assert [
        pq.read_metadata(file).num_row_groups > 1 for file in list_data_files(store)
    ] == [True] * 5
    assert_same_rows(store.read(), df)


def test_many_sensor_partitions_avoid_extra_shuffle_and_driver_file_listing(
    spark, filled, written_plans
):
    df = spark.range(24_000, numPartitions=2).selectExpr(
        "CAST(least(id, 1100) AS STRING) AS sensor_id",
        "'t' AS reading_type",
        "IF(id % 7 = 0, NULL, DATE '2025-06-02') AS date",
        "CAST(id AS DOUBLE) AS value",
    )
    store = filled(BY_SENSOR, [])
    store.overwrite_partitions(df, gathered=True)
    assert "Exchange" not in written_plans[-1]
    assert not store.read().inputFiles()
    assert_same_rows(store.read(), df)


def test_small_file_reader_matches_native_spark_reader(
    spark, filled, monkeypatch, settings
):
    settings("spark.sql.parquet.outputTimestampType", "INT96")
    edge_case_rows = [
        (text, text, day, 1.0)
        for text in (*EDGE_CASE_STRINGS, None)
        for day in (MONDAY, None)
    ]
    timestamp_exprs = (
        "TIMESTAMP '2025-06-03 01:02:03.000004' AS at",
        "TIMESTAMP_NTZ '0001-01-01' AS local",
    )
    extended_df = make_dataframe(spark, ROWS, SCHEMA).selectExpr("*", *timestamp_exprs)
    store = Store(
        spark, filled(BY_SENSOR, edge_case_rows).path, extended_df.schema, BY_SENSOR
    )
    store.overwrite_partitions(extended_df)
    (min(list_data_files(store)).parent / "_SUCCESS").touch()
    expected_tables = store.read().toArrow(), store.read([TUESDAY, None]).toArrow()

    monkeypatch.setattr(small_files, "FEW_FOLDERS", 0)
    for df, expected in zip(
        (store.read(), store.read(iter([TUESDAY, None]))), expected_tables
    ):
        assert not df.inputFiles()
        assert_same_rows(df, expected)


def test_large_batch_append_and_upsert_write_without_shuffle(
    spark, filled, written_plans
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(20_000 * cores, numPartitions=3 * cores).selectExpr(
        "CAST(id % 100 AS STRING) AS sensor_id",
        "'t' AS reading_type",
        "date_from_unix_date(CAST(nullif(id % 3, 0) AS INT)) AS date",
        "CAST(id AS DOUBLE) AS value",
    )
    store = filled(rows=[])
    conf_before = spark.conf.getAll
    store.append(df)
    assert len(list_data_files(store)) <= 3 * cores
    unaffected_files = list_data_files(store, "date=1970-01-02")

    is_updated = F.expr("sensor_id = '7' AND NOT date <=> DATE '1970-01-02'")
    updates_df = df.filter(is_updated).withColumn("value", F.lit(-1.0)).distinct()
    store.upsert(updates_df, KEY_COLUMNS)
    assert not any("Exchange" in plan for plan in written_plans[-2:])
    assert_same_rows(store.read(), df.filter(~is_updated).union(updates_df))
    assert (
        unaffected_files < list_data_files(store) and spark.conf.getAll == conf_before
    )


@pytest.mark.parametrize("layout", [BY_SENSOR, BY_TYPE])
def test_store_writes_with_configured_compression(spark, tmp_path, layout):
    df = make_dataframe(spark, ROWS, SCHEMA)
    store = Store(spark, str(tmp_path / "store"), df.schema, layout, "zstd")
    for write in (store.append, store.overwrite_all):
        write(df)
        chunks = (
            pq.read_metadata(file).row_group(0).column(0)
            for file in list_data_files(store)
        )
        assert {chunk.compression for chunk in chunks} == {"ZSTD"}
    assert_same_rows(store.read(), df)
