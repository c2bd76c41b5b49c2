"""Streaming results do not depend on batch boundaries, restarts or replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loamline import cli, read_gateway_files, stream_gateway_files
from loamline.queries import streams_sql
from loamline.queries.inputs import read_raw_rows
from loamline.sinks.buckets import SensorBuckets
from loamline.streaming.alerts import RangeAlertJob, RunningOutlierJob
from loamline.streaming.cleaning import BatteryFillJob, DedupJob, ProcessingJob
from loamline.streaming.feed import (
    simulate_deliveries,
    compute_delivery_boundaries,
    read_feed,
)
from loamline.streaming.monitors import (
    DailyTrendJob,
    HourlyQualityJob,
    LatestReadingJob,
)
from loamline.streaming.sessions import SessionJob
from tests.comparing import assert_same_rows, run_sql
from tests.samples import make_gateway_file, readings

WITHIN_A_DAY = "2025-03-18_gw1"
BETWEEN_DAYS = "2025-03-20"


@pytest.mark.parametrize(
    "job_type, cut, sql",
    [
        (DedupJob, WITHIN_A_DAY, streams_sql.STREAM_DEDUP),
        (BatteryFillJob, WITHIN_A_DAY, streams_sql.STREAM_FILL_BATTERY),
        (DailyTrendJob, WITHIN_A_DAY, streams_sql.STREAM_DAILY_TRENDS),
        (HourlyQualityJob, WITHIN_A_DAY, streams_sql.STREAM_HOURLY_QUALITY),
        (LatestReadingJob, WITHIN_A_DAY, streams_sql.STREAM_LATEST_READINGS),
        (SessionJob, WITHIN_A_DAY, streams_sql.STREAM_REPORTING_SESSIONS),
        (RunningOutlierJob, BETWEEN_DAYS, streams_sql.STREAM_RUNNING_OUTLIERS),
        (ProcessingJob, BETWEEN_DAYS, streams_sql.STREAM_CHECKPOINTED_RUN),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_is_idempotent_after_crash_before_checkpoint(
    spark, awkward_dir, tmp_path, job_type, cut, sql
):
    class CrashingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("lost before the checkpoint")

    def make_job(job_cls, run_no):
        options = {"run_no": run_no} if job_type is ProcessingJob else {}
        return job_cls(spark, str(tmp_path), **options)

    deliveries = simulate_deliveries(read_raw_rows(spark, awkward_dir), [cut])
    make_job(job_type, 1).catch_up(next(deliveries))
    feed = next(deliveries)
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        make_job(CrashingJob, 2).catch_up(feed)
    make_job(job_type, 2).catch_up(feed)
    make_job(job_type, 2).close_days()
    assert_same_rows(make_job(job_type, 2).result(), run_sql(awkward_dir, sql))


def test_late_row_merges_sessions_started_on_different_dates(spark, tmp_path):
    job = SessionJob(spark, str(tmp_path))
    batches = [
        ["05-20T12", "06-01T22", "06-02T02"],
        ["06-02T00"],
        ["06-02T09"],
        ["06-02T15"],
    ]
    for batch_id, timestamps in enumerate(batches):
        rows = [("s", f"2025-{ts}:00:00", "humidity", 1.0, 1.0) for ts in timestamps]
        unaffected_files = set(tmp_path.glob("sessions/utc_date=2025-05-20/*"))
        job.apply(job.prepare(readings(spark, rows)), batch_id)
        assert all(file.exists() for file in unaffected_files)
    assert [row.row_count for row in job.result().orderBy("started_at").collect()] == [
        1,
        3,
        1,
        1,
    ]


def test_outlier_detection_is_deferred_until_day_closes(spark, awkward_dir, tmp_path):
    job = RunningOutlierJob(spark, str(tmp_path))
    for feed in simulate_deliveries(
        read_raw_rows(spark, awkward_dir), [WITHIN_A_DAY, "2025-03-20_gw2"]
    ):
        job.catch_up(feed)
    assert job.result().agg(F.max("source_file")).first()[0] < "2025-03-21"
    for _ in range(2):
        job.close_days()
        assert_same_rows(
            job.result(), run_sql(awkward_dir, streams_sql.STREAM_RUNNING_OUTLIERS)
        )


def test_undated_file_closes_no_day_and_closed_days_are_scored_once(spark, tmp_path):
    job = RunningOutlierJob(spark, str(tmp_path))

    def apply_batch(batch_id, source_file, reading_type, values):
        rows = [("s", "oops", reading_type, value, None) for value in values]
        job.apply(job.prepare(readings(spark, rows, source_file)), batch_id)

    apply_batch(0, "manual upload.parquet", "rain", [0.0] * 20 + [7.0])
    apply_batch(1, "2025-06-01_night.parquet", "light", [0.0] * 20 + [900.0])
    apply_batch(2, "2025-06-01_noon.parquet", "light", [900.0] * 20)
    job.close_days()
    apply_batch(3, "2025-06-02.parquet", "light", [900.0])
    job.close_days()
    assert [row.value_calibrated for row in job.result().collect()] == [7.0]


@pytest.mark.parametrize("job_type", [DailyTrendJob, SessionJob, LatestReadingJob])
def test_single_sensor_batch_does_not_read_or_write_other_buckets(
    spark, tmp_path, job_type
):
    def make_batch(sensors, hour):
        timestamps = [f"2025-06-0{day}T{hour}:00:00" for day in (1, 2)]
        return readings(
            spark, [(s, ts, "humidity", 1.0, 1.0) for s in sensors for ts in timestamps]
        )

    job = job_type(spark, str(tmp_path), buckets=SensorBuckets(3))
    job.apply(job.prepare(make_batch("abcdefgh", 10)), 0)
    target_bucket = (
        f"bucket_of_3={job.buckets.assign(make_batch('a', 10)).first().bucket_of_3}"
    )
    other_files = {
        f: f.read_bytes()
        for f in tmp_path.rglob("*.parquet")
        if f.parent.name != target_bucket
    }
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    job.apply(job.prepare(make_batch("a", 11)), 1)

    assert other_files and {
        f for f in tmp_path.rglob("*.parquet") if f.parent.name != target_bucket
    } == {*other_files}
    for file, content in other_files.items():
        file.write_bytes(content)
    single_batch_job = job_type(spark, str(tmp_path / "at-once"))
    single_batch_job.apply(
        job.prepare(make_batch("abcdefgh", 10).union(make_batch("a", 11))), 0
    )
    assert_same_rows(job.result(), single_batch_job.result())


def test_stateful_stream_splits_skewed_bucket_and_preserves_state_partitions(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    num_partitions = spark.sparkContext.defaultParallelism + 1
    settings("spark.sql.shuffle.partitions", num_partitions)
    single_row_df = readings(
        spark, [("s", "2025-06-01T00:00:00", "humidity", 1.0, 1.0)]
    )
    sensor_ids = F.expr("sequence(1, 20000)").cast("array<string>")
    fleet_df = single_row_df.withColumn("sensor_id", F.explode(sensor_ids))
    job = LatestReadingJob(spark, str(tmp_path), buckets=SensorBuckets(1))
    job.catch_up(next(simulate_deliveries(fleet_df, [])))
    assert len(list(tmp_path.glob("latest/bucket_of_1=0/*.parquet"))) > 1
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == num_partitions


def test_cli_processes_available_gateway_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    (landing_dir / "a.parquet").write_bytes(
        make_gateway_file([("s", "oops", "humidity", 101.0, None)])
    )
    dir_args = ["--raw-dir", str(landing_dir), "--output-dir", output_dir]
    cli.main(["--log-level", "WARNING", "stream", "alerts", *dir_args])
    assert [
        row.side for row in RangeAlertJob(spark, output_dir).result().collect()
    ] == ["high"]


def test_running_job_processes_one_file_per_batch(spark, awkward_dir, tmp_path):
    read_raw_rows(spark, awkward_dir).repartition(3).write.parquet(
        str(tmp_path / "feed")
    )
    job = RangeAlertJob(spark, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(tmp_path / "feed"), files_per_batch=1))
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_same_rows(
        job.result(), run_sql(awkward_dir, streams_sql.STREAM_ANOMALY_ALERTS)
    )


def test_streaming_ingestion_preserves_source_file_names(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    names = ["a +50%.parquet", "b.parquet"]
    landing_dir.mkdir()
    (landing_dir / "upload.tmp").write_text("not Parquet")
    for run_no, name in enumerate(names, 1):
        rows = [
            ("s", f"2025-06-01T0{h}:00:00", "humidity", 1.0, None) for h in (1, run_no)
        ]
        (landing_dir / name).write_bytes(make_gateway_file(rows))
        job = ProcessingJob(spark, str(tmp_path / "job"), run_no=run_no)
        job.catch_up(stream_gateway_files(spark, str(landing_dir)))
    assert sorted(job.result().select("run_no", "source_file").collect()) == [
        *enumerate(names, 1)
    ]
    lineage_df = read_gateway_files(spark, str(landing_dir)).select(
        "source_file", "file_row"
    )
    assert sorted(lineage_df.collect()) == [
        (name, row) for name in names for row in (0, 1)
    ]


def test_delivery_boundaries_fall_between_days(spark, small_dir):
    assert compute_delivery_boundaries(read_raw_rows(spark, small_dir), parts=3) == [
        "2025-03-15",
        "2025-03-24",
    ]


def test_undated_files_are_split_into_multiple_deliveries(spark, awkward_dir):
    undated_df = read_raw_rows(spark, awkward_dir).withColumn(
        "source_file", F.md5("source_file")
    )
    boundaries = compute_delivery_boundaries(undated_df, parts=3)
    assert (
        len(boundaries) == 2
        and undated_df.agg(F.min("source_file")).first()[0] < boundaries[0]
    )
