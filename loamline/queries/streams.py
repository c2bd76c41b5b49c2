"""Queries that run the streaming jobs over historical data.

Each query replays ``readings`` as a feed in several deliveries. The job stops after each delivery
and resumes from its checkpoint, and the query returns the job's final output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loamline.queries.inputs import read_raw_rows
from loamline.rules import Rules
from loamline.scratch import create_scratch_folder, scope
from loamline.sources.tables import read_rules
from loamline.streaming.alerts import RangeAlertJob, RunningOutlierJob
from loamline.streaming.cleaning import BatteryFillJob, DedupJob, ProcessingJob
from loamline.streaming.feed import FeedJob, simulate_deliveries, replay
from loamline.streaming.monitors import (
    DailyTrendJob,
    HourlyQualityJob,
    LatestReadingJob,
)
from loamline.streaming.sessions import SessionJob


def stream_checkpointed_run(
    spark: SparkSession, data_dir: str, second_run_from: str = "2025-03-20"
) -> DataFrame:
    """Return the store contents after three full job runs: two with new files and one without."""
    path = create_scratch_folder(spark, "stream").path
    rules = read_rules(spark, data_dir)
    with scope():
        for run_no, feed in enumerate(
            simulate_deliveries(read_raw_rows(spark, data_dir), [second_run_from]), 1
        ):
            ProcessingJob(spark, path, rules, run_no).catch_up(feed)
        idle_job = ProcessingJob(spark, path, rules, run_no + 1)
        idle_job.catch_up(feed)
    return idle_job.result()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each clean row once."""
    return _replay_job(DedupJob, spark, data_dir, Rules())


def stream_fill_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing battery levels per sensor in arrival order."""
    return _replay_job(BatteryFillJob, spark, data_dir, Rules())


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each ingested row outside its expected range."""
    return _replay_job(RangeAlertJob, spark, data_dir, read_rules(spark, data_dir))


def stream_running_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using cumulative per-type statistics through each row's delivery day."""
    return _replay_job(
        RunningOutlierJob, spark, data_dir, read_rules(spark, data_dir, ranges=False)
    )


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and anomalies per event-time hour and reading type."""
    return _replay_job(HourlyQualityJob, spark, data_dir, read_rules(spark, data_dir))


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series."""
    return _replay_job(LatestReadingJob, spark, data_dir, read_rules(spark, data_dir))


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and seven-day rolling averages per series, including late-arriving rows."""
    return _replay_job(
        DailyTrendJob, spark, data_dir, read_rules(spark, data_dir, ranges=False)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings. Gaps between sessions indicate outages."""
    return _replay_job(SessionJob, spark, data_dir, Rules())


def _replay_job(
    job_factory: Callable[..., FeedJob],
    spark: SparkSession,
    data_dir: str,
    rules: Rules,
) -> DataFrame:
    return replay(
        job_factory(spark, create_scratch_folder(spark, "stream").path, rules),
        read_raw_rows(spark, data_dir),
    )
