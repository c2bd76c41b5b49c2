"""Streaming jobs that append an alert for every anomalous reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from loamline.functions.moments import is_outlier, moment_aggregates, zscore
from loamline.functions.names import source_file_date
from loamline.functions.times import parse_date
from loamline.operators.enrich import calibrate, build_range_alerts
from loamline.operators.outliers import with_moments
from loamline.schema import (
    ARRIVAL_ORDER,
    READING_KEY,
    SERIES_KEY,
    reading_fields,
    with_fields,
)
from loamline.scratch import materialize_with_join_hint
from loamline.sources.tables import read_if_present
from loamline.streaming.feed import MicroBatchJob, FeedJob
from loamline.streaming.state import BatchLog, Snapshot

ALERT_SCHEMA = with_fields(
    reading_fields(*ARRIVAL_ORDER, *READING_KEY),
    value_calibrated=DoubleType(),
    side=StringType(),
    bound=DoubleType(),
)
OUTLIER_SCHEMA = with_fields(
    reading_fields(*ARRIVAL_ORDER, *SERIES_KEY),
    value_calibrated=DoubleType(),
    history_rows=LongType(),
    zscore=DoubleType(),
)

_TYPE_DAY_KEY = ("reading_type", "delivery_day")
_PENDING_SCHEMA = with_fields(
    reading_fields(*ARRIVAL_ORDER, *SERIES_KEY),
    value_calibrated=DoubleType(),
    delivery_day=StringType(),
)
_SUMMARY_SCHEMA = with_fields(
    StructType(),
    reading_type=StringType(),
    delivery_day=StringType(),
    row_count=LongType(),
    mean_value=DoubleType(),
    stddev_value=DoubleType(),
)


class RangeAlertJob(FeedJob):
    """Alert on every incoming row whose calibrated value is outside its expected range.

    The job is stateless, and Spark's file sink provides exactly-once output.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        alerts_df = build_range_alerts(
            calibrate(stream_df, self.rules), self.rules
        ).select(*ALERT_SCHEMA.names)
        return alerts_df.writeStream.format("parquet").option(
            "path", f"{self.path}/alerts"
        )

    def result(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/alerts", ALERT_SCHEMA)


class RunningOutlierJob(MicroBatchJob):
    """Flag outliers against all rows of their type up to and including their delivery day.

    History is stored as moments per reading type and day, not as raw rows. Results are never
    revised, so scoring needs the complete history: rows for the latest date are buffered until a
    later date arrives, as are rows from undated files whose names sort after that date.
    :meth:`close_days` scores all pending rows.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        calibrated_df = calibrate(stream_df, self.rules).withColumn(
            "delivery_day", source_file_date()
        )
        valid_df = calibrated_df.dropna(subset=["reading_type", "value_calibrated"])
        return valid_df.select(*_PENDING_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_state = self._history()
        pending_state = self._waiting()
        day = F.col("delivery_day")
        batch_summary_df = batch_df.groupBy(*_TYPE_DAY_KEY).agg(
            *moment_aggregates(F.col("value_calibrated"))
        )
        summary_df = history_state.save(
            batch_summary_df.unionByName(history_state.before(batch_id)), batch_id
        )

        already_flushed = self._log("closings").has(batch_id - 1)
        unscored_df = (
            batch_df
            if already_flushed
            else batch_df.unionByName(pending_state.before(batch_id))
        )
        latest_date = (
            summary_df.filter(parse_date(day).isNotNull()).agg(F.max(day)).first()[0]
        )
        is_pending = day >= (latest_date or "")
        pending_state.save(unscored_df.filter(is_pending), batch_id)
        self._log("outliers").write(
            self._outliers(unscored_df.filter(~is_pending), summary_df), batch_id
        )

    def close_days(self) -> None:
        last_batch_id = self._log("outliers").last_batch()
        if last_batch_id is not None:
            pending_df, summary_df = (
                s.before(last_batch_id + 1) for s in (self._waiting(), self._history())
            )
            self._log("closings").write(
                self._outliers(pending_df, summary_df), last_batch_id
            )

    def result(self) -> DataFrame:
        return self._log("outliers").read().unionByName(self._log("closings").read())

    def _outliers(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        value = F.col("value_calibrated")
        enriched_df = with_moments(
            df, materialize_with_join_hint(_compute_running_moments(summary_df))
        )
        return enriched_df.filter(is_outlier(value, self.rules.sigmas)).withColumns(
            {"history_rows": F.col("row_count"), "zscore": zscore(value)}
        )

    def _history(self) -> Snapshot:
        return Snapshot(self.spark, f"{self.path}/moments", _SUMMARY_SCHEMA)

    def _waiting(self) -> Snapshot:
        return Snapshot(self.spark, f"{self.path}/waiting", _PENDING_SCHEMA)

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{name}", OUTLIER_SCHEMA)


def _compute_running_moments(summary_df: DataFrame) -> DataFrame:
    """Compute the cumulative count, mean and standard deviation per reading type and day.

    Means are centred on the first day's mean to avoid catastrophic cancellation when values are
    large and their variance is small.
    """
    running_window = Window.partitionBy("reading_type").orderBy("delivery_day")
    row_count = F.col("row_count")
    centred_mean = F.col("mean_value") - F.col("origin")
    running_count = F.sum(row_count).over(running_window)
    mean_offset = F.sum(row_count * centred_mean).over(running_window) / running_count
    second_moment = (
        F.sum(row_count * (F.col("stddev_value") ** 2 + centred_mean**2)).over(
            running_window
        )
        / running_count
    )
    return (
        summary_df.withColumn("origin", F.first("mean_value").over(running_window))
        .select(
            *_TYPE_DAY_KEY,
            running_count.alias("row_count"),
            (F.col("origin") + mean_offset).alias("mean_value"),
            F.sqrt(F.greatest(second_moment - mean_offset**2, F.lit(0.0))).alias(
                "stddev_value"
            ),
        )
        .dropDuplicates(list(_TYPE_DAY_KEY))
    )
