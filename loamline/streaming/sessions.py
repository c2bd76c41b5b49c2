"""Streaming sessionization of each sensor's readings.

Spark's session window requires a watermark unless the output mode is complete, and a watermark
drops late rows. Sessions are therefore stored in a table, into which each micro-batch is merged.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StructType, TimestampType

from loamline.functions.times import SECONDS_PER_DAY, UTC
from loamline.operators.enrich import filter_valid_timestamps
from loamline.operators.episodes import (
    MAX_GAP_HOURS,
    merge_sessions,
    to_single_row_sessions,
)
from loamline.schema import reading_fields, with_fields
from loamline.scratch import materialize_with_metrics, materialize_with_join_hint
from loamline.sinks.store import Store
from loamline.streaming.feed import BucketedJob

SESSION_SCHEMA = with_fields(
    StructType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    row_count=LongType(),
)

_SENSOR_DAY_KEY = ["sensor_id", "utc_date"]
_STORED_SCHEMA = with_fields(
    reading_fields("sensor_id"),
    utc_date=DateType(),
    sessions=ArrayType(SESSION_SCHEMA),
    open_until=TimestampType(),
    batch_id=LongType(),
)


class SessionJob(BucketedJob):
    """Maintain each sensor's sessions, which late-arriving rows may extend or merge.

    Each stored row holds the few sessions that one sensor started on one UTC date, so a batch
    scans only its sensors' buckets, once, and rewrites only the date partitions it changes. The
    row also records the last batch that modified it, so a replayed batch can be skipped.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_single_row_sessions(filter_valid_timestamps(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, batch_metrics = materialize_with_metrics(
            merge_sessions(batch_df), start=F.unix_seconds(F.min("started_at"))
        )
        # This predicate is pushed down to the scan, which skips files containing only old sessions.
        is_recent = F.col("open_until") >= F.timestamp_seconds(
            F.lit(batch_metrics["start"]) - SECONDS_PER_DAY
        )
        stored_df = self.buckets.beside(self._table.read(), new_df).filter(is_recent)
        min_start_df = materialize_with_join_hint(
            new_df.groupBy("sensor_id").agg(F.min("started_at").alias("earliest"))
        )
        is_merge_candidate = F.col("open_until") >= F.col("earliest")
        is_same_date = F.col("utc_date") == UTC.date(F.col("earliest"))
        existing_df, existing_metrics = materialize_with_metrics(
            stored_df.join(min_start_df, "sensor_id").filter(
                is_merge_candidate | is_same_date
            ),
            applied=F.count_if(F.col("batch_id") == batch_id),
        )
        if existing_metrics["applied"]:
            return
        merged_df = _group_sessions_by_day(
            merge_sessions(new_df.unionByName(_explode_sessions(existing_df)))
        )

        # If all of a date's sessions merge into earlier ones, its row remains with null sessions.
        previous_df = existing_df.select(
            *_SENSOR_DAY_KEY, F.col("sessions").alias("old")
        )
        changed_df = (
            merged_df.join(previous_df, _SENSOR_DAY_KEY, "full")
            .filter(~F.col("sessions").eqNullSafe(F.col("old")))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        self._table.upsert(self.buckets.assign(changed_df), _SENSOR_DAY_KEY)

    def result(self) -> DataFrame:
        return _explode_sessions(self._table.read())

    @cached_property
    def _table(self) -> Store:
        return self.buckets.store(
            self.spark, f"{self.path}/sessions", _STORED_SCHEMA, "utc_date"
        )


def _group_sessions_by_day(sessions_df: DataFrame) -> DataFrame:
    start_date = UTC.date(F.col("started_at")).alias("utc_date")
    return sessions_df.groupBy("sensor_id", start_date).agg(
        F.sort_array(F.collect_list(F.struct(*SESSION_SCHEMA.names))).alias("sessions"),
        (F.max("ended_at") + timedelta(hours=MAX_GAP_HOURS)).alias("open_until"),
    )


def _explode_sessions(daily_sessions_df: DataFrame) -> DataFrame:
    return daily_sessions_df.select("sensor_id", F.inline("sessions"))
