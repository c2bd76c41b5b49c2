"""Streaming jobs that incrementally maintain tables of counters, latest values and trends."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from loamline.functions.numbers import is_missing
from loamline.functions.times import UTC, to_epoch_hour, from_epoch_hour
from loamline.operators.cleaning import (
    cast_numeric_columns,
    drop_incomplete,
    deduplicate_by_arrival,
)
from loamline.operators.enrich import (
    calibrate,
    flag_anomalies,
    filter_valid_timestamps,
    with_instant,
)
from loamline.plans.trend_table import TrendTable
from loamline.schema import ARRIVAL_ORDER, SERIES_KEY, reading_fields, with_fields
from loamline.sinks.store import Store
from loamline.streaming.feed import MicroBatchJob, BucketedJob

COUNTERS_SCHEMA = with_fields(
    StructType(),
    hour_utc=TimestampType(),
    reading_type=StringType(),
    total=LongType(),
    missing_values=LongType(),
    missing_battery=LongType(),
    anomalous_rows=LongType(),
    utc_date=DateType(),
)
LATEST_SCHEMA = with_fields(
    reading_fields(*SERIES_KEY),
    instant=TimestampType(),
    value=DoubleType(),
    value_calibrated=DoubleType(),
    anomalous_reading=BooleanType(),
    battery_level=DoubleType(),
    source_file=StringType(),
)


class HourlyQualityJob(MicroBatchJob):
    """Count rows, missing values and anomalies per event-time hour and reading type."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        enriched_df = with_instant(
            flag_anomalies(calibrate(stream_df, self.rules), self.rules)
        )
        hour = from_epoch_hour(to_epoch_hour(F.col("instant")))
        return enriched_df.groupBy(hour.alias("hour_utc"), "reading_type").agg(
            F.count("*").alias("total"),
            F.count_if(is_missing(F.col("value"))).alias("missing_values"),
            F.count_if(is_missing(F.col("battery_level"))).alias("missing_battery"),
            F.count_if("anomalous_reading").alias("anomalous_rows"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counters_df = batch_df.withColumn("utc_date", UTC.date(F.col("hour_utc")))
        self._table.upsert(counters_df, ("hour_utc", "reading_type"))

    def result(self) -> DataFrame:
        return self._table.read().drop("utc_date")

    @cached_property
    def _table(self) -> Store:
        return Store(
            self.spark, f"{self.path}/counters", COUNTERS_SCHEMA, ("utc_date",)
        )


class LatestReadingJob(BucketedJob):
    """Maintain the latest reading per series. A late-arriving row never replaces a newer one."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_timestamps(
            drop_incomplete(cast_numeric_columns(stream_df))
        )
        event_time_desc = (-F.unix_micros("instant")).alias("age")
        latest_reading = F.min(
            F.struct(
                event_time_desc, *ARRIVAL_ORDER, "instant", "value", "battery_level"
            )
        )
        latest_df = (
            valid_df.groupBy(*SERIES_KEY)
            .agg(latest_reading.alias("newest"))
            .select(*SERIES_KEY, "newest.*")
        )
        return flag_anomalies(calibrate(latest_df, self.rules), self.rules)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(self.buckets.assign(batch_df), SERIES_KEY)

    def result(self) -> DataFrame:
        return self._table.read().drop(self.buckets.column)

    @cached_property
    def _table(self) -> Store:
        return self.buckets.store(self.spark, f"{self.path}/latest", LATEST_SCHEMA)


class DailyTrendJob(BucketedJob):
    """Maintain daily averages and trends of cleaned rows, recomputing days that get late data."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.refresh(
            deduplicate_by_arrival(batch_df.drop("battery_level")), batch_id, batch_df
        )

    def result(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> TrendTable:
        return TrendTable(self.spark, self.path, self.rules, self.buckets)
