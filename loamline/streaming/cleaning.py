"""Streaming jobs that clean a feed or load it into the processed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType

from loamline.functions.numbers import finite_or_null, is_missing
from loamline.operators.cleaning import deduplicate_by_arrival
from loamline.operators.enrich import with_date
from loamline.operators.ordered import Slices, last_non_null, sample_for_slicing, scan
from loamline.plans.batch_run import process_batch
from loamline.rules import Rules
from loamline.schema import (
    ARRIVAL_ORDER,
    PROCESSED_SCHEMA,
    READING_KEY,
    READINGS_SCHEMA,
    reading_fields,
    with_fields,
)
from loamline.sinks.store import BY_DATE, Store
from loamline.streaming.feed import MicroBatchJob
from loamline.streaming.state import BatchLog, Snapshot

_FIRST_ARRIVALS_SCHEMA = with_fields(
    READINGS_SCHEMA, date=DateType(), passed=BooleanType()
)
_REPORT_SCHEMA = reading_fields(*ARRIVAL_ORDER, "sensor_id", "battery_level")


class ProcessingJob(MicroBatchJob):
    """Streaming version of the daily job: transform, report on and merge each batch into the store.

    The checkpoint replaces the ingestion ledger. This suits feeds of uniform files: unlike the
    batch job, this job has a fixed schema and does not retry files that are repaired later.
    ``run_no`` is stored with the rows that this run inserts.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = Rules(), run_no: int = 1
    ):
        super().__init__(spark, path, rules)
        self.run_no = run_no

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        report_path = f"{self.path}/reports/batch-{batch_id}"
        labels = {"run_no": self.run_no}
        process_batch(
            batch_df, f"{self.path}/store", report_path, self.rules, BY_DATE, labels
        )

    def result(self) -> DataFrame:
        schema = with_fields(PROCESSED_SCHEMA, run_no=IntegerType())
        return Store(self.spark, f"{self.path}/store", schema).read()


class DedupJob(MicroBatchJob):
    """Clean and deduplicate a feed by reading key, however late the duplicates arrive.

    The sink also serves as the deduplication state. A first occurrence with a missing value is
    written to the ``passed=false`` partition, where it suppresses later duplicates but is excluded
    from the result.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_by_arrival(batch_df.dropna(subset=list(READING_KEY)))
        deduped_df = deduped_df.withColumn("passed", ~is_missing(F.col("value")))
        clock = self.rules.clock
        self._sink().insert_new(
            with_date(deduped_df, clock), READING_KEY, with_date(batch_df, clock)
        )

    def result(self) -> DataFrame:
        return self._sink().read().filter("passed").select(*READINGS_SCHEMA.names)

    def _sink(self) -> Store:
        return Store(
            self.spark,
            f"{self.path}/readings",
            _FIRST_ARRIVALS_SCHEMA,
            ("date", "passed"),
        )


class BatteryFillJob(MicroBatchJob):
    """Forward-fill missing battery levels per sensor, in arrival order.

    Each sensor's last known level is persisted between batches and scanned with the next batch. A
    per-key state function would cause skew by sending all of a high-volume sensor's rows to one task.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reports_df = stream_df.dropna(subset="sensor_id").select(*_REPORT_SCHEMA.names)
        return reports_df.withColumn(
            "battery_level", finite_or_null(F.col("battery_level"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = Snapshot(
            batch_df.sparkSession, f"{self.path}/last_reports", _REPORT_SCHEMA
        )
        order_columns = ("is_new", *ARRIVAL_ORDER)
        reports_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state.before(batch_id).withColumn("is_new", F.lit(False))
        )
        reported_level = F.col("battery_level")
        slices = Slices.fit(
            sample_for_slicing(reports_df), ("sensor_id",), order_columns
        )
        reports_df = scan(reports_df, slices, level=last_non_null(reported_level))
        fill_columns = {
            "battery_level": F.col("level"),
            "filled": reported_level.isNull() & F.isnotnull("level"),
        }
        self._sink().write(
            reports_df.filter("is_new").withColumns(fill_columns), batch_id
        )

        latest_report = F.max(F.struct(*order_columns, "battery_level")).alias("latest")
        last_known_df = (
            reports_df.filter(reported_level.isNotNull())
            .groupBy("sensor_id")
            .agg(latest_report)
        )
        state.save(last_known_df.select("sensor_id", "latest.*"), batch_id)

    def result(self) -> DataFrame:
        return self._sink().read()

    def _sink(self) -> BatchLog:
        schema = with_fields(_REPORT_SCHEMA, filled=BooleanType())
        return BatchLog(self.spark, f"{self.path}/levels", schema)
