"""Two-tier retention: recent readings at full detail, older ones as daily summaries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StringType

from loamline.operators.relational import hint_shuffle_join
from loamline.schema import SERIES_KEY, SERIES_DAY_KEY, reading_fields, with_fields
from loamline.scratch import materialize_with_metrics, scope
from loamline.sinks.store import Store

ARCHIVE_SCHEMA = with_fields(
    reading_fields(*SERIES_KEY),
    date=DateType(),
    row_count=LongType(),
    anomalous_rows=LongType(),
    mean_value=DoubleType(),
    min_value=DoubleType(),
    max_value=DoubleType(),
    data_files=ArrayType(StringType()),
)


class TieredHistory:
    """A date-partitioned store of calibrated, flagged readings, plus an archive of older dates.

    Each summary records the data files it was aggregated from. This prevents double counting while
    those files still exist, and lets late rows for an archived date be merged into its summaries.
    Do not compact the store between archiving a date and deleting it.
    """

    def __init__(self, spark: SparkSession, detail_store: Store, archive_path: str):
        self._detail = detail_store
        self._archive = Store(spark, archive_path, ARCHIVE_SCHEMA)

    def archive_before(self, cutoff: date) -> list[str]:
        """Archive the dates before ``cutoff`` and return their partition folders within the store.

        The store's owner is responsible for deleting the returned folders. Rows with a null date
        never expire. This method is idempotent.
        """
        folders = self._detail.partition_folders()
        expired_dates = sorted(
            day for day in folders if day and day < cutoff.isoformat()
        )
        with scope():
            changed = self._summaries(expired_dates).filter(F.col("tier") == "detail")
            changed, metrics = materialize_with_metrics(changed, days=F.count("*"))
            if metrics["days"]:
                self._archive.upsert(changed, SERIES_DAY_KEY)
        return [folders[day] for day in expired_dates]

    def read(self) -> DataFrame:
        """Return one summary per series and date. ``tier`` is ``archive`` once fully archived."""
        return self._summaries(None).drop("data_files")

    def _summaries(self, dates: Iterable[str] | None) -> DataFrame:
        value = F.col("value_calibrated")
        row_count = F.col("row_count")
        archived = self._archive.read(dates)
        archived_files = archived.select(
            *SERIES_DAY_KEY, F.explode("data_files").alias("data_file")
        )
        # Avoid an anti join: Spark would push it below the aggregate and shuffle every reading.
        archive_markers = hint_shuffle_join(
            archived_files.withColumn("is_counted", F.lit(True))
        )
        unarchived = (
            self._detail.read_with_files(dates)
            .groupBy(*SERIES_DAY_KEY, "data_file")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("anomalous_reading").alias("anomalous_rows"),
                F.avg(value).alias("mean_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
            .join(archive_markers, archived_files.columns, "left")
            .filter(F.isnull("is_counted"))
            .withColumn("data_files", F.array("data_file"))
        )
        return (
            unarchived.unionByName(archived, allowMissingColumns=True)
            .groupBy(*SERIES_DAY_KEY)
            .agg(
                F.when(F.count("data_file") > 0, "detail")
                .otherwise("archive")
                .alias("tier"),
                F.sum(row_count).alias("row_count"),
                F.sum("anomalous_rows").alias("anomalous_rows"),
                (F.sum(row_count * F.col("mean_value")) / F.sum(row_count)).alias(
                    "mean_value"
                ),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.flatten(F.collect_list("data_files")).alias("data_files"),
            )
        )
