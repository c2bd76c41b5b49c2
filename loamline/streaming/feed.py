"""Streaming source, base classes for streaming jobs, and helpers to replay historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loamline import filesystem, scratch
from loamline.functions.names import source_file_date
from loamline.functions.times import parse_date
from loamline.operators.ordered import sample_for_slicing
from loamline.rules import Rules
from loamline.schema import READINGS_SCHEMA
from loamline.sinks.buckets import SensorBuckets
from loamline.sinks.open_files import skip_write_sort
from loamline.sources.uniform import UNLIMITED_FILE_AGE_OPTIONS


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``folder`` as a stream of readings, oldest files first.

    Jobs that depend on arrival order assume that no file lands before one with earlier rows.
    Within a batch, the order of files and rows does not matter.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(READINGS_SCHEMA).parquet(folder)


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs under ``path``."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rules = rules

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Resume from the checkpoint with a Spark trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def close_days(self) -> None:
        """Mark all days delivered so far as complete, flushing a stopped job's pending rows."""


class MicroBatchJob(FeedJob):
    """Base class for jobs that apply each micro-batch to stored tables with ``foreachBatch``.

    Spark replays a batch after a failure, so :meth:`apply` must be idempotent.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def apply_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                self.apply(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(apply_in_scope)
        )


class BucketedJob(MicroBatchJob):
    """Base class for jobs that bucket tables by sensor, so a batch reads only affected buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = Rules(),
        buckets: SensorBuckets = SensorBuckets(),
    ):
        super().__init__(spark, path, rules)
        self.buckets = buckets


def simulate_deliveries(
    readings_df: DataFrame, boundaries: Sequence[str]
) -> Iterator[DataFrame]:
    """Replay ``readings_df`` into a new feed folder, yielding the stream after each delivery.

    A new delivery starts at each of the ascending ``boundaries``. These are compared with
    ``source_file``, so rows arrive in order and no file is split across deliveries.
    """
    spark = readings_df.sparkSession
    folder = scratch.create_scratch_folder(spark, "replay")
    deliveries_df = skip_write_sort(
        readings_df.withColumn("delivery", _delivery_number(boundaries))
    )
    deliveries_df.write.partitionBy("delivery").parquet(
        f"{folder.path}/waiting", compression="zstd"
    )
    filesystem.create_directory(spark, f"{folder.path}/feed")
    for delivery_id in range(len(boundaries) + 1):
        if filesystem.exists(spark, f"{folder.path}/waiting/delivery={delivery_id}"):
            folder.move(
                f"waiting/delivery={delivery_id}", f"feed/delivery-{delivery_id}"
            )
        yield read_feed(spark, f"{folder.path}/feed")


def compute_delivery_boundaries(readings_df: DataFrame, parts: int) -> list[str]:
    """Return boundaries that split the delivery date range of ``readings_df`` into equal ``parts``.

    Falls back to splitting by file name if the dates in the names span too few days.
    """
    file_date = parse_date(source_file_date())
    files_df = readings_df.select("source_file").distinct()
    min_date, max_date = files_df.agg(F.min(file_date), F.max(file_date)).first()
    if min_date and (max_date - min_date).days >= parts:
        return [
            str(min_date + (max_date - min_date) * part // parts)
            for part in range(1, parts)
        ]
    file_names = sorted(name for [name] in sample_for_slicing(files_df).collect())
    return sorted(
        {
            file_names[len(file_names) * part // parts]
            for part in range(1, parts)
            if file_names
        }
    )


def replay(job: FeedJob, readings_df: DataFrame, parts: int = 3) -> DataFrame:
    """Replay ``readings_df`` through ``job`` in ``parts`` deliveries and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    with scratch.scope():
        for stream_df in simulate_deliveries(
            readings_df, compute_delivery_boundaries(readings_df, parts)
        ):
            job.catch_up(stream_df)
        job.close_days()
    return job.result()


def _delivery_number(boundaries: Sequence[str]) -> Column:
    return sum(
        ((F.col("source_file") >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
