"""Ingestion ledger that tracks the files processed by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loamline.sinks.appending import with_isolated_append
from loamline.sources.tables import read_if_present

LEDGER_SCHEMA = StructType([StructField("file_name", StringType())])


class Ledger:
    """Append-only Parquet table of ingested file names. Recorded files are never reprocessed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def names(self) -> DataFrame:
        """Return the names of all recorded files."""
        return read_if_present(self._spark, self.path, LEDGER_SCHEMA)

    def record(self, files_df: DataFrame) -> None:
        """Append each row's ``file_name``. The caller must exclude names already recorded."""
        if not files_df.isEmpty():
            with_isolated_append(
                files_df.select("file_name").hint("rebalance").write
            ).parquet(self.path)
