"""Output and state tables that support idempotent micro-batch writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loamline import filesystem
from loamline.sources.tables import read_if_present


@dataclass(frozen=True)
class BatchLog:
    """Append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to the partition for ``batch_id``."""
        writer = rows.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return filesystem.exists(
            self.spark, f"{self.path}/batch_id={batch_id}/_SUCCESS"
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or ``None`` if there is none."""
        entries = filesystem.list_directory(self.spark, self.path)
        batch_ids = sorted(
            (int(entry.partition("=")[2]) for entry in entries if "=" in entry),
            reverse=True,
        )
        return next(filter(self.has, batch_ids), None)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_if_present(self.spark, self.path, self.schema).select(
            *self.schema.names
        )


@dataclass(frozen=True)
class Snapshot:
    """State table that each batch overwrites in full.

    Batches alternate between two folders, so the previous state remains available for a replay.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch."""
        return read_if_present(self.spark, self._folder(batch_id - 1), self.schema)

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save the state after this batch and read it back from storage."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )
        return self.before(batch_id + 1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
