"""Hash-partition a table by sensor into a fixed number of buckets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from loamline.schema import with_fields
from loamline.sinks.store import Store


@dataclass(frozen=True)
class SensorBuckets:
    """Hash partitioning of sensors into ``count`` buckets.

    Choose ``count`` so that each partition holds one reasonably sized file. The count is part of
    the partition column name, so a store rejects a job that uses a different bucket count.
    """

    count: int = 4

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"bucket_of_{self.count}"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, computed from a hash of ``sensor_id``."""
        return df.withColumn(
            self.column, F.pmod(F.xxhash64("sensor_id"), self.count).cast("int")
        )

    def store(
        self, spark: SparkSession, path: str, schema: StructType, *parent_cols: str
    ) -> Store:
        """Return a store partitioned by ``parent_cols`` and then by bucket."""
        schema = with_fields(schema, **{self.column: IntegerType()})
        return Store(spark, path, schema, (*parent_cols, self.column))

    def beside(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Prune ``existing_df`` to the buckets of the sensors in ``incoming_df``."""
        affected_buckets = (
            self.assign(incoming_df).select(self.column).distinct().collect()
        )
        return existing_df.filter(
            F.col(self.column).isin([bucket for [bucket] in affected_buckets])
        )
