"""A persisted table of daily averages and trends, updated incrementally as late readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from loamline.operators.enrich import calibrate, with_date
from loamline.operators.trends import restate_trends
from loamline.rules import Rules
from loamline.schema import READING_KEY, SERIES_DAY_KEY, with_fields
from loamline.scratch import materialize, materialize_with_join_hint
from loamline.sinks.buckets import SensorBuckets

_SERIES_DAY_SCHEMA = with_fields(
    StructType(), sensor_id=StringType(), reading_type=StringType(), date=DateType()
)

COUNTED_SCHEMA = with_fields(
    _SERIES_DAY_SCHEMA,
    timestamp=StringType(),
    value_calibrated=DoubleType(),
    batch_id=LongType(),
)
TRENDS_SCHEMA = with_fields(
    _SERIES_DAY_SCHEMA,
    row_count=LongType(),
    daily_avg=DoubleType(),
    rolling_7d=DoubleType(),
)


class TrendTable:
    """Unclipped daily averages and rolling means, stored alongside their source readings.

    A refresh reads only the sensor buckets that a batch touches, and also prunes the stored
    readings to the batch's dates. Only the batch's series-days are aggregated. They are recomputed
    rather than incremented, so a refresh is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules,
        buckets: SensorBuckets = SensorBuckets(),
    ):
        self._rules, self._buckets = rules, buckets
        self._counted = buckets.store(spark, f"{path}/counted", COUNTED_SCHEMA, "date")
        self._trends = buckets.store(spark, f"{path}/trends", TRENDS_SCHEMA, "date")

    def read(self) -> DataFrame:
        """Return one row per series and observed date."""
        return self._trends.read().select(*TRENDS_SCHEMA.names)

    def refresh(
        self, readings: DataFrame, batch_id: int, raw_readings: DataFrame | None = None
    ) -> DataFrame:
        """Insert the ``readings`` with new keys and recompute the affected days.

        ``readings`` must be deduplicated by key. A reading with a null value is excluded from the
        averages, but its key is still recorded. If given, ``raw_readings`` is used to find the
        affected dates more cheaply. Returns the recomputed days with this batch's ``added_rows``.
        """
        clock, buckets = self._rules.clock, self._buckets
        batch_days = (
            with_date(raw_readings or readings, clock)
            .select(*SERIES_DAY_KEY)
            .dropna()
            .distinct()
        )
        batch_days = materialize_with_join_hint(buckets.assign(batch_days))
        rows = with_date(calibrate(readings, self._rules), clock).dropna(
            subset=list(SERIES_DAY_KEY)
        )
        rows = buckets.assign(rows).withColumn("batch_id", F.lit(batch_id).cast("long"))
        self._counted.insert_new(rows, READING_KEY, extent=batch_days)

        changed = materialize_with_join_hint(
            buckets.beside(
                self._counted.read(self._counted.partitions_of(batch_days)), batch_days
            )
            .dropna(subset="value_calibrated")
            .groupBy(*SERIES_DAY_KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("batch_id") == batch_id).alias("added_rows"),
                F.avg("value_calibrated").alias("daily_avg"),
            )
            .filter(F.col("added_rows") > 0)
            .join(batch_days, list(SERIES_DAY_KEY), "left_semi")
        )
        stored_trends = buckets.beside(self._trends.read(), changed)
        restated = materialize(
            restate_trends(stored_trends, changed, self._rules.trend_days)
        )
        self._trends.upsert(buckets.assign(restated), SERIES_DAY_KEY)
        added_counts = changed.select(*SERIES_DAY_KEY, "added_rows")
        return restated.join(added_counts, list(SERIES_DAY_KEY), "left").fillna(
            {"added_rows": 0}
        )
