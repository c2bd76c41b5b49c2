"""Daily sensor fault detection, trained on inspectors' verdicts.

Each day has four features between 0 and 1. They are normalized against the series' typical
behavior, so they are comparable across sensors and reading types and can share one logistic model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock
from loamline.models.logistic import INTERCEPT, fit_logistic, probability
from loamline.models.residuals import compute_hourly_residuals
from loamline.models.weights import load_weights, save_weights
from loamline.schema import SERIES_KEY, SERIES_DAY_KEY
from loamline.scratch import materialize

FAULT_FEATURES = ("out_of_range", "stuck", "noisy", "shifted")

# Prior weights, used as is when there are no labels, and their strength in equivalent examples.
PRIOR = {INTERCEPT: -4.0, **dict.fromkeys(FAULT_FEATURES, 5.0)}
PRIOR_STRENGTH = 0.2


def build_daily_features(flagged_readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Return ``row_count`` and the fault features for each series and local date."""
    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_no", "date")
    daily_stats = (
        compute_hourly_residuals(flagged_readings, clock)
        .withColumn(
            "repeated", F.col("lowest").eqNullSafe(F.lag("lowest").over(ordered_window))
        )
        .withColumn(
            "step", F.abs(F.col("residual") - F.lag("residual").over(ordered_window))
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.avg("anomalous_share").alias("out_of_range"),
            F.avg(F.col("repeated").cast("int")).alias("repeats"),
            F.median("step").alias("step"),
            F.abs(F.median("residual")).alias("shift"),
            F.avg(F.abs("mean")).alias("size"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    # The second term keeps rounding errors from counting as variation in a constant series.
    typical_step = F.median("step").over(series_window) + 1e-6 * F.col("size")

    def normalize_deviation(col_name: str) -> Column:
        ratio = F.try_divide(col_name, F.col(col_name) + 3 * typical_step)
        return F.coalesce(ratio**2, F.lit(0.0))

    return daily_stats.select(
        *SERIES_DAY_KEY,
        "row_count",
        "out_of_range",
        F.greatest(
            F.col("repeats") - F.median("repeats").over(series_window), F.lit(0.0)
        ).alias("stuck"),
        normalize_deviation("step").alias("noisy"),
        normalize_deviation("shift").alias("shifted"),
    )


def build_daily_labels(verdicts: DataFrame) -> DataFrame:
    """Return one ``label`` per series and date, true if any inspector found a fault."""
    grouped = verdicts.groupBy(*SERIES_KEY, F.col("local_date").alias("date"))
    return grouped.agg(F.bool_or("faulty").alias("label"))


@dataclass(frozen=True)
class FaultModel:
    """A logistic regression model that predicts faults from the daily features."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> FaultModel:
        """Fit the model on rows whose features and ``label`` are all non-null."""
        training_data = materialize(examples.select(*FAULT_FEATURES, "label").dropna())
        return cls(fit_logistic(training_data, PRIOR, PRIOR_STRENGTH))

    def score(self, daily_features: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the sensor was faulty on that day."""
        return daily_features.withColumn("score", F.round(probability(self.weights), 6))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_weights(spark, {"faulty": self.weights}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultModel:
        """Load a saved model."""
        return cls(load_weights(spark, path)["faulty"])
