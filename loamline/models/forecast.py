"""Forecast a series' daily average one observed day ahead.

The baseline is a moving average of the most recent observed days. A linear model per reading type
adjusts it using series-level and fleet-level trends as of the series' previous observed day.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.numbers import clamp
from loamline.models.weights import Weights, load_weights, save_weights
from loamline.operators.trends import observed_days_window
from loamline.rules import Rules
from loamline.schema import SERIES_KEY
from loamline.scratch import materialize, materialize_with_join_hint

FEATURES = (
    "above_week",
    "change",
    "month_above_week",
    "fleet_above_week",
    "fleet_change",
)

MONTH_DAYS = 28

# Ridge penalty in equivalent days of data. Shrinks the weights towards 0, i.e. the baseline.
SHRINKAGE_DAYS = 2.0


def build_forecast_examples(daily_averages: DataFrame, days: int) -> DataFrame:
    """Return ``actual``, ``baseline`` and features for each observed day after a series' first.

    Features are computed from the previous observed day to avoid look-ahead leakage.
    """
    daily_avg = F.col("daily_avg")
    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    baseline = F.avg(daily_avg).over(observed_days_window(days))
    history = materialize(
        daily_averages.select(
            *SERIES_KEY,
            "date",
            F.lead("date").over(ordered_window).alias("next_date"),
            F.lead(daily_avg).over(ordered_window).alias("actual"),
            baseline.alias("baseline"),
            (daily_avg - baseline).alias("above_week"),
            F.coalesce(
                daily_avg - F.lag(daily_avg).over(ordered_window), F.lit(0.0)
            ).alias("change"),
            (F.avg(daily_avg).over(observed_days_window(MONTH_DAYS)) - baseline).alias(
                "month_above_week"
            ),
        )
    )
    fleet_day_key = ["reading_type", "date"]
    fleet_features = history.groupBy(*fleet_day_key).agg(
        F.avg("above_week").alias("fleet_above_week"),
        F.avg("change").alias("fleet_change"),
    )
    return (
        history.dropna(subset="next_date")
        .join(materialize_with_join_hint(fleet_features), fleet_day_key)
        .select(
            *SERIES_KEY,
            F.col("next_date").alias("date"),
            "actual",
            "baseline",
            *FEATURES,
        )
    )


@dataclass(frozen=True)
class ForecastModel:
    """Feature weights per reading type. Types without weights fall back to the baseline."""

    weights: Weights

    @classmethod
    def fit(cls, examples: DataFrame, rules: Rules) -> ForecastModel:
        """Fit a ridge regression for each type with an expected range, in one aggregation pass."""
        features = [F.col(name) for name in FEATURES]
        residual = F.col("actual") - F.col("baseline")
        product_sums = (
            F.sum(left * right)
            for left, right in product(features, [*features, residual])
        )
        grouped = examples.filter(rules.min_value().isNotNull()).groupBy("reading_type")
        weights = {}
        for reading_type, num_examples, sums in grouped.agg(
            F.count("*"), F.array(*product_sums)
        ).collect():
            normal_equations = np.reshape(sums, (len(FEATURES), -1))
            gram = normal_equations[:, :-1]
            rhs = normal_equations[:, -1]
            gram = gram + np.diag(np.diag(gram)) * SHRINKAGE_DAYS / num_examples
            weights[reading_type] = dict(
                zip(FEATURES, np.linalg.lstsq(gram, rhs, 1e-12)[0].tolist())
            )
        return cls(weights)

    def predict(self, examples: DataFrame, rules: Rules) -> DataFrame:
        """Add ``forecast``, clamped to the reading type's expected range."""
        corrections = (
            F.when(
                F.col("reading_type") == reading_type,
                sum(F.col(name) * weights[name] for name in FEATURES),
            )
            for reading_type, weights in self.weights.items()
        )
        forecast = F.col("baseline") + F.coalesce(*corrections, F.lit(0.0))
        return examples.withColumn("forecast", forecast).withColumn(
            "forecast", clamp(F.col("forecast"), rules.min_value(), rules.max_value())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_weights(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForecastModel:
        """Load a saved model."""
        return cls(load_weights(spark, path))
