"""Save and load the weights of a linear model as a small Parquet table."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import SparkSession

# Weights keyed by model component, then by feature.
Weights = Mapping[str, Mapping[str, float]]

_WEIGHTS_SCHEMA = pa.schema(
    {"part": pa.string(), "feature": pa.string(), "weight": pa.float64()}
)


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write ``weights`` to ``path``, which must not exist yet."""
    rows = [
        {"part": part, "feature": feature, "weight": weight}
        for part, feature_weights in weights.items()
        for feature, weight in feature_weights.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, _WEIGHTS_SCHEMA)).coalesce(
        1
    ).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load weights written by :func:`save_weights`."""
    weights: dict[str, dict[str, float]] = {}
    for row in spark.read.parquet(path).collect():
        weights.setdefault(row.part, {})[row.feature] = row.weight
    return weights
