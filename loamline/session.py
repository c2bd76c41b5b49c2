"""Spark session tuning. Results do not depend on these settings, and no job modifies the config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates several hundred classes, and cache eviction discards their JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A reading takes about ten bytes in Parquet, so even a few megabytes justify multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, partition discovery on a large directory tree launches one task per sensor folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("loamline").config(
        map={**SPARK_TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
