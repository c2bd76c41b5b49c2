"""Approximate aggregates using mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Distinct counts use 2**14 registers, for a standard error of 0.8%.
HLL_BITS = 14

# The error of a frequent-item count is at most 3.5 / TRACKED_SENSORS of the total row count.
TRACKED_SENSORS = 10_000
SKETCH_MERGE_TASKS = 64


def estimate_value_quantiles(
    calibrated_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per type and percentile, where ``estimate`` is an observed calibrated value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = calibrated_df.groupBy("reading_type").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("value_calibrated", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    estimate_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return quantiles_df.select(
        "reading_type",
        "row_count",
        F.explode(estimate_by_percentile).alias("percentile", "estimate"),
    ).select("reading_type", "percentile", "row_count", "estimate")


def build_daily_sensor_sketches(readings_df: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute the exact ``row_count`` and an HLL ``sketch`` of sensor ids per type and local date.

    Ids are hashed first because the sketch ignores the empty string, which is a valid id.
    """
    return (
        readings_df.dropna(subset=["sensor_id", "reading_type"])
        .groupBy("reading_type", clock.date(F.col("instant")).alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("sensor_id"), HLL_BITS).alias("sketch"),
        )
    )


def estimate_active_sensors(sketches_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct sensors per type for each sketched date and its trailing ``window_days``."""
    is_current_day = F.col("age") == 0
    return (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("reading_type", F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(is_current_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors_week"),
        )
        .dropna(subset="row_count")
    )


def find_heavy_hitter_sensors(
    readings_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find sensors with more than ``min_share`` of all rows in one pass, without grouping by id.

    There are no false negatives, but sensors within the sketch's error of the threshold may appear.
    """
    max_error = 3.5 / TRACKED_SENSORS
    if min_share <= 2 * max_error:
        raise ValueError(f"min_share must be above {2 * max_error}")
    partial_sketches_df = (
        readings_df.dropna(subset="sensor_id")
        .withColumn("part", F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("part")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(sensor_id, {TRACKED_SENSORS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; the merge would otherwise fail on it.
    global_group = partial_sketches_df.groupBy(F.lit("all"))
    merged_df = global_group.agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_SENSORS})").alias("sketch"),
    )
    estimated_counts = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {TRACKED_SENSORS})")
    )
    return merged_df.select(
        estimated_counts.alias("sensor_id", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") > (min_share - max_error) * F.col("total_rows"))
