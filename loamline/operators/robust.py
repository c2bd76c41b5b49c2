"""Robust outlier statistics: median absolute deviation (MAD) and iterative sigma clipping.

Sensor values have low cardinality, so both methods work on a histogram of values and their counts.
The histogram is lossless and no larger than the input, even when every value is distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.moments import MIN_ROWS_TO_SCORE, is_outlier
from loamline.operators.ordered import (
    Slices,
    group_sum,
    sample_for_slicing,
    running_sum,
    scan,
)
from loamline.operators.relational import null_safe_join
from loamline.schema import SERIES_KEY
from loamline.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_join_hint,
)

# The upper quartile of the standard normal distribution; scales a MAD to a standard deviation.
MAD_SCALE = 0.6745


def compute_exact_medians(
    histogram_df: DataFrame, group_cols: Sequence[str], sample_df: DataFrame
) -> DataFrame:
    """Compute ``median`` and ``row_count`` per group from each distinct ``value`` and its ``count``.

    The middle values are found by rank in a sliced scan. Spark's exact ``median`` would hold all
    the distinct values of a group in the memory of one task.
    """
    count = F.col("count")
    cumulative_count = F.col("up_to")
    total = F.col("total")
    slices = Slices.fit(sample_df, group_cols, ("value",))
    return (
        scan(histogram_df, slices, up_to=running_sum(count), total=group_sum(count))
        .filter(total.between((cumulative_count - count) * 2, cumulative_count * 2))
        .groupBy(*group_cols)
        .agg(F.avg("value").alias("median"), F.max(total).alias("row_count"))
    )


def find_series_outliers(calibrated_df: DataFrame, threshold: float) -> DataFrame:
    """Return the rows whose absolute robust z-score within their series exceeds ``threshold``.

    ``robust_z`` is the deviation from the series median, scaled by the series MAD.
    Series with a MAD of zero produce no rows. Pass a materialized table.
    """
    series_cols = list(SERIES_KEY)
    value = F.col("value_calibrated")
    value_counts_df = materialize(
        calibrated_df.groupBy(*series_cols, value.alias("value")).count()
    )
    sample_df = sample_for_slicing(value_counts_df)
    medians_df = materialize_with_join_hint(
        compute_exact_medians(value_counts_df, series_cols, sample_df)
        .filter(F.col("row_count") >= MIN_ROWS_TO_SCORE)
        .select(*series_cols, F.col("median").alias("series_median"))
    )
    group_cols = (*series_cols, "series_median")

    def count_deviations(histogram_df: DataFrame) -> DataFrame:
        abs_deviation = F.abs(F.col("value") - F.col("series_median")).alias("value")
        grouped = null_safe_join(
            histogram_df, medians_df, series_cols, "inner"
        ).groupBy(*group_cols, abs_deviation)
        return grouped.agg(F.sum("count").alias("count"))

    mad_df = materialize_with_join_hint(
        compute_exact_medians(
            count_deviations(value_counts_df), group_cols, count_deviations(sample_df)
        )
        .filter(F.col("median") > 0)
        .select(*group_cols, F.col("median").alias("series_mad"))
    )
    robust_z = MAD_SCALE * (value - F.col("series_median")) / F.col("series_mad")
    scored_df = calibrated_df.join(mad_df, series_cols).withColumn("robust_z", robust_z)
    return scored_df.filter(F.abs("robust_z") > threshold)


def sigma_clip(calibrated_df: DataFrame, sigmas: float) -> DataFrame:
    """Iteratively remove values beyond ``sigmas`` standard deviations; return statistics per type.

    The retained values always form an interval, so each iteration needs only the type's previous
    statistics. A type converges once it has no outliers and is skipped in later iterations.
    """
    value = F.col("value")
    histogram_df = materialize(
        calibrated_df.groupBy(
            "reading_type", F.col("value_calibrated").alias("value")
        ).count()
    )
    group_cols = ("reading_type", "rounds", "all_rows")
    min_kept = F.col("min_kept")
    max_kept = F.col("max_kept")
    is_inlier = value.between(min_kept, max_kept) & ~is_outlier(value, sigmas)
    has_outliers = is_outlier(min_kept, sigmas) | is_outlier(max_kept, sigmas)

    stats_df = _describe_histogram(histogram_df, ("reading_type",)).withColumns(
        {"rounds": F.lit(0), "all_rows": F.col("row_count")}
    )
    checkpointer = IterationCheckpointer(calibrated_df.sparkSession)
    while True:
        stats_df = materialize_with_join_hint(stats_df, checkpointer.advance)
        if stats_df.filter(has_outliers).isEmpty():
            break
        candidates_df = null_safe_join(
            histogram_df, stats_df.filter(has_outliers), ("reading_type",), "inner"
        )
        inliers_df = candidates_df.filter(is_inlier).withColumn(
            "rounds", F.col("rounds") + 1
        )
        stats_df = stats_df.filter(~has_outliers).unionByName(
            _describe_histogram(inliers_df, group_cols)
        )
    return stats_df.select(
        "reading_type",
        "rounds",
        F.col("row_count").alias("kept_rows"),
        (F.col("all_rows") - F.col("row_count")).alias("removed_rows"),
        "mean_value",
        "stddev_value",
        "min_kept",
        "max_kept",
    )


def _describe_histogram(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max per group from a histogram.

    Spark has no weighted variance, and the sum-of-squares formula loses precision. Instead, values
    with the same frequency are aggregated together, and those few partial results are pooled.
    """
    partial_stats_df = histogram_df.groupBy(*group_cols, "count").agg(
        (F.count("*") * F.col("count")).alias("rows"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    weight = F.col("rows")
    group_window = Window.partitionBy(*group_cols)
    pooled_mean = F.sum(weight * F.col("mean")).over(group_window) / F.sum(weight).over(
        group_window
    )
    squared_deviations = weight * (
        F.col("variance") + (F.col("mean") - F.col("pooled_mean")) ** 2
    )
    stddev = F.sqrt(F.sum(squared_deviations) / F.sum(weight))
    is_constant = F.min("low") == F.max("high")
    return (
        partial_stats_df.withColumn("pooled_mean", pooled_mean)
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("row_count"),
            F.when(is_constant, F.min("low"))
            .otherwise(F.max("pooled_mean"))
            .alias("mean_value"),
            F.when(is_constant, 0.0).otherwise(stddev).alias("stddev_value"),
            F.min("low").alias("min_kept"),
            F.max("high").alias("max_kept"),
        )
    )
