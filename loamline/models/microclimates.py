"""Microclimate detection by clustering sensors on the shape of their daily profiles.

Runs k-means with multiple initializations, all updated by a single aggregation per iteration.
Initial centroids are sampled by hashing sensor IDs, so unlike with Spark ML, the result does not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.functions.numbers import double_array_literal
from loamline.functions.times import LocalClock
from loamline.scratch import materialize

HOURS = range(24)

NUM_INITIALIZATIONS = 24

# Indexed as [k-means run][centroid][hour of day].
CentroidSets = list[list[list[float]]]


def build_daily_profiles(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute each sensor's mean ``value_calibrated`` per local hour of day, centred on zero.

    Sensors missing any of the 24 hours are excluded.
    """
    hour = clock.hour_of_day(F.col("instant")).alias("hour")
    hourly = readings.groupBy("sensor_id", hour).agg(
        F.avg("value_calibrated").alias("mean")
    )
    curves = hourly.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias("curve"),
        F.avg("mean").alias("level"),
    )
    # Round off floating-point noise from summation order, so equal curves give equal profiles.
    profile = F.transform("curve", lambda mean: F.round(mean - F.col("level"), 10))
    return curves.filter(F.size("curve") == len(HOURS)).select(
        "sensor_id", profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Return each sensor's ``cluster``, ``distance`` to the centroid and peak-to-peak ``swing``.

    Clusters are numbered in order of their smallest sensor ID.
    """
    profiles = materialize(profiles)
    assignments = _assign_clusters(
        profiles, _fit_best_centroids(profiles, _initialize_centroids(profiles, k))
    )
    summaries = sorted(
        _summarize_clusters(assignments), key=lambda summary: summary.first_sensor
    )
    centroid_ids = F.lit([summary.centre for summary in summaries]).cast("array<int>")
    centroids = double_array_literal([summary.mean for summary in summaries], depth=2)
    cluster_id = (F.array_position(centroid_ids, F.col("centre")) - 1).cast("int")
    return assignments.select(
        "sensor_id",
        (F.array_max("profile") - F.array_min("profile")).alias("swing"),
        cluster_id.alias("cluster"),
        F.sqrt(_squared_distance(F.get(centroids, cluster_id))).alias("distance"),
    )


def _initialize_centroids(profiles: DataFrame, k: int) -> CentroidSets:
    """Seed with k-means++, sampling profiles weighted by squared distance to the nearest centroid."""
    centroid_sets: CentroidSets = [[] for _ in range(NUM_INITIALIZATIONS)]
    for centroid_id in range(k):
        uniform = (
            F.pmod(F.xxhash64("sensor_id", "start", F.lit(centroid_id)), 2**32) + 0.5
        ) / 2**32
        sampling_key = F.try_divide(-F.log(uniform), F.coalesce("cost", F.lit(1.0)))
        sampled_profile = F.min_by("profile", sampling_key).alias("profile")
        samples = (
            _assign_clusters(profiles, centroid_sets)
            .groupBy("start")
            .agg(sampled_profile)
        )
        for run_id, profile in samples.dropna().collect():
            centroid_sets[run_id].append(profile)
    return centroid_sets


def _fit_best_centroids(
    profiles: DataFrame, centroid_sets: CentroidSets
) -> CentroidSets:
    """Run Lloyd's algorithm from each initialization and return the best run's centroids.

    A run has converged, and is excluded from later iterations, once it repeats a cluster
    assignment. The best run has the lowest cost among those with the most non-empty clusters.
    """
    active_runs: list[tuple[list, set]] = [
        (centroids, set()) for centroids in centroid_sets
    ]
    converged_runs = []
    while active_runs:
        summaries = sorted(
            _summarize_clusters(
                _assign_clusters(profiles, [centroids for centroids, _ in active_runs])
            )
        )
        previous_runs, active_runs = active_runs, []
        for run_id, (centroids, seen_fingerprints) in enumerate(previous_runs):
            run_summaries = [
                summary for summary in summaries if summary.start == run_id
            ]
            fingerprint = tuple(sorted(summary.members for summary in run_summaries))
            if fingerprint in seen_fingerprints:
                cost = round(sum(summary.cost for summary in run_summaries), 6)
                converged_runs.append(
                    (-len(run_summaries), cost, fingerprint, centroids)
                )
            else:
                active_runs.append(
                    (
                        [summary.mean for summary in run_summaries],
                        seen_fingerprints | {fingerprint},
                    )
                )
    return [min(converged_runs)[-1]]


def _assign_clusters(profiles: DataFrame, centroid_sets: CentroidSets) -> DataFrame:
    """Find each profile's nearest ``centre`` and squared distance (``cost``) per run (``start``)."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("cost"), index.alias("centre")
        )

    return (
        profiles.select(
            "*",
            F.posexplode(double_array_literal(centroid_sets, depth=3)).alias(
                "start", "centres"
            ),
        )
        .withColumn("nearest", F.array_min(F.transform("centres", score_centroid)))
        .select(*profiles.columns, "start", "nearest.*")
    )


def _summarize_clusters(assignments: DataFrame) -> list:
    """Collect one summary row per run and cluster."""
    summaries = assignments.groupBy("start", "centre").agg(
        F.sum("cost").alias("cost"),
        F.min("sensor_id").alias("first_sensor"),
        F.bit_xor(F.xxhash64("sensor_id")).alias("members"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("mean"),
    )
    return summaries.collect()


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
