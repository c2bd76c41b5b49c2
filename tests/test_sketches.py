"""Sketch estimates stay within their documented error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from loamline.functions.times import LocalClock
from loamline.operators import sketches
from loamline.queries import statistics, statistics_sql
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    calibrated_pdf = run_sql(data_dir, statistics_sql.CALIBRATED_VALUES).to_pandas()
    values_by_type = dict(list(calibrated_pdf.groupby("reading_type").value_calibrated))
    estimates = statistics.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_type) * len(sketches.PERCENTILES)
    for reading_type, percentile, row_count, estimate in estimates:
        values = values_by_type[reading_type]
        quantile = percentile / 100
        assert row_count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + 0.001) * row_count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * row_count - 1


def test_active_sensor_estimates_are_within_error_bounds(spark, data_dir):
    daily_counts = run_sql(data_dir, statistics_sql.ACTIVE_SENSORS).to_pylist()
    exact_rows = sorted(tuple(day.values()) for day in daily_counts)
    estimates = sorted(
        statistics.approx_weekly_active_sensors(spark, data_dir).collect()
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, exact in zip(estimates, exact_rows):
        assert min(estimate[3:]) >= 1
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    sensors_pdf = run_sql(data_dir, statistics_sql.ROWS_PER_SENSOR).to_pandas()
    counts = sensors_pdf.set_index("sensor_id").sent
    total = counts.sum()
    estimates = statistics.approx_chatty_sensors(spark, data_dir).collect()
    reported_ids = {row.sensor_id for row in estimates}
    assert set(counts[counts > 0.01 * total].index) <= reported_ids
    for sensor, estimate, total_rows in estimates:
        assert total_rows == total and counts[sensor] >= 0.008 * total
        assert abs(estimate - counts[sensor]) <= 0.001 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    position = F.col("id") % 1000
    sensor = F.when(position < 11, "loud").when(position < 18, "busy")
    df = spark.range(400_000).select(
        sensor.otherwise(F.col("id").cast("string")).alias("sensor_id"),
        F.lit("humidity").alias("reading_type"),
        F.timestamp_seconds(F.lit(0)).alias("instant"),
    )
    [heavy_hitter] = sketches.find_heavy_hitter_sensors(df).collect()
    assert heavy_hitter == ("loud", pytest.approx(4400, abs=400), 400_000)
    [day] = sketches.estimate_active_sensors(
        sketches.build_daily_sensor_sketches(df, LocalClock())
    ).collect()
    assert day.sensors_week == pytest.approx(392_802, rel=0.05)
