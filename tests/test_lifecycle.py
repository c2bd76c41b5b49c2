"""Tests for reloading changed files, publishing store versions, and expiring old readings."""

import logging
import shutil
from datetime import date

import pytest

from loamline import Store
from loamline.plans.retention import TieredHistory
from tests.samples import make_dataframe, make_gateway_file, readings


def make_humidity_rows(values_by_day):
    return [
        ("s", f"2025-06-0{d}T01:00:00", "humidity", v, 1.0)
        for d, v in values_by_day.items()
    ]


def values(df):
    return sorted(row.value for row in df.collect())


def test_archiving_is_idempotent_and_merges_late_rows(spark, tmp_path):
    def make_readings_df(*days_and_values):
        schema_ddl = "sensor_id string, reading_type string, anomalous_reading boolean, date date"
        rows = [
            ("s", "t", v > 5, day and date(2025, 6, day), v)
            for day, v in days_and_values
        ]
        return make_dataframe(spark, rows, f"{schema_ddl}, value_calibrated double")

    def collect_summaries():
        return [row[3:] for row in history.read().orderBy("date").collect()]

    store = Store(spark, str(tmp_path / "store"), make_readings_df().schema)
    store.append(make_readings_df((None, 0.0), (1, 1.0), (1, 2.0), (2, 4.0)))
    history = TieredHistory(spark, store, str(tmp_path / "archive"))
    null_date_summary = ("detail", 1, 0, 0, 0, 0)
    recent_summary = ("detail", 1, 0, 4, 4, 4)

    assert history.archive_before(date(2025, 6, 2)) == ["date=2025-06-01"]
    archive_files = set(tmp_path.glob("archive/**/*.parquet"))
    assert history.archive_before(date(2025, 6, 2)) == ["date=2025-06-01"]
    assert archive_files == set(tmp_path.glob("archive/**/*.parquet"))
    assert collect_summaries() == [
        null_date_summary,
        ("archive", 2, 0, 1.5, 1, 2),
        recent_summary,
    ]

    shutil.rmtree(tmp_path / "store/date=2025-06-01")
    store.append(make_readings_df((1, 9.0)))
    history.archive_before(date(2025, 6, 2))
    assert collect_summaries() == [
        null_date_summary,
        ("archive", 3, 1, 4, 1, 9),
        recent_summary,
    ]
