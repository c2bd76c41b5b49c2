"""Tests for landing directory ingestion and the daily batch job."""

import logging
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext

from loamline import BY_SENSOR, Ledger, RunSummary, Store, cli, run_batch
from loamline.queries import ingest_sql
from loamline.sources import file_tasks
from tests import plain_ingest, samples
from tests.comparing import run_sql

EVENING_ROWS = [("s", "2025-06-01T20:00:00", "humidity", 40.0, None)]
NEXT_MORNING_ROWS = [("s", "2025-06-02T01:00:00", "humidity", 50.0, 80.0)]


@pytest.fixture(params=["awkward_dir", "small_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def site(tmp_path):
    """Return a new landing directory and the raw, store and report paths for ``run_batch``."""
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw", [
        str(tmp_path / name) for name in ("raw", "store", "report")
    ]


def make_readings_table(run):
    return samples.make_arrow_table(
        [row for _, rows in run.values() for row in rows], samples.READINGS_ARROW_SCHEMA
    )


def compute_expected_store(data_dir, work_dir, num_runs):
    """Compute the expected store contents after ``num_runs`` runs using the reference SQL."""
    batches = [
        (table := make_readings_table(run)).append_column(
            "batch", pa.array([batch_id] * len(table), "int32")
        )
        for batch_id, run in enumerate(
            plain_ingest.simulate_three_runs(data_dir)[:num_runs], 1
        )
    ]
    tables = {"ingested": pa.concat_tables(batches), **samples.make_rule_tables()}
    return run_sql(samples.write_tables(work_dir, tables), ingest_sql.STORE_AFTER_RUNS)


@pytest.mark.parametrize("failing_call", ["open_input_file", "read_at"])
def test_storage_timeout_is_retried_or_fails_the_run(
    spark, site, monkeypatch, failing_call
):
    landing_dir, paths = site
    (landing_dir / "good.parquet").write_bytes(samples.make_gateway_file(EVENING_ROWS))

    def make_flaky_open_folder(failing_attempts):
        def maybe_raise_timeout(call_name, result):
            if (
                call_name == failing_call
                and TaskContext.get().attemptNumber() < failing_attempts
            ):
                raise TimeoutError("storage is busy")
            return result

        def open_input_file(path):
            file = pa.OSFile(path)
            mock_file = SimpleNamespace(
                size=file.size,
                read_at=lambda *args: maybe_raise_timeout(
                    "read_at", file.read_at(*args)
                ),
            )
            return maybe_raise_timeout("open_input_file", nullcontext(mock_file))

        mock_fs = SimpleNamespace(
            open_input_file=open_input_file,
            get_file_info=lambda selector: LocalFileSystem().get_file_info(selector),
        )
        return lambda uri: (mock_fs, uri.removeprefix("file:"))

    monkeypatch.setattr(
        file_tasks, "open_folder", make_flaky_open_folder(failing_attempts=9)
    )
    with pytest.raises(Exception, match="storage is busy"):
        run_batch(spark, *paths)
    assert Ledger(spark, f"{paths[1]}_ledger").names().count() == 0
    monkeypatch.setattr(
        file_tasks, "open_folder", make_flaky_open_folder(failing_attempts=1)
    )
    assert run_batch(spark, *paths) == RunSummary(1, 1, 0, 0, 1, 1, processed_rows=1)


def test_later_run_preserves_existing_rows_in_same_date_partition(spark, site):
    landing_dir, paths = site
    for name, rows in {
        "2025-06-01.parquet": EVENING_ROWS,
        "2025-06-02.parquet": NEXT_MORNING_ROWS,
    }.items():
        (landing_dir / name).write_bytes(samples.make_gateway_file(rows))
        run_batch(spark, *paths)
    stored_df = Store(spark, paths[1], partition_by=BY_SENSOR).read(["2025-06-02"])
    assert sorted(row.value for row in stored_df.collect()) == [40.0, 50.0]


def test_files_are_reprocessed_after_failed_write(spark, site, monkeypatch, caplog):
    landing_dir, paths = site
    (landing_dir / "good.parquet").write_bytes(
        samples.make_gateway_file(EVENING_ROWS + NEXT_MORNING_ROWS + EVENING_ROWS)
    )
    (landing_dir / "bad.parquet").write_text("not Parquet")

    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Store, "insert_new", raise_disk_full)
        run_batch(spark, *paths)
    assert Ledger(spark, f"{paths[1]}_ledger").names().count() == 0

    with caplog.at_level(logging.INFO, "loamline"):
        assert run_batch(spark, *paths) == RunSummary(
            1, 1, 1, 0, 3, 2, processed_rows=2
        )
    assert "Rejected bad.parquet as unreadable" in caplog.text
    assert "Read good.parquet: 3 rows, 0 null values, 2 null batteries" in caplog.text
    assert "Ingest summary" in caplog.text and "Processed rows: 2" in caplog.text
    assert f"Quality report written to {paths[2]}" in caplog.text

    with caplog.at_level(logging.INFO, "loamline"):
        run_batch(spark, *paths)
    assert (
        "Skipped good.parquet" in caplog.text
        and "No quality report was written" in caplog.text
    )


def test_empty_landing_dir_produces_no_output(spark, site, tmp_path):
    assert run_batch(spark, *site[1]) == RunSummary(0, 0, 0, 0, 0, 0, 0)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_cli_run_and_compact_commands(spark, site, capsys):
    landing_dir, (raw_dir, store_dir, report_path) = site
    path_args = [
        "--raw-dir",
        raw_dir,
        "--processed-dir",
        store_dir,
        "--report-path",
        report_path,
    ]
    for name, rows in {
        "a.parquet": EVENING_ROWS,
        "b.parquet": NEXT_MORNING_ROWS,
    }.items():
        (landing_dir / name).write_bytes(samples.make_gateway_file(rows))
        cli.main(["--log-level", "WARNING", "run", *path_args, "--layout", "type"])
        assert "processed_rows=1" in capsys.readouterr().out
    cli.main(["--log-level", "WARNING", "compact", "--processed-dir", store_dir])
    compacted_store = Store.open(spark, store_dir)
    assert (
        compacted_store.file_counts().first().files,
        compacted_store.read().count(),
    ) == (1, 2)
