"""Daily batch job: ingest new files, transform, report, store, and update the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline import scratch
from loamline.operators.enrich import with_local_time
from loamline.operators.quality import counted_sections
from loamline.plans.transform import derive_columns, prepare_rows
from loamline.rules import Rules
from loamline.schema import READING_KEY
from loamline.sinks.report import write_report
from loamline.sinks.store import BY_SENSOR, Store
from loamline.sources.landing import LandingFolder
from loamline.sources.ledger import Ledger

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Counters for one run. ``processed_rows`` is the number of clean rows in the batch."""

    files_read: int
    files_with_rows: int
    files_failed: int
    files_skipped: int
    records_total: int
    invalid_rows: int
    processed_rows: int


def run_batch(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    report_path: str,
    *,
    ledger_path: str | None = None,
    rules: Rules = Rules(),
    layout: Sequence[str] = BY_SENSOR,
    labels: Mapping[str, object] | None = None,
    after_step: Callable[[str], None] = lambda step: None,
) -> RunSummary:
    """Process the files in ``raw_dir`` that have not been processed yet.

    The ledger is updated last and the store inserts only new keys, so a run interrupted at any
    point can be completed by rerunning it. Rejected files are not recorded, so every run retries
    them. Statistics and averages cover only the current batch.

    ``ledger_path`` defaults to a path next to the store. ``labels`` are constant columns to store
    with every row, such as a run number. The ``after_step`` callback is called with ``ingested``,
    ``stored`` and ``recorded`` as each step completes; it can abort the run by raising.
    """
    ledger = Ledger(spark, ledger_path or default_ledger_path(processed_dir))
    with scratch.scope():
        ingest_result = LandingFolder(spark, raw_dir).ingest(ledger.names())
        ingest_result.log_files()
        counters = ingest_result.counters
        log.info("Ingest summary: %s", counters)
        after_step("ingested")

        processed_rows = 0
        if counters["records_total"]:
            processed_rows = process_batch(
                ingest_result.readings,
                processed_dir,
                report_path,
                rules,
                layout,
                labels,
            )
        else:
            write_report({}, report_path)
        log.info("Processed rows: %d", processed_rows)
        after_step("stored")

        ledger.record(ingest_result.accepted())
        after_step("recorded")
    return RunSummary(**counters, processed_rows=processed_rows)


def process_batch(
    readings_df: DataFrame,
    processed_dir: str,
    report_path: str,
    rules: Rules,
    layout: Sequence[str],
    labels: Mapping[str, object] | None = None,
) -> int:
    """Transform a batch, write its quality report, insert new rows and return the clean row count.

    Data quality issues never block the write. A batch with no clean rows leaves the store untouched.
    """
    prepared_df = prepare_rows(readings_df)
    row_count, report_sections = counted_sections(prepared_df)
    write_report(report_sections, report_path)
    if row_count:
        label_cols = {name: F.lit(value) for name, value in (labels or {}).items()}
        processed_df = derive_columns(prepared_df, rules).withColumns(label_cols)
        store = Store(
            processed_df.sparkSession, processed_dir, processed_df.schema, layout
        )
        extent_df = with_local_time(prepared_df, rules.clock)
        store.insert_new(processed_df, READING_KEY, extent_df, gathered=True)
    return row_count


def default_ledger_path(processed_dir: str) -> str:
    """Return a ledger path next to the store, so that the ledger survives a store rebuild."""
    return f"{processed_dir.rstrip('/')}_ledger"
