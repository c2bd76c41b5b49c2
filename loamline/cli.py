"""The command line: the batch jobs, the streaming jobs and the compaction of a store."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loamline.plans.batch_run import run_batch
from loamline.plans.reloading import ReloadingJob
from loamline.rules import Rules
from loamline.session import build_session
from loamline.sinks.store import BY_DATE, BY_SENSOR, BY_TYPE, Store
from loamline.sources.tables import read_rules
from loamline.sources.uniform import stream_gateway_files
from loamline.streaming import alerts, cleaning, monitors, sessions

LAYOUTS = {"sensor": BY_SENSOR, "type": BY_TYPE, "date": BY_DATE}

STREAMING_JOBS = {
    "process": cleaning.ProcessingJob,
    "dedup": cleaning.DedupJob,
    "battery": cleaning.BatteryFillJob,
    "alerts": alerts.RangeAlertJob,
    "outliers": alerts.RunningOutlierJob,
    "quality": monitors.HourlyQualityJob,
    "latest": monitors.LatestReadingJob,
    "trends": monitors.DailyTrendJob,
    "sessions": sessions.SessionJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loamline").setLevel(options.log_level)
    options.command(build_session(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = run_batch(
        spark,
        options.raw_dir,
        options.processed_dir,
        options.report_path,
        ledger_path=options.ledger_path,
        rules=_rules(spark, options),
        layout=LAYOUTS[options.layout],
    )
    print(summary)


def _run_reload(spark: SparkSession, options: argparse.Namespace) -> None:
    job = ReloadingJob(spark, options.output_dir, _rules(spark, options))
    print(f"Files loaded: {job.run(options.raw_dir, options.report_path)}")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMING_JOBS[options.job](spark, options.output_dir, _rules(spark, options))
    input_stream = stream_gateway_files(spark, options.raw_dir)
    if options.every:
        job.start(input_stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(input_stream)
    if options.close_days:
        job.close_days()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    Store.open(spark, options.processed_dir).compact()


def _rules(spark: SparkSession, options: argparse.Namespace) -> Rules:
    return read_rules(spark, options.rules_dir) if options.rules_dir else Rules()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loamline", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=("INFO", "WARNING", "ERROR")
    )
    subparsers = parser.add_subparsers(required=True)

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--raw-dir", required=True, help="the landing folder")
    inputs.add_argument(
        "--rules-dir", help="a folder of rule tables; built-in rules if unset"
    )

    run = subparsers.add_parser("run", parents=[inputs], help="process the new files")
    run.add_argument("--processed-dir", required=True, help="the store to merge into")
    run.add_argument(
        "--report-path", required=True, help="where to write the quality report"
    )
    run.add_argument(
        "--ledger-path", help="the ledger of files; beside the store if unset"
    )
    run.add_argument(
        "--layout", default="sensor", choices=LAYOUTS, help="the store's folders"
    )
    run.set_defaults(command=_run)

    reload = subparsers.add_parser(
        "reload", parents=[inputs], help="load new and changed files"
    )
    reload.add_argument(
        "--output-dir", required=True, help="the job's store and ledger"
    )
    reload.add_argument(
        "--report-path", required=True, help="where to write the quality report"
    )
    reload.set_defaults(command=_run_reload)

    stream = subparsers.add_parser(
        "stream", parents=[inputs], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--output-dir", required=True, help="the job's checkpoint and tables"
    )
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help='keep running, with a batch per interval like "1 minute"'
    )
    mode.add_argument(
        "--close-days", action="store_true", help="all days so far are complete"
    )
    stream.set_defaults(command=_run_stream)

    compact = subparsers.add_parser("compact", help="merge the small files of a store")
    compact.add_argument("--processed-dir", required=True, help="the store")
    compact.set_defaults(command=_run_compact)
    return parser
