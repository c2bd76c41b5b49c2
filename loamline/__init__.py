"""Clean, validate, store and analyse farm sensor readings on Spark."""

from loamline.functions.times import LocalClock
from loamline.plans.batch_run import RunSummary, run_batch
from loamline.rules import Calibration, ExpectedRange, Rules
from loamline.session import build_session
from loamline.sinks.store import BY_DATE, BY_SENSOR, BY_TYPE, Store
from loamline.sources.ledger import Ledger
from loamline.sources.uniform import read_gateway_files, stream_gateway_files

__all__ = [
    "BY_DATE",
    "BY_SENSOR",
    "BY_TYPE",
    "Calibration",
    "ExpectedRange",
    "Ledger",
    "LocalClock",
    "Rules",
    "RunSummary",
    "Store",
    "build_session",
    "read_gateway_files",
    "run_batch",
    "stream_gateway_files",
]
