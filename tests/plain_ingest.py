"""Sequential reference implementation of ingestion, used to verify the distributed version."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import FILE_ARROW_SCHEMA

TICKS_PER_SECOND = {"ms": 10**3, "us": 10**6, "ns": 10**9}


def load_archive(data_dir: str, table_name: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["file_name"]: row.get("content") for row in rows}


def validate_file(
    file_name: str, content: bytes, ledger: set[str]
) -> tuple[str, list[tuple]]:
    """Return a file's status and, if accepted, its rows in the readings schema's column order."""
    if "/" in file_name or not file_name.endswith(".parquet"):
        return "ignored", []
    if file_name in ledger:
        return "skipped", []
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        column_names = [column.lower() for column in parquet_file.schema_arrow.names]
        if set(column_names) != set(FILE_ARROW_SCHEMA.names):
            return "schema_mismatch", []
        table = parquet_file.read().rename_columns(column_names)
    except (OSError, pa.ArrowException):
        return "unreadable", []
    string_cols = [_to_strings(table[column]) for column in FILE_ARROW_SCHEMA.names[:3]]
    numeric_cols = [
        map(_to_finite_float, table[column].to_pylist())
        for column in FILE_ARROW_SCHEMA.names[3:]
    ]
    return "accepted", [
        (*row, file_name, n) for n, row in enumerate(zip(*string_cols, *numeric_cols))
    ]


def simulate_three_runs(data_dir: str) -> list[dict[str, tuple[str, list[tuple]]]]:
    """Return per-file results of three runs sharing a ledger; ``next_files`` arrive after run 1."""
    landing_files, ledger = load_archive(data_dir, "raw_files"), set(
        load_archive(data_dir, "processed_files")
    )
    runs = []
    for _ in range(3):
        runs.append(
            {
                name: validate_file(name, content, ledger)
                for name, content in landing_files.items()
            }
        )
        ledger |= {
            name for name, (status, _) in runs[-1].items() if status == "accepted"
        }
        landing_files |= load_archive(data_dir, "next_files")
    return runs


def _to_strings(column: pa.ChunkedArray) -> list[str | None]:
    values = column.cast(
        "int64" if pa.types.is_timestamp(column.type) else "string"
    ).to_pylist()
    if not pa.types.is_timestamp(column.type):
        return values
    micros = (t and t * 10**6 // TICKS_PER_SECOND[column.type.unit] for t in values)
    return [
        None if m is None else str(datetime(1970, 1, 1) + timedelta(0, 0, m))
        for m in micros
    ]


def _to_finite_float(value: object) -> float | None:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    if (
        value is None
        or isinstance(value, str)
        and not re.fullmatch(decimal_pattern, value)
    ):
        return None
    return float(value) if math.isfinite(float(value)) else None
