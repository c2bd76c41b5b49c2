"""Parquet appends that are safe to run after a killed application."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrameWriter


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to append using an isolated temporary directory.

    Hadoop's committer commits all completed tasks under ``_temporary/<attempt>``, and the attempt
    ID defaults to 0 for every job. Without a unique ID, an append would also commit any output
    left behind by a killed job.
    """
    attempt_id = secrets.randbits(31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
