"""Write large DataFrames to a small number of partitions without a shuffle or a sort.

Each task keeps one file open per partition and streams rows into it. Spark only exposes concurrent
output writers as a session-level setting, so the write runs in a separate session.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each task buffers compressed data for all its open files. These two limits bound its memory use.
MAX_OPEN_FILES = 200
MAX_ROWS_PER_TASK = 8_000_000

# Below this average row count per file, it is worth shuffling to avoid small files.
MIN_ROWS_PER_FILE = 5_000


def choose_write_task_count(df: DataFrame, folders: Sequence[str]) -> int | None:
    """Return the number of tasks for writing ``df`` without a shuffle.

    Return None if the files would be too small or a task would need too many open files.
    """
    row_counts_df = df.groupBy(*folders).agg(F.count("*").alias("_rows"))
    num_partitions, num_rows = row_counts_df.agg(
        F.count("*"), F.zeroifnull(F.sum("_rows"))
    ).first()
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_rows // MAX_ROWS_PER_TASK + 1,
    )
    within_limits = (
        0 < num_partitions <= MAX_OPEN_FILES
        and num_rows >= num_tasks * num_partitions * MIN_ROWS_PER_FILE
    )
    return num_tasks if within_limits else None


def skip_write_sort(df: DataFrame) -> DataFrame:
    """Return ``df`` in a new session where partitioned writes skip the sort and so cannot spill."""
    spark = df.sparkSession
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    # Spark falls back to sorting the remaining rows as soon as this many files are open.
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES + 1
    )
    view_name = f"unsorted_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
