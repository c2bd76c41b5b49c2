"""Intermediate tables in the cluster's shared checkpoint folder.

A result reused by downstream steps is written once as Parquet under ``spark.checkpoint.dir``.
Unlike a cache, it survives executor loss, and each reader scans only the columns it needs.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from loamline.filesystem import StagingDirectory
from loamline.operators.relational import hint_shuffle_join

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum in-memory size, in bytes, of a table that is broadcast to the executors.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

Writer = Callable[[DataFrame], DataFrame]

_application_folders: dict[tuple[str, str], StagingDirectory] = {}
_active_scope: ContextVar[list[StagingDirectory] | None] = ContextVar(
    "open_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> StagingDirectory:
    """Return this application's subfolder of the shared folder. It is removed on exit."""
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        app_folder = StagingDirectory(spark, parent, "loamline")
        app_folder.remove_on_exit()
        _application_folders.setdefault(cache_key, app_folder)
    return _application_folders[cache_key]


def create_scratch_folder(spark: SparkSession, label: str) -> StagingDirectory:
    """Create a folder that is removed when the enclosing :func:`scope` or the application ends."""
    folder = StagingDirectory(spark, get_application_folder(spark).path, label)
    if (scoped_folders := _active_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Remove the intermediate tables created inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope. DataFrames built inside
    the scope must not be used after it exits.
    """
    scoped_folders: list[StagingDirectory] = []
    token = _active_scope.set(scoped_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating the lineage."""
    return _write(
        rows, create_scratch_folder(rows.sparkSession, "table").path, compression
    )


def materialize_with_metrics(
    rows: DataFrame, writer: Writer = materialize, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the named aggregates as metrics during the same write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return writer(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_join_hint(
    rows: DataFrame, writer: Writer = materialize
) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its in-memory size.

    A small table is broadcast to avoid shuffling the large side. Larger tables get a shuffle join
    hint, which lets adaptive query execution split skewed partitions. Without a hint, Spark would
    choose the join strategy from the table's compressed size.
    """
    materialized_df, can_broadcast = materialize_and_check_broadcast(rows, writer)
    return (
        F.broadcast(materialized_df)
        if can_broadcast
        else hint_shuffle_join(materialized_df)
    )


def materialize_and_check_broadcast(
    rows: DataFrame, writer: Writer = materialize
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is small enough to broadcast."""
    row_size = F.expr(_memory_size_sql("struct(*)", rows.schema))
    materialized_df, metrics = materialize_with_metrics(
        rows, writer, size=F.zeroifnull(F.sum(row_size))
    )
    return materialized_df, metrics["size"] <= MAX_BROADCAST_BYTES


class IterationCheckpointer:
    """Checkpoint each step of an iterative algorithm, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "iteration")
        self._step = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which they may depend on."""
        materialized_df = _write(rows, f"{self._folder.path}/{self._step + 1}")
        self._folder.remove(str(self._step))
        self._step += 1
        return materialized_df


def _memory_size_sql(value: str, kind: DataType) -> str:
    """Build SQL estimating the size of ``value`` in a Spark row: 8 bytes per field plus data."""
    if isinstance(kind, StructType):
        fields = ((field.name.replace("`", "``"), field.dataType) for field in kind)
        return " + ".join(
            [
                "8L",
                *(
                    _memory_size_sql(f"{value}.`{name}`", dtype)
                    for name, dtype in fields
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        item_size_sql = _memory_size_sql("item", kind.elementType)
        return f"16L + zeroifnull(aggregate({value}, 0L, (total, item) -> total + {item_size_sql}))"
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({value}))"
    return "8L"


def _write(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
