"""Append to and read large numbers of small partitions on a mounted filesystem.

Without its native library, Hadoop spawns a ``chmod`` process for each file and directory, which
costs far more than writing a day of data for one sensor. Here Spark handles the shuffle and sort,
and tasks write the files with Arrow.

Spark's reader would hold every file status on the driver and launch a task for every few files.
Instead, directories are distributed across tasks, which list and read the files themselves.
"""

from __future__ import annotations

import errno
import os
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from loamline import filesystem
from loamline.scratch import materialize, scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's built-in reader is fast enough for up to this many second-level partition directories.
FEW_FOLDERS = 1_000

_BATCH_ROWS = 10_000
_PARTITION_TYPES = {"string", "date", "boolean", "int", "bigint"}
_COLUMN_TYPES = _PARTITION_TYPES | {"double", "timestamp", "timestamp_ntz"}


def can_append(rows: DataFrame, path: str, folders: Sequence[str]) -> bool:
    """Return whether ``path`` is on a mounted disk and Arrow can write ``rows`` as Spark would."""
    return _is_arrow_compatible(rows.sparkSession, path, rows.schema, folders)


def append(
    rows: DataFrame, path: str, folders: Sequence[str], compression: str = "snappy"
) -> None:
    """Add ``rows`` as Parquet, partitioned by ``folders``, whose values need no escaping.

    Each attempt of a task writes to a hidden folder of its own. Once all tasks have succeeded, the
    files of their successful attempts are moved into place.
    """
    spark = rows.sparkSession
    path = filesystem.qualify_path(spark, path)
    path_segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
        )
        for name in folders
    )
    output_df = rows.withColumn("_folder", F.concat_ws("/", *path_segments)).drop(
        *folders
    )
    staging = filesystem.StagingDirectory(spark, f"{path}/_temporary", "append")
    filesystem.create_directory(spark, staging.path)
    write = partial(
        _write_files, staging=staging.path.removeprefix("file:"), codec=compression
    )
    commit = partial(_commit_attempts, root=path.removeprefix("file:"))
    try:
        with scope():
            attempts_df = output_df.sortWithinPartitions("_folder").mapInArrow(
                write, "attempt string"
            )
            materialize(attempts_df).mapInArrow(commit, attempts_df.schema).count()
    finally:
        staging.remove()


def should_read(
    spark: SparkSession,
    path: str,
    dir_names: Sequence[str],
    schema: StructType,
    folders: Sequence[str],
) -> bool:
    """Return whether :func:`read` supports these partitions and Spark's reader would be slow."""
    if not _is_arrow_compatible(spark, path, schema, folders):
        return False
    subdirs = _list_subfolders(
        filesystem.qualify_path(spark, path).removeprefix("file:"), dir_names
    )
    return any(islice(subdirs, FEW_FOLDERS, None))


def read(
    spark: SparkSession,
    path: str,
    dir_names: Sequence[str],
    schema: StructType,
    folders: Sequence[str],
) -> DataFrame:
    """Read the top-level partition directories ``dir_names`` with the given ``schema``.

    Files are listed lazily, when the DataFrame is evaluated. The partition columns in ``folders``
    are parsed from directory names. Columns missing from a file are filled with nulls.
    """
    root = filesystem.qualify_path(spark, path).removeprefix("file:")
    parallelism = spark.sparkContext.defaultParallelism
    dirs_df = spark.tvf.explode(F.lit(list(dir_names))).repartition(parallelism)
    subdirs_df = dirs_df.mapInArrow(partial(_list_folders, root=root), "folder string")
    read_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in folders else f.dataType)
            for f in schema
        ]
    )
    load = partial(
        _read_files, root=root, schema=to_arrow_schema(read_schema), folders=folders
    )
    df = subdirs_df.repartition(max(4 * parallelism, len(dir_names))).mapInArrow(
        load, read_schema
    )
    return df.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in folders}
    )


def _is_arrow_compatible(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> bool:
    dtypes = ((field.name, field.dataType.simpleString()) for field in schema)
    supported = (
        dtype in (_PARTITION_TYPES if name in folders else _COLUMN_TYPES)
        for name, dtype in dtypes
    )
    return all(supported) and filesystem.qualify_path(spark, path).startswith("file:")


def _write_files(
    batches: Iterable[pa.RecordBatch], staging: str, codec: str
) -> Iterator[pa.RecordBatch]:
    def split_by_partition() -> Iterator[tuple[tuple[str, pa.Schema], pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["_folder"])
            rows = batch.drop_columns("_folder")
            run_ends = runs.run_ends.to_pylist()
            for folder, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield (folder, rows.schema), rows.slice(start, end - start)

    attempt_id = uuid.uuid4().hex
    options = {"compression": codec, "store_schema": False, "write_page_checksum": True}
    os.mkdir(f"{staging}/{attempt_id}")
    for (folder, schema), group in groupby(split_by_partition(), itemgetter(0)):
        os.makedirs(target_dir := f"{staging}/{attempt_id}/{folder}")
        with (
            pa.OSFile(f"{target_dir}/part-{attempt_id}.{codec}.parquet", "wb") as file,
            pq.ParquetWriter(file, schema, **options) as writer,
        ):
            for _, partition_batch in group:
                writer.write_batch(partition_batch)
    yield pa.record_batch({"attempt": [f"{staging}/{attempt_id}"]})


def _commit_attempts(
    attempts: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    def merge_directories(source: str, target: str) -> None:
        for name in os.listdir(source):
            try:
                os.rename(f"{source}/{name}", f"{target}/{name}")
            except OSError as error:
                if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                    raise
                merge_directories(f"{source}/{name}", f"{target}/{name}")

    for batch in attempts:
        for attempt_dir in batch["attempt"].to_pylist():
            merge_directories(attempt_dir, root)
        yield batch


def _list_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    """Yield the entries of ``folder``, skipping markers, checksums and uncommitted output."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if not entry.name.startswith("." if "=" in entry.name else (".", "_")):
                yield entry


def _list_subfolders(root: str, dir_names: Iterable[str]) -> Iterator[str]:
    for name in dir_names:
        yield from (
            f"{name}/{entry.name}" for entry in _list_visible_entries(f"{root}/{name}")
        )


def _list_data_files(folder: str) -> Iterator[str]:
    for entry in _list_visible_entries(folder):
        yield from _list_data_files(entry.path) if entry.is_dir() else [entry.path]


def _list_folders(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    subdirs = _list_subfolders(
        root, (name for batch in batches for name in batch[0].to_pylist())
    )
    while folders := list(islice(subdirs, _BATCH_ROWS)):
        yield pa.record_batch({"folder": folders})


def _read_files(
    inner: Iterable[pa.RecordBatch],
    root: str,
    schema: pa.Schema,
    folders: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    def iter_file_batches() -> Iterator[tuple[str, pa.RecordBatch]]:
        for folder in (folder for batch in inner for folder in batch[0].to_pylist()):
            for path in _list_data_files(f"{root}/{folder}"):
                with pa.OSFile(path) as source:
                    file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                    for file_batch in file.iter_batches(_BATCH_ROWS, use_threads=False):
                        yield path.removeprefix(root), file_batch

    def parse_partition_value(path: str, name: str) -> str | None:
        value = path.partition(f"/{name}=")[2].partition("/")[0]
        return None if value == NULL_PARTITION else value

    def combine_batches(
        buffer: list[tuple[str, pa.RecordBatch]],
    ) -> list[pa.RecordBatch]:
        paths, batches = zip(*buffer)
        table = pa.Table.from_batches(batches).combine_chunks()
        columns = dict(zip(table.column_names, table.columns))
        path_indices = np.repeat(
            np.arange(len(paths)), [len(batch) for batch in batches]
        )
        for name in folders:
            values = pa.array(
                [parse_partition_value(path, name) for path in paths], pa.string()
            )
            columns[name] = values.take(path_indices)
        output_columns = {
            name: columns.get(name, pa.nulls(len(table))) for name in schema.names
        }
        return pa.table(output_columns).cast(schema).to_batches()

    for _, schema_group in groupby(iter_file_batches(), lambda item: item[1].schema):
        buffer, num_rows = [], 0
        for path, file_batch in schema_group:
            if num_rows >= _BATCH_ROWS:
                yield from combine_batches(buffer)
                buffer, num_rows = [], 0
            buffer.append((path, file_batch))
            num_rows += len(file_batch)
        yield from combine_batches(buffer)
