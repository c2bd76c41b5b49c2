"""Executor-side file operations: listing, hashing, reading footers, decoding and restoring.

Spark's Parquet source requires one physical schema per scan, rejects nanosecond timestamps, ignores
empty files and either fails on a corrupt file or skips it silently. All of these cases occur in a
landing directory, so its files are read with Arrow, and Spark distributes row groups across tasks.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "size_bytes": pa.int64()})
DIGEST_SCHEMA = pa.schema({"file_name": pa.string(), "sha256": pa.string()})

FOOTER_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "passed_over": pa.string(),
        "listed_rows": pa.int64(),
        "has_declared_types": pa.bool_(),
        "columns": pa.list_(
            pa.struct({"column_name": pa.string(), "kind": pa.string()})
        ),
        "lower_names": pa.list_(pa.string()),
        "parts": pa.list_(
            pa.struct({"row_groups": pa.list_(pa.int32()), "first_row": pa.int64()})
        ),
        "error": pa.string(),
    }
)

# Each source column populates the field matching its storage type; Spark does the final conversion.
DECODED_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "file_row": pa.int64(),
        "sensor_id_text": pa.binary(),
        "reading_type_text": pa.binary(),
        "timestamp_text": pa.binary(),
        "timestamp_native": pa.timestamp("us", "UTC"),
        "value_text": pa.binary(),
        "value_native": pa.float64(),
        "battery_level_text": pa.binary(),
        "battery_level_native": pa.float64(),
        "error": pa.string(),
    }
)

# Bounds of the years 1 to 9999 in epoch seconds (start inclusive, end exclusive).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800
_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6}

_BATCH_FILES = 10_000
_HASH_CHUNK_BYTES = 2**23
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterable[pa.RecordBatch]


class CorruptFile(Exception):
    """Raised when a file was read from storage successfully but is not valid Parquet."""


class _ErrorTrackingFile(io.RawIOBase):
    """A file wrapper that records storage errors to distinguish them from data corruption.

    Arrow raises the same ``OSError`` for a timeout as for a corrupt page.
    """

    def __init__(self, native_file: pa.NativeFile):
        self._stored = native_file
        self._size = native_file.size()
        self._position = 0
        self.failure: Exception | None = None

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        if not 0 <= self._position < self._size:
            return b""
        remaining = self._size - self._position
        try:
            content = self._stored.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except (OSError, pa.ArrowException) as error:
            self.failure = error
            raise
        self._position += len(content)
        return content


@contextmanager
def open_parquet(filesystem: pa.fs.FileSystem, path: str) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file, raising :class:`CorruptFile` if its content is invalid.

    Storage and out-of-memory errors propagate unchanged so that Spark retries the task.
    """
    with filesystem.open_input_file(path) as native_file:
        source = _ErrorTrackingFile(native_file)
        try:
            yield pq.ParquetFile(
                pa.PythonFile(source, "r"), page_checksum_verification=True
            )
        except (OSError, ValueError, pa.ArrowException) as error:
            if source.failure or isinstance(error, MemoryError):
                raise
            raise CorruptFile(repr(error)) from error


def is_mounted(folder: str) -> bool:
    """Return whether a fully qualified Hadoop path is on a locally mounted filesystem."""
    return folder.startswith("file:")


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pa.fs.LocalFileSystem(), path
    return pa.fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")


def list_files(
    shard_ids: Batches, folder: str, recursive: bool, shares: int
) -> Iterator[pa.RecordBatch]:
    """Yield the name and size of every file in the given shards, including empty and hidden files.

    File names are hashed into ``shares`` shards. On a mounted filesystem the listing is streamed,
    and sizes are fetched only for files in the shard. For other storage, Arrow only supports
    fetching the full listing.
    """
    filesystem, root = open_folder(folder)

    def get_shard(name: str) -> int:
        return zlib.crc32(name.encode()) % shares

    def list_local_files(shard: int, prefix: str = "") -> Iterator[tuple[str, int]]:
        with os.scandir(f"{root}/{prefix}".encode()) as entries:
            for entry in entries:
                name = prefix + entry.name.decode()
                # A gateway may rename its temporary file while the directory is being listed.
                with suppress(FileNotFoundError):
                    if recursive and entry.is_dir():
                        yield from list_local_files(shard, f"{name}/")
                    elif get_shard(name) == shard and entry.is_file():
                        yield name, entry.stat().st_size

    def list_remote_files(shard: int) -> Iterator[tuple[str, int]]:
        for entry in filesystem.get_file_info(
            pa.fs.FileSelector(root, recursive=recursive)
        ):
            name = entry.path.removeprefix(f"{root}/")
            if get_shard(name) == shard and entry.is_file:
                yield name, entry.size

    for shard in (
        shard_id for batch in shard_ids for shard_id in batch["id"].to_pylist()
    ):
        files = (
            list_local_files(shard) if is_mounted(folder) else list_remote_files(shard)
        )
        while chunk := list(islice(files, _BATCH_FILES)):
            yield pa.record_batch([*map(list, zip(*chunk))], LISTING_SCHEMA)


def hash_files(files: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 digest of each file's full content."""
    filesystem, root = open_folder(folder)

    def compute_sha256(name: str) -> str:
        digest = hashlib.sha256()
        with filesystem.open_input_file(f"{root}/{name}") as source:
            while chunk := source.read(min(_HASH_CHUNK_BYTES, source.size())):
                digest.update(chunk)
        return digest.hexdigest()

    for batch in files:
        names = batch["file_name"]
        yield pa.record_batch(
            [names, [*map(compute_sha256, names.to_pylist())]], DIGEST_SCHEMA
        )


def read_footers(
    files: Batches, folder: str, rows_per_part: int, declared: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read each file's schema and split its row groups into parts, or record the error if corrupt.

    Files with a skip reason in ``passed_over`` are not opened.
    """
    filesystem, root = open_folder(folder)

    def read_footer(name: str) -> dict:
        try:
            with open_parquet(filesystem, f"{root}/{name}") as file:
                schema = file.schema_arrow
                return {
                    "listed_rows": file.metadata.num_rows,
                    "has_declared_types": _get_column_types(schema)
                    == _get_column_types(declared),
                    "columns": [(field.name, _kind(field.type)) for field in schema],
                    "lower_names": [column.lower() for column in schema.names],
                    "parts": list(_split_row_groups(file.metadata, rows_per_part)),
                }
        except CorruptFile as error:
            return {"error": str(error)}

    for batch in files:
        rows = [
            f if f["passed_over"] else f | read_footer(f["file_name"])
            for f in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, FOOTER_SCHEMA)


def decode_parts(parts: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Stream the decoded rows of each part. A corrupt part ends with a single error row."""
    filesystem, root = open_folder(folder)

    def decode_part(
        file_name: str, row_groups: list[int], first_row: int
    ) -> Iterator[pa.RecordBatch]:
        with open_parquet(filesystem, f"{root}/{file_name}") as file:
            rows_read = 0
            for rows in file.iter_batches(row_groups=row_groups, use_threads=False):
                yield _decode_batch(rows, file_name, first_row + rows_read)
                rows_read += rows.num_rows
            if rows_read != sum(
                file.metadata.row_group(group).num_rows for group in row_groups
            ):
                raise ValueError(
                    "The data does not have the rows that the footer lists"
                )

    for batch in parts:
        for part in batch.to_pylist():
            try:
                yield from decode_part(**part)
            except CorruptFile as error:
                error_row = {"source_file": part["file_name"], "error": str(error)}
                yield pa.RecordBatch.from_pylist([error_row], DECODED_SCHEMA)


def restore_files(files: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``file_name``. Retries are idempotent."""
    filesystem, root = open_folder(folder)
    for batch in files:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            if ".." in name.split("/"):
                raise ValueError(f"File name leads out of the folder: {name!r}")
            path = f"{root}/{name}"
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as target:
                target.write(content.as_buffer())
        yield batch.select(["file_name"])


def _split_row_groups(
    metadata: pq.FileMetaData, rows_per_part: int
) -> Iterator[tuple[list[int], int]]:
    row_groups, first_row, end_row = [], 0, 0
    for index in range(metadata.num_row_groups):
        row_groups.append(index)
        end_row += metadata.row_group(index).num_rows
        if end_row - first_row >= rows_per_part or index + 1 == metadata.num_row_groups:
            yield row_groups, first_row
            row_groups, first_row = [], end_row


def _get_column_types(schema: pa.Schema) -> list[tuple[str, str]]:
    return sorted((field.name, str(field.type)) for field in schema)


def _kind(dtype: pa.DataType) -> str:
    if pa.types.is_dictionary(dtype):
        return _kind(dtype.value_type)
    if dtype in (pa.string(), pa.large_string(), pa.string_view()):
        return "text"
    if pa.types.is_integer(dtype):
        return "integer"
    if pa.types.is_floating(dtype):
        return "float"
    return f"timestamp_{dtype.unit}" if pa.types.is_timestamp(dtype) else "other"


def _decode_batch(
    rows: pa.RecordBatch, file_name: str, first_row: int
) -> pa.RecordBatch:
    rows.validate(full=True)
    fields = {
        "source_file": pa.repeat(file_name, rows.num_rows),
        "file_row": pa.arange(first_row, first_row + rows.num_rows),
    }
    names = [name.lower() for name in rows.schema.names]
    for name in set(names):
        column = rows.column(names.index(name))
        kind = _kind(column.type)
        if name == "timestamp" and kind.startswith("timestamp"):
            fields["timestamp_native"] = _to_utc_micros(column)
        elif kind == "text" or _is_binary(column.type):
            fields[f"{name}_text"] = column
        elif name in ("value", "battery_level"):
            fields[f"{name}_native"] = column
        else:
            fields[f"{name}_text"] = _cast(column, pa.string())
    nulls = pa.nulls(rows.num_rows)
    return pa.record_batch(
        [_cast(fields.get(f.name, nulls), f.type) for f in DECODED_SCHEMA],
        DECODED_SCHEMA,
    )


def _is_binary(dtype: pa.DataType) -> bool:
    if pa.types.is_dictionary(dtype):
        return _is_binary(dtype.value_type)
    variable_length_types = (pa.binary(), pa.large_binary(), pa.binary_view())
    return dtype in variable_length_types or pa.types.is_fixed_size_binary(dtype)


def _to_utc_micros(timestamps: pa.Array) -> pa.Array:
    """Truncate timestamps to whole microseconds in UTC, or null outside the years 1 to 9999."""
    unit = timestamps.type.unit
    if unit == "ns":
        return pc.floor_temporal(
            timestamps.cast(pa.timestamp(unit)), unit="microsecond"
        )
    ticks = timestamps.cast(pa.int64())
    start, end = (
        second * _TICKS_PER_SECOND[unit] for second in (_FIRST_SECOND, _END_SECOND)
    )
    in_range = pc.and_(pc.greater_equal(ticks, start), pc.less(ticks, end))
    return pc.if_else(in_range, ticks, None).cast(pa.timestamp(unit))


def _cast(column: pa.Array, target_type: pa.DataType) -> pa.Array:
    try:
        return column.cast(
            options=pc.CastOptions(target_type, allow_float_truncate=True)
        )
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(column), target_type)
