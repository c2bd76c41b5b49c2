"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from loamline import filesystem, scratch

Batches = Iterable[pa.RecordBatch]

_shipped_application_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: pa.Schema, **kwargs
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on every partition of ``df``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), from_arrow_schema(schema))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges, each weighing at most ``limit`` plus its last item."""
    bucket_ids = (np.cumsum(weights) - weights) // limit
    return pairwise([*find_run_starts(bucket_ids).tolist(), len(weights)])


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in split_by_weight(sizes, chunk_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = int(find_run_starts(batch[key].to_numpy())[-1])
        pending = [batch.slice(last_run_start)]
        if last_run_start:
            yield batch.slice(0, last_run_start)
    yield from pending


def flatten_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_utf8(column: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        text.decode(errors="replace") for text in column.to_numpy(zero_copy_only=False)
    ]


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once, so they don't need it installed."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    if app_id in _shipped_application_ids or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch.get_application_folder(spark).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_application_ids.add(app_id)
