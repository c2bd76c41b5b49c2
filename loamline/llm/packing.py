"""Pack documents into training sequences with best-fit decreasing bin packing.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces of
equal length are interchangeable, so the packing of the whole corpus is determined by its length
histogram. The plan is computed from that histogram, one run of equally filled windows at a time,
and each piece is then assigned a position by its rank within its length. The result matches a
single global best-fit pass, but the plan size depends only on the context window size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm.corpus import texts
from loamline.llm.tasks import (
    Batches,
    build_binary_array,
    map_batches,
    iter_text_chunks,
)
from loamline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from loamline.scratch import materialize, materialize_with_join_hint

_PIECE_KEY = ("doc_id", "start", "digest")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)


class Placement(NamedTuple):
    """A rank range of equal-length pieces, assigned to consecutive windows, ``per_window`` each."""

    length: int
    first_rank: int
    end_rank: int
    first_window: int
    per_window: int
    first_offset: int


class WindowCapacityTree:
    """A segment tree that indexes runs of equally filled windows by remaining capacity.

    A leaf stores its capacity if any window has exactly that much left, and 0 otherwise. Each
    internal node stores the maximum of its children.
    """

    def __init__(self, window: int):
        self._leaves = 2 ** window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, capacity: int, windows: range) -> None:
        """Add a run of ``windows``, each with the given remaining ``capacity``."""
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit run for ``length`` as ``(capacity, windows)``, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, windows

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 1024
) -> DataFrame:
    """Tokenize each document and split it into full windows and at most one shorter piece.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. Null text is treated as
    empty and yields only the end token. Duplicate rows and rows with a null id are encoded as
    usual. Other columns are ignored, and empty input produces empty output.
    """
    return map_batches(
        texts(docs),
        _tokenize_and_split_batches,
        _PIECES_SCHEMA,
        vocabulary=vocabulary,
        window=window,
    )


def pack_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; other columns
    are passed through. Sequences are numbered and filled contiguously from 0. Equal-length pieces
    are ordered by id and start, so the result is independent of partitioning. When the id is null,
    a hash of the ``ids`` or ``ids_crc32`` column is used instead to avoid skew.
    """
    piece_struct = F.struct("*").alias("piece")
    df = pieces.drop("sequence_id", "offset").select(
        "doc_id", "start", "length", piece_struct
    )
    content_cols = (
        f"piece.{name}" for name in ("ids", "ids_crc32") if name in pieces.columns
    )
    digest = F.when(F.isnull("doc_id"), F.xxhash64("start", *content_cols))
    df = materialize(df.withColumn("digest", digest), compression="zstd")
    length_counts = dict(df.groupBy("length").count().collect())
    plan_columns = (
        np.array([*plan_best_fit(length_counts, window)], np.int64).reshape(-1, 6).T
    )
    plan_df = df.sparkSession.createDataFrame(
        pa.table([*plan_columns], [*Placement._fields])
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    per_window = F.col("per_window")
    sequence_id = F.col("first_window") + F.call_function(
        "div", relative_rank, per_window
    )
    offset = F.col("first_offset") + relative_rank % per_window * F.col("length")
    return (
        _rank_within_length(df, length_counts, window)
        .join(F.broadcast(plan_df), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and unpadded ``length``.

    ``doc_ids`` and ``offsets`` mark document boundaries for attention masks. A sequence is padded
    to the window size unless its length is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    length = F.col("length")
    num_bytes = (
        F.when(F.bit_count(length) == 1, length).otherwise(window)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, num_bytes.cast("int"), F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_best_fit(length_counts: Mapping[int, int], window: int) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for ``length_counts[length]`` pieces of each length.

    A window that has just received a piece remains the best fit for further pieces of that length
    until it runs out of capacity.
    """
    if any(length not in range(1, window + 1) for length in length_counts):
        raise ValueError(f"Every piece must have a length from 1 to {window}")
    open_windows = WindowCapacityTree(window)
    num_windows = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            new_windows = range(
                num_windows, num_windows + max(1, remaining // (window // length))
            )
            capacity, windows = open_windows.take_tightest(length) or (
                window,
                new_windows,
            )
            num_windows = max(num_windows, windows.stop)
            per_window = min(capacity // length, remaining)
            used_windows = windows[: remaining // per_window]
            end_rank = rank + per_window * len(used_windows)
            yield Placement(
                length,
                rank,
                end_rank,
                used_windows.start,
                per_window,
                window - capacity,
            )
            open_windows.add(capacity, windows[len(used_windows) :])
            open_windows.add(capacity - per_window * length, used_windows)
            rank = end_rank


def _rank_within_length(
    df: DataFrame, length_counts: Mapping[int, int], window: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting the key to avoid skew on common lengths.

    The n pieces of a length are hashed into a multiple of sqrt(n) salt buckets (``lane``). This
    keeps both the bucket size and the cumulative sum over bucket counts at O(sqrt(n)) rows.
    """
    salts_by_length = (
        4 * math.isqrt(length_counts.get(length, 0)) for length in range(window + 1)
    )
    num_salts = F.get(
        F.expr(f"array({', '.join(map(str, salts_by_length))})"),
        F.col("length").cast("int"),
    )
    df = df.withColumn("lane", F.pmod(F.xxhash64(*_PIECE_KEY), num_salts))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts_df = df.groupBy("length", "lane").count()
    offsets_df = counts_df.select(
        "length", "lane", (running_count - F.col("count")).alias("earlier")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(*_PIECE_KEY)
    )
    ranked_df = df.withColumn("in_lane", rank_in_bucket).join(
        materialize_with_join_hint(offsets_df), ["length", "lane"]
    )
    return ranked_df.withColumn("rank", F.col("earlier") + F.col("in_lane") - 1)


def _tokenize_and_split_batches(
    batches: Batches, vocabulary: Vocabulary, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ids, doc_offsets = vocabulary.encode(chunk["text"])
        doc_lengths = np.diff(doc_offsets)
        piece_counts = (doc_lengths + window - 1) // window
        doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = (
            np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
        ) * window
        piece_offsets = np.r_[doc_offsets[doc_idx] + starts, len(ids)]
        columns = [
            chunk["doc_id"].take(doc_idx),
            starts,
            np.diff(piece_offsets),
            build_binary_array(ids, piece_offsets),
        ]
        yield pa.record_batch([*columns, doc_lengths[doc_idx]], _PIECES_SCHEMA)
