"""Approximate nearest neighbour search with multiprobe cross-polytope LSH.

The hash is from Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Every
vector is indexed in each hash table. A query probes its highest-scoring buckets, and the candidates
are ranked by exact Euclidean distance. The number of probes needed to reach a target recall depends
on the data, so it is tuned against a brute-force search when the index is built.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm.cells import get_cell_offsets, partition_into_cells
from loamline.llm.corpus import bounded_sample
from loamline.llm.tasks import Batches, map_batches, rebatch_by_key
from loamline.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_CELL_SIZE = 512
_MAX_BLOCK_ELEMENTS = 2**20
_MIN_BUCKET_BITS = 4

# Probe enough buckets per table to get, on average, this many candidates per requested neighbour.
_MIN_ENTRIES_PER_NEIGHBOUR = 16

_SUMS_SCHEMA = pa.schema({"sums": pa.list_(pa.float64())})
_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope hash functions for all hash tables.

    A bucket id combines one polytope vertex per entry of ``axes``: the signed axis, out of that
    many axes, that is closest to the vector after an independent pseudo-random rotation.
    """

    centre: np.ndarray
    scale: float
    axes: tuple[int, ...]
    signs: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: float, bits: int, tables: int, seed: int
    ) -> CrossPolytopeHash:
        """Sample random rotations for ``tables`` hash tables of ``2 ** bits`` buckets each."""
        padded_dim = 2 ** len(centre).bit_length()
        num_full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * num_full_hashes + (
            (2 ** (remaining_bits - 1),) if remaining_bits else ()
        )
        shape = (tables, len(axes), 3, padded_dim, 1)
        signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        return cls(centre, scale, axes, signs)

    @property
    def bucket_count(self) -> int:
        """The number of buckets per hash table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` buckets per vector and table, the vector's own bucket first."""
        block_size = max(1, _MAX_BLOCK_ELEMENTS // (2 * probes * self.signs.shape[-2]))
        blocks = (
            self._on_sphere(vectors[i : i + block_size])
            for i in range(0, len(vectors), block_size)
        )
        tables = range(len(self.signs))
        return np.concatenate(
            [
                np.stack([self._best(block, t, probes) for t in tables], axis=1)
                for block in blocks
            ]
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project ``vectors`` to unit column vectors whose angles reflect Euclidean distances.

        L2 normalisation would collapse distant points in the same direction. Inverse stereographic
        projection encodes the norm in an extra coordinate and maps balls to spherical caps.
        """
        scaled = (vectors[:, : len(self.centre)] - self.centre).T / self.scale
        sq_norms = (scaled**2).sum(axis=0)
        projected = np.zeros((self.signs.shape[-2], len(vectors)), np.float32)
        projected[: len(scaled) + 1] = np.vstack([2 * scaled, sq_norms - 1]) / (
            sq_norms + 1
        )
        return projected

    def _best(self, points: np.ndarray, table: int, probes: int) -> np.ndarray:
        num_points = points.shape[1]
        buckets = np.full((num_points, 1), table)
        scores = np.zeros((num_points, 1), np.float32)
        for num_axes, sign_flips in zip(self.axes, self.signs[table]):
            rotated = points
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            vertex_scores = np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
            combined = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                num_points, -1
            )
            top_idx = (
                combined.argmax(1)[:, None]
                if probes == 1
                else np.argsort(-combined)[:, :probes]
            )
            prefix_idx, vertex_idx = np.divmod(top_idx, 2 * num_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_idx, 1) * 2 * num_axes + vertex_idx
            )
            scores = np.take_along_axis(combined, top_idx, 1)
        return buckets


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index over a DataFrame of ``vec_id`` and ``embedding``, tuned for ``k`` neighbours.

    Rows with a null id are excluded, as are vectors that are null, empty or all zero, or contain a
    null or non-finite component. Shorter vectors are zero-padded. A duplicate id is returned once,
    with its minimum distance. Other columns are ignored.
    """

    entries: DataFrame
    hashing: CrossPolytopeHash
    k: int
    probes: int
    measured_recall: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        tables: int = 4,
        bucket_size: int = 128,
        max_sample_queries: int = 256,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Index ``vectors`` and tune the number of probes to reach the target ``recall``.

        Tuning runs a brute-force search for a sample of at most ``max_sample_queries`` rows.
        """
        vectors_df, metrics = materialize_with_metrics(
            _cap_duplicate_vectors(_filter_valid_vectors(vectors), k),
            count=F.count("*"),
        )
        row_count = max(metrics["count"], 1)
        bits = max(_MIN_BUCKET_BITS, round(math.log2(row_count / bucket_size)))
        hasher = CrossPolytopeHash.draw(
            *_compute_centre_and_scale(vectors_df), bits, tables, seed
        )
        entries_df = _with_buckets(vectors_df, hasher, probes=1)

        sample_queries = bounded_sample(
            vectors_df, "id", max_sample_queries, row_count
        ).toArrow()
        min_probes = math.ceil(
            hasher.bucket_count * min(1, _MIN_ENTRIES_PER_NEIGHBOUR * k / row_count)
        )
        probes, measured_recall = _tune_probe_count(
            entries_df, sample_queries, hasher, k, recall, min_probes
        )
        log.info(
            "Probing %d of %d buckets: recall %.3f",
            probes,
            hasher.bucket_count,
            measured_recall,
        )
        return cls(entries_df, hasher, k, probes, measured_recall)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score`` (distance).

        A query's own id is excluded. Ties are broken by the smaller id. The result is empty if the
        index or ``queries`` is empty.
        """
        probes_df = _with_buckets(
            _filter_valid_vectors(queries), self.hashing, self.probes
        )
        cells_df = partition_into_cells(self.entries, probes_df, _CELL_SIZE)
        return _rank_top_k(
            map_batches(cells_df, _search_cells, _PAIRS_SCHEMA, k=self.k), self.k
        )


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    result = np.ascontiguousarray(matrix / math.sqrt(len(matrix)))
    for level in range(len(matrix).bit_length() - 1):
        upper, lower = result.reshape(2**level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("value")
    )
    is_finite = F.forall("value", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("value", lambda x: x != 0)
    )


def _cap_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep one row for each of the ``k + 1`` smallest ids in a group of identical vectors.

    Results are unaffected because larger ids lose every tie. The limit applies before the shuffle.
    """
    vector_window = Window.partitionBy("digest", "value").orderBy("id")
    return (
        df.withColumn("digest", F.xxhash64("value"))
        .withColumn("place", F.dense_rank().over(vector_window))
        .filter(F.col("place") <= k + 1)
        .withColumn(
            "is_repeat", F.lag("id").over(vector_window).eqNullSafe(F.col("id"))
        )
        .filter(~F.col("is_repeat"))
        .select("id", "value")
    )


def _compute_centre_and_scale(df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the scaled mean direction and the geometric mean norm, both robust to outliers."""
    sums_df = map_batches(df, _sum_unit_vectors, _SUMS_SCHEMA).select(
        F.posexplode("sums")
    )
    totals = [total for _, total in sorted(sums_df.groupBy("pos").sum("col").collect())]
    if not totals:
        return np.zeros(1), 1.0
    mean_log_norm, *direction = np.round(np.array(totals[1:]) / totals[0], 6)
    return np.array(direction) * math.exp(mean_log_norm), math.exp(mean_log_norm)


def _sum_unit_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = _to_padded_matrix(batch["value"])
        norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
        sums = np.r_[len(batch), np.log(norms).sum(), (vectors / norms).sum(axis=0)]
        yield pa.record_batch([[sums]], _SUMS_SCHEMA)


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    is_float32 = df.schema["value"].dataType.simpleString() == "array<float>"
    value_type = pa.list_(pa.float32() if is_float32 else pa.float64())
    schema = pa.schema(
        {"id": pa.int64(), "value": value_type, "buckets": pa.list_(pa.int64())}
    )

    def add_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        block_size = max(1, _MAX_BLOCK_ELEMENTS // probes)
        for block in (
            b.slice(i, block_size)
            for b in batches
            for i in range(0, len(b), block_size)
        ):
            buckets = hasher.buckets(
                _to_padded_matrix(block["value"], len(hasher.centre)), probes
            )
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield block.append_column("buckets", bucket_lists).cast(schema)

    return materialize(map_batches(df, add_buckets, schema))


def _tune_probe_count(
    entries_df: DataFrame,
    sample_queries: pa.Table,
    hasher: CrossPolytopeHash,
    k: int,
    recall: float,
    min_probes: int,
) -> tuple[int, float]:
    """Return the fewest probes per table to reach ``recall`` on the sample, and actual recall."""
    if len(sample_queries) < 2:
        return min_probes, 1.0
    ids, first_idx = np.unique(sample_queries["id"].to_numpy(), return_index=True)
    vectors = _to_padded_matrix(
        sample_queries["value"].combine_chunks(), len(hasher.centre)
    )[first_idx]
    pairs_df = map_batches(
        entries_df.drop("buckets"), _scan, _PAIRS_SCHEMA, ids=ids, vectors=vectors, k=k
    )
    nearest_df = F.broadcast(_rank_top_k(pairs_df, k))
    ground_truth = entries_df.join(nearest_df, F.col("id") == F.col("vec_id")).groupBy(
        "query_id", "vec_id"
    )
    ground_truth = ground_truth.agg(F.min("buckets").alias("buckets")).collect()
    if not ground_truth:
        return min_probes, 1.0

    def count_probes_needed(probe_order: np.ndarray, buckets: list[int]) -> float:
        hits = (probe_order == np.array(buckets)[:, None]).any(axis=0)
        return hits.argmax() + 1 if hits.any() else math.inf

    probe_limit, required_probes = 0, math.inf
    while required_probes > probe_limit:
        probe_limit = min(max(4 * probe_limit, 16, min_probes), hasher.bucket_count)
        probe_orders = dict(zip(ids.tolist(), hasher.buckets(vectors, probe_limit)))
        probe_counts = np.array(
            [
                count_probes_needed(probe_orders[row.query_id], row.buckets)
                for row in ground_truth
            ]
        )
        required_probes = max(
            min_probes, np.sort(probe_counts)[math.ceil(recall * len(probe_counts)) - 1]
        )
    return int(required_probes), float(np.mean(probe_counts <= required_probes))


def _scan(
    batches: Batches, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = _to_padded_matrix(batch["value"], vectors.shape[1])
        yield _find_nearest(ids, vectors, batch["id"].to_numpy(), entries, k)


def _search_cells(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        ids, vectors = batch["id"].to_numpy(), _to_padded_matrix(batch["value"])
        cell_results = [
            _find_nearest(
                ids[split:end],
                vectors[split:end],
                ids[start:split],
                vectors[start:split],
                k,
            )
            for start, split, end in zip(*get_cell_offsets(batch))
            if start < split < end
        ]
        if cell_results:
            yield _select_top_k_pairs(
                *(column.to_numpy() for column in pa.concat_batches(cell_results)), k
            )


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    entries: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the ``k`` nearest entries for each query.

    A matrix product prunes entries that are too far away even after allowing for its rounding
    error. Exact distances for the remaining entries are computed from the vector differences.
    """
    sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1)
    sq_distances = sq_norm_sums - 2 * queries @ entries.T
    tolerance = sq_norm_sums * 1e-12
    cutoff_idx = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    cutoff = np.partition(sq_distances + tolerance, cutoff_idx, axis=1)[
        :, cutoff_idx, None
    ]
    query_idx, entry_idx = np.nonzero(
        ~(sq_distances - tolerance > cutoff) & (query_ids[:, None] != ids)
    )
    block_size = max(1, _MAX_BLOCK_ELEMENTS // entries.shape[1])
    distances = np.empty(len(query_idx))
    for block in (
        slice(i, i + block_size) for i in range(0, len(query_idx), block_size)
    ):
        distances[block] = np.sqrt(
            ((queries[query_idx[block]] - entries[entry_idx[block]]) ** 2).sum(1)
        )
    return _select_top_k_pairs(query_ids[query_idx], ids[entry_idx], distances, k)


def _select_top_k_pairs(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate scored pairs and keep the ``k`` lowest-scoring ids for each query."""
    order = np.lexsort((scores, ids, query_ids))
    is_duplicate = (query_ids[order][1:] == query_ids[order][:-1]) & (
        ids[order][1:] == ids[order][:-1]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch([query_ids[order], ids[order], scores[order]], _PAIRS_SCHEMA)


def _rank_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    deduped_df = pairs_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _to_padded_matrix(list_array: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded float64 matrix with at least ``min_width`` columns."""
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(min_width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
