"""Link 64-bit codes within a Hamming distance using the generalised pigeonhole principle.

The method is from Qin et al., "GPH: Similarity Search in Hamming Space" (2018). If the bits are
split into m partitions whose thresholds sum to ``max_distance - m + 1``, two matching codes are
within the threshold in at least one partition. A threshold of -1 skips its partition. Thresholds
are chosen per code to minimise cost, so the estimates affect performance but not correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loamline.llm.cells import get_cell_offsets, partition_into_cells
from loamline.llm.tasks import Batches, map_batches, split_by_weight, rebatch_by_key
from loamline.scratch import materialize

CODE_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 200

# Histograms are built over blocks of at most this many bits to bound their size.
_BLOCK_BITS = 16
_CELL_SIZE = 1024
_PAIRS_PER_BATCH = 2**20

_COUNTS_SCHEMA = pa.schema({"place": pa.int64(), "count": pa.int64()})
_EDGES_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})
_PROBE_PLAN_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "value": pa.int64(),
        "own": pa.list_(pa.int64()),
        "probed": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the distribution of codes over their values.

    ``shares[block, value, d]`` is the fraction of all codes that differ from ``value`` in exactly
    ``d`` bits of that block.
    """

    bits: tuple[int, ...]
    shares: np.ndarray

    def candidate_shares(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the candidate fraction per code and threshold, assuming independent blocks."""
        num_thresholds = self.shares.shape[-1]
        distance_pmf = np.tile(np.eye(1, num_thresholds), (len(codes), 1))
        for block, shares in zip(_split_bit_blocks(self.bits), self.shares):
            block_pmf = shares[_extract_bits(codes, block)]
            prev_pmf = distance_pmf
            distance_pmf = np.zeros_like(prev_pmf)
            for distance in range(num_thresholds):
                distance_pmf[:, distance:] += (
                    block_pmf[:, [distance]] * prev_pmf[:, : num_thresholds - distance]
                )
        return distance_pmf.cumsum(axis=1)


def find_hamming_edges(
    codes: DataFrame, max_distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return id pairs with the same connected components as all pairs within ``max_distance``.

    ``codes`` is a materialized DataFrame of distinct ``value`` and ``id``. Each task reduces its
    verified pairs to a spanning forest, so a near-duplicate cluster yields about one edge per code.
    ``num_partitions`` (bit partitions, at least 2) defaults to the cheapest for the input size.
    """
    cooccurrence = _add_up(
        map_batches(codes, _count_bit_pairs, _COUNTS_SCHEMA),
        (CODE_BITS + 1, CODE_BITS + 1),
    )
    count = cooccurrence[CODE_BITS, CODE_BITS]
    bit_groups = group_correlated_bits(
        cooccurrence, num_partitions or _choose_partition_count(count, max_distance)
    )
    layout = codes.sparkSession.sparkContext.broadcast(
        _profile_bit_partitions(codes, bit_groups, max_distance)
    )
    plan_df = materialize(
        map_batches(codes, _plan_probes, _PROBE_PLAN_SCHEMA, layout=layout, count=count)
    )
    entries_df, probes_df = (
        plan_df.withColumnRenamed(name, "buckets") for name in ("own", "probed")
    )
    cells_df = partition_into_cells(entries_df, probes_df, _CELL_SIZE)
    return map_batches(
        cells_df, _verify_candidates, _EDGES_SCHEMA, max_distance=max_distance
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    This concentrates data skew in a few partitions, which the affected codes can then skip.
    ``cooccurrence[i, j]`` counts codes with both bits set, including an extra, always-set bit.
    """
    joint_probs = cooccurrence / max(cooccurrence[CODE_BITS, CODE_BITS], 1)
    covariance = (
        joint_probs - np.outer(joint_probs[CODE_BITS], joint_probs[CODE_BITS])
    )[:CODE_BITS, :CODE_BITS]
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(CODE_BITS))
    bit_groups = []
    for size in map(len, np.array_split(np.arange(CODE_BITS), num_partitions)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        bit_groups.append(tuple(group))
    return bit_groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Find the optimal thresholds per partition and code, and their cost, by dynamic programming.

    ``costs[partition][code, t]`` is the cost of threshold ``t``, from 0 to the maximum distance.
    Threshold ``t`` consumes ``t + 1`` units, and the total must equal the maximum distance plus 1.
    """
    num_codes, budget = costs[0].shape
    min_costs = np.tile(np.r_[0, [np.inf] * budget], (num_codes, 1))
    choices = []
    for cost in costs:
        option_costs = np.full((budget + 1, num_codes, budget + 1), np.inf)
        option_costs[0] = min_costs
        for units in range(1, budget + 1):
            option_costs[units, :, units:] = (
                min_costs[:, :-units] + cost[:, [units - 1]]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    remaining = np.full(num_codes, budget)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(num_codes), remaining]
        thresholds.insert(0, units - 1)
        remaining = remaining - units
    return np.array(thresholds), min_costs[:, budget]


def _probe_counts(width: int, num_thresholds: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(num_thresholds)]
    )


def _choose_partition_count(count: float, max_distance: int) -> int:
    """Pick the cheapest count: fewer, wider partitions mean more probes, fewer false positives."""

    def estimate_cost(num_partitions: int) -> float:
        width = CODE_BITS // num_partitions
        threshold_costs = _probe_counts(width, max_distance + 1) * (
            PROBE_COST + count / 2**width
        )
        return allocate_thresholds([threshold_costs[None]] * num_partitions)[1][0]

    return min(
        range(2, min(max(max_distance, 1), CODE_BITS - 1) + 2), key=estimate_cost
    )


def _profile_bit_partitions(
    codes: DataFrame, bit_groups: Sequence[tuple[int, ...]], max_distance: int
) -> list[BitPartition]:
    blocks = [block for group in bit_groups for block in _split_bit_blocks(group)]
    width = max(map(len, blocks))
    counts_df = map_batches(
        codes, _count_block_values, _COUNTS_SCHEMA, blocks=blocks, width=width
    )
    counts = _add_up(counts_df, (len(blocks), 2**width))
    shares = np.zeros((*counts.shape, max_distance + 1), np.float32)
    shares[..., 0] = counts / max(counts[0].sum(), 1)
    for bit in range(width):
        shares[..., 1:] += shares[:, np.arange(2**width) ^ (1 << bit), :-1]
    group_ends = np.cumsum([len(_split_bit_blocks(group)) for group in bit_groups])
    return [*map(BitPartition, bit_groups, np.split(shares, group_ends[:-1]))]


def _add_up(counts_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    flat_idx, totals = counts_df.groupBy("place").sum("count").toArrow().columns
    return np.bincount(
        flat_idx.to_numpy(), totals.to_numpy(), math.prod(shape)
    ).reshape(shape)


def _to_counts_batch(counts: np.ndarray) -> pa.RecordBatch:
    flat_idx = np.flatnonzero(counts)
    return pa.record_batch(
        [flat_idx, counts.ravel()[flat_idx].astype(np.int64)], _COUNTS_SCHEMA
    )


def _count_bit_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    cooccurrence = np.zeros((CODE_BITS + 1, CODE_BITS + 1))
    for batch in batches:
        bits = np.ones((len(batch), CODE_BITS + 1))
        bits[:, :CODE_BITS] = (
            batch["value"].to_numpy()[:, None] >> np.arange(CODE_BITS) & 1
        )
        cooccurrence += bits.T @ bits
    yield _to_counts_batch(cooccurrence)


def _count_block_values(
    batches: Batches, blocks: Sequence[Sequence[int]], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(blocks), 2**width), np.int64)
    for batch in batches:
        for histogram, block in zip(counts, blocks):
            np.add.at(histogram, _extract_bits(batch["value"].to_numpy(), block), 1)
    yield _to_counts_batch(counts)


def _plan_probes(
    batches: Batches, layout: Broadcast, count: float
) -> Iterator[pa.RecordBatch]:
    """Add each code's index bucket per bit partition (``own``) and the buckets it must probe."""
    partitions: list[BitPartition] = layout.value
    for batch in filter(len, batches):
        codes = batch["value"].to_numpy()
        entry_buckets = np.array(
            [n << 32 | _extract_bits(codes, p.bits) for n, p in enumerate(partitions)]
        )
        costs = [
            count * partition.candidate_shares(codes)
            + PROBE_COST
            * _probe_counts(len(partition.bits), partition.shares.shape[-1])
            for partition in partitions
        ]
        probe_rows, probe_buckets = [], []
        for partition, buckets, thresholds in zip(
            partitions, entry_buckets, allocate_thresholds(costs)[0]
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                row_idx = np.flatnonzero(thresholds == threshold)
                flip_masks = _bit_flip_masks(len(partition.bits), threshold)
                probe_rows.append(np.repeat(row_idx, len(flip_masks)))
                probe_buckets.append((buckets[row_idx, None] ^ flip_masks).ravel())
        entry_rows = np.tile(np.arange(len(codes)), len(entry_buckets))
        bucket_lists = _to_list_array(
            entry_rows, entry_buckets.ravel()
        ), _to_list_array(np.concatenate(probe_rows), np.concatenate(probe_buckets))
        yield pa.record_batch(
            [batch["id"], batch["value"], *bucket_lists], _PROBE_PLAN_SCHEMA
        )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        ids = batch["id"].to_numpy()
        codes = batch["value"].to_numpy()
        starts, splits, ends = get_cell_offsets(batch)
        probe_rows = np.flatnonzero(batch["is_probe"].to_numpy(zero_copy_only=False))
        entry_starts, entry_counts = np.repeat(
            [starts, splits - starts], ends - splits, axis=1
        )
        for start, end in split_by_weight(entry_counts, _PAIRS_PER_BATCH):
            pair_counts = entry_counts[start:end]
            probe_idx = np.repeat(probe_rows[start:end], pair_counts)
            entry_idx = np.repeat(
                entry_starts[start:end] - pair_counts.cumsum() + pair_counts,
                pair_counts,
            ) + np.arange(len(probe_idx))
            distances = np.bitwise_count(
                (codes[probe_idx] ^ codes[entry_idx]).view(np.uint64)
            )
            is_match = (distances > 0) & (distances <= max_distance)
            if is_match.any():
                yield _build_spanning_forest(
                    ids[probe_idx[is_match]], ids[entry_idx[is_match]]
                )


def _build_spanning_forest(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes = np.unique([one, other])
    edges = np.searchsorted(nodes, [one, other])
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots][is_non_root]], _EDGES_SCHEMA
    )


def _split_bit_blocks(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _BLOCK_BITS))


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


@cache
def _bit_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``threshold`` bits set."""
    single_bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(bits)
            for n in range(threshold + 1)
            for bits in combinations(single_bit_masks, n)
        ]
    )


def _to_list_array(rows: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.r_[0, np.bincount(rows).cumsum()].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.argsort(rows, kind="stable")])
