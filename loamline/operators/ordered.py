"""Skew-tolerant ordered scans over groups of any size.

A window sends each group to one task, which fails when a single sensor has a third of the rows,
or when the ordering spans the whole batch. This module splits the ordered rows into slices of
roughly equal size, regardless of group boundaries, and scans each slice with a regular window.
The few groups that span several slices are then corrected using the boundary rows of their slices:
at most two rows per slice, regardless of input size. The result is identical to using one window
per group, at the cost of one shuffle and one materialized table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loamline.operators.relational import null_safe_join
from loamline.scratch import materialize

SLICES_PER_PARTITION = 8
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 16

# Rows a task can sort in memory. Larger tables get more tasks than the session's shuffle partitions.
ROWS_PER_TASK = 1_000_000

_GROUP_HASH = "_group_hash"
_SLICE = "_slice"
_AT_END = "_at_end"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Return a bounded random sample of ``rows``, just large enough for :meth:`Slices.fit`."""
    row_count = rows.count()
    base_slice_count = _get_slice_count(rows)
    scale_factor = (
        row_count * SLICES_PER_PARTITION // (base_slice_count * ROWS_PER_TASK) + 1
    )
    sample_size = min(base_slice_count * scale_factor, MAX_SLICES) * SAMPLES_PER_SLICE
    return rows.sample(sample_size / max(row_count, sample_size), seed=0)


@dataclass(frozen=True)
class Slices:
    """Range boundaries for rows grouped by ``group`` (possibly empty) and sorted by ``order``.

    ``order`` must have no ties within a group.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...]
    divided_groups: frozenset[int]

    @classmethod
    def fit(
        cls, probes: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> Slices:
        """Choose evenly spaced slice boundaries from the sample rows in ``probes``.

        Boundaries affect load balancing but never the result, so the sample may come from a
        cheaper table with a similar distribution, such as the raw rows instead of the clean ones.
        A larger sample produces more slices.
        """
        base_slice_count = _get_slice_count(probes)
        scale_factor = F.greatest(
            F.round(F.count("*") / (base_slice_count * SAMPLES_PER_SLICE)), F.lit(1)
        )
        slice_count = F.least(base_slice_count * scale_factor, F.lit(MAX_SLICES))
        sort_key = F.struct(_hash_group(group).alias(_GROUP_HASH), *order)
        ranked_df = probes.agg(
            F.sort_array(F.collect_list(sort_key)).alias("positions"),
            F.ceil(F.count("*") / slice_count).alias("spacing"),
        ).select("spacing", F.posexplode("positions").alias("rank", "position"))
        boundaries_df = ranked_df.filter(
            (F.col("rank") > 0) & (F.col("rank") % F.col("spacing") == 0)
        )
        serialized_df = boundaries_df.select(
            F.to_json("position", _JSON_OPTIONS), f"position.{_GROUP_HASH}"
        )
        hash_by_boundary = dict(serialized_df.collect())
        return cls(
            tuple(group),
            tuple(order),
            tuple(hash_by_boundary),
            frozenset(hash_by_boundary.values()),
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids by binary search over the boundaries; unsplit groups get null.

        The id depends only on the row's values. Unlike the partition id after a range
        repartition, it needs no extra shuffle and is deterministic across task retries.
        """
        hash_literals = (
            ", ".join(f"{group_hash}L" for group_hash in self.divided_groups) or "NULL"
        )
        rows = rows.withColumn(_GROUP_HASH, _hash_group(self.group)).withColumns(
            {
                _SLICE: F.when(F.expr(f"{_GROUP_HASH} IN ({hash_literals})"), 0),
                "_position": F.struct(_GROUP_HASH, *self.order),
            }
        )
        slice_id = F.col(_SLICE)
        pivots_schema = ArrayType(rows.schema["_position"].dataType)
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), pivots_schema, _JSON_OPTIONS),
                slice_id,
            )
            next_bit = F.when(pivot <= F.col("_position"), 1).otherwise(0)
            rows = rows.withColumn(_SLICE, slice_id * 2 + next_bit)
        return rows.drop("_position")

    def deal(self, rows: DataFrame) -> DataFrame:
        """Call :meth:`assign`, then repartition if the slices need more shuffle partitions."""
        rows = self.assign(rows)
        if len(self.cuts) < _get_slice_count(rows):
            return rows
        return rows.repartition(len(self.cuts) // SLICES_PER_PARTITION + 1, *self.piece)

    @property
    def piece(self) -> tuple[str, ...]:
        """The key columns that identify one slice of one group."""
        return (_GROUP_HASH, *self.group, _SLICE)

    @property
    def within(self) -> WindowSpec:
        """The ordered window over a group's rows within one slice."""
        return Window.partitionBy(*self.piece).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The window over a group's slices, ordered by slice id."""
        return Window.partitionBy(_GROUP_HASH, *self.group).orderBy(_SLICE)


@dataclass(frozen=True)
class WindowAggregate:
    """An associative window function whose per-slice results combine into the group's result."""

    value: Column
    function: Callable[[Column], Column]
    whole_group: bool
    merge: Callable[[Column, Column], Column]

    def over(self, value: Column, window: WindowSpec, up_to: int) -> Column:
        """Aggregate all of ``window`` if ``whole_group``, otherwise up to row offset ``up_to``."""
        frame_end = Window.unboundedFollowing if self.whole_group else up_to
        return self.function(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def last_non_null(value: Column) -> WindowAggregate:
    """Build an aggregate for the last non-null ``value`` up to and including the current row."""
    return WindowAggregate(
        value, lambda v: F.last(v, ignorenulls=True), False, F.coalesce
    )


def first_non_null(value: Column) -> WindowAggregate:
    """Build an aggregate for the first non-null ``value`` in the whole group."""
    return WindowAggregate(
        value, lambda v: F.first(v, ignorenulls=True), True, _prefer_inherited
    )


def running_sum(value: Column) -> WindowAggregate:
    """Build an aggregate that sums a non-null ``value`` up to and including the current row."""
    return WindowAggregate(
        value, F.sum, False, lambda own, inherited: own + F.zeroifnull(inherited)
    )


def group_sum(value: Column) -> WindowAggregate:
    """Build an aggregate that sums ``value`` over the whole group."""
    return WindowAggregate(value, F.sum, True, _prefer_inherited)


def scan(rows: DataFrame, slices: Slices, **aggregates: WindowAggregate) -> DataFrame:
    """Add one column per window aggregate. The result is cheap to read more than once."""
    partials = {
        name: agg.over(agg.value, slices.within, Window.currentRow)
        for name, agg in aggregates.items()
    }
    is_slice_end = F.isnotnull(_SLICE) & F.lead(_SLICE).over(slices.within).isNull()
    scanned_df = materialize(
        slices.deal(rows).withColumns({**partials, _AT_END: is_slice_end}), "zstd"
    )

    slice_key = F.struct(*slices.piece)
    carry_cols = {name: f"_inherited_{name}" for name in aggregates}
    carry_df = scanned_df.filter(_AT_END).select(
        slice_key.alias("_piece"),
        *(
            agg.over(F.col(name), slices.across, -1).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    )
    # A provably unique join key lets Spark eliminate the join when no aggregate column is read.
    carry_df = F.broadcast(carry_df.dropDuplicates(["_piece"]))
    merged_cols = {
        name: agg.merge(F.col(name), F.col(carry_cols[name]))
        for name, agg in aggregates.items()
    }
    joined_df = scanned_df.withColumn("_piece", slice_key).join(
        carry_df, "_piece", "left"
    )
    return joined_df.withColumns(merged_cols).select(*rows.columns, *aggregates)


def aggregate_runs(
    rows: DataFrame,
    slices: Slices,
    state_col: str,
    is_same_run: Callable[[Column, Column], Column],
    measured: str,
    single_rows: bool = True,
) -> DataFrame:
    """Aggregate each group into runs whose adjacent states satisfy ``is_same_run(previous, current)``.

    Returns ``run_no`` (from 1), ``row_count``, the first and last ``instant`` as ``started_at`` and
    ``ended_at``, ``first_state`` and ``last_state``, and the ``lowest`` and ``highest`` values of
    the ``measured`` column. ``state_col`` must not contain nulls. If single-row runs are not
    needed, set ``single_rows=False`` to filter out most of them before aggregation.
    """
    state = F.col(state_col)
    prev_state = F.col("_before")
    next_state = F.col("_after")
    starts_run = ~is_same_run(prev_state, state)
    ends_run = ~is_same_run(state, next_state)
    neighbours = {"_before": F.lag(state), "_after": F.lead(state)}
    marked_df = slices.deal(rows).withColumns(
        {name: neighbour.over(slices.within) for name, neighbour in neighbours.items()}
    )
    cumulative_window = slices.within.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked_df = marked_df.withColumn(
        "part_no", F.count_if(starts_run).over(cumulative_window)
    )
    if not single_rows:
        marked_df = marked_df.filter(~(starts_run & ends_run).eqNullSafe(True))
    partial_runs_df = materialize(
        marked_df.groupBy(*slices.piece, "part_no").agg(
            F.count("*").alias("row_count"),
            F.min("instant").alias("started_at"),
            F.max("instant").alias("ended_at"),
            F.max(F.when(prev_state.isNull() | starts_run, state)).alias("first_state"),
            F.max(F.when(next_state.isNull() | ends_run, state)).alias("last_state"),
            F.min(measured).alias("lowest"),
            F.max(measured).alias("highest"),
        )
    )
    offsets_df = F.broadcast(_compute_run_offsets(partial_runs_df, slices, is_same_run))
    run_no = 1 + F.col("part_no") + F.zeroifnull("breaks_before")
    return (
        null_safe_join(partial_runs_df, offsets_df, slices.piece, "left")
        .groupBy(*slices.group, run_no.alias("run_no"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *_boundary_state_aggregates(F.zeroifnull(_SLICE)),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _compute_run_offsets(
    parts: DataFrame, slices: Slices, is_same_run: Callable[[Column, Column], Column]
) -> DataFrame:
    """For each slice of a split group, count the runs that end before its first row."""
    slice_summary_df = (
        parts.dropna(subset=_SLICE)
        .groupBy(*slices.piece)
        .agg(
            F.max("part_no").alias("inside"),
            *_boundary_state_aggregates(F.col("part_no")),
        )
    )
    breaks_at_boundary = ~is_same_run(
        F.lag("last_state").over(slices.across), F.col("first_state")
    )
    cumulative_breaks = F.sum(F.col("inside") + F.col("at_cut")).over(slices.across)
    return slice_summary_df.withColumn(
        "at_cut", F.when(breaks_at_boundary, 1).otherwise(0)
    ).select(
        *slices.piece, (cumulative_breaks - F.col("inside")).alias("breaks_before")
    )


def _boundary_state_aggregates(order: Column) -> list[Column]:
    return [
        F.min_by("first_state", order).alias("first_state"),
        F.max_by("last_state", order).alias("last_state"),
    ]


def _prefer_inherited(own: Column, inherited: Column) -> Column:
    return F.coalesce(inherited, own)


def _hash_group(group: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *group)


def _get_slice_count(rows: DataFrame) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions * SLICES_PER_PARTITION, MAX_SLICES)
