"""Co-partition hash index entries with the probes that query their buckets.

A join would materialize every probe-entry pair. Instead, both sides are partitioned into cells of
bounded size, and each task compares them in memory and emits the matches. A normal bucket is one
cell. A skewed bucket is salted into a grid, where each probe-entry pair still occurs exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm.tasks import find_run_starts
from loamline.operators.relational import null_safe_join
from loamline.scratch import materialize_with_join_hint


def partition_into_cells(
    entries: DataFrame, probes: DataFrame, cell_size: int
) -> DataFrame:
    """Partition entries and probes into cells of at most about ``cell_size`` rows per side.

    Both inputs need ``id``, ``value`` and a ``buckets`` array, and are scanned twice. Returns
    ``cell``, ``is_probe``, ``id`` and ``value``, sorted by the first two within each partition.
    """

    def explode_buckets(df: DataFrame, is_probe: bool) -> DataFrame:
        bucket = F.explode("buckets").alias("bucket")
        return df.select(bucket, F.lit(is_probe).alias("is_probe"), "id", "value")

    def count_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / cell_size), F.lit(1))

    rows = explode_buckets(entries, False).union(explode_buckets(probes, True))
    is_probe = F.col("is_probe")
    grid_sizes = rows.groupBy("bucket").agg(
        count_splits(~is_probe).alias("height"), count_splits(is_probe).alias("width")
    )
    skewed_buckets = materialize_with_join_hint(
        grid_sizes.filter(F.col("height") * F.col("width") > 1)
    )
    rows = null_safe_join(rows, skewed_buckets, ["bucket"], "left").fillna(
        1, ["height", "width"]
    )

    height = F.col("height")
    width = F.col("width")
    other_salt = F.col("other_strip")
    salt = F.pmod(F.xxhash64("id"), F.when(is_probe, width).otherwise(height))
    other_salts = F.sequence(F.lit(0), F.when(is_probe, height).otherwise(width) - 1)
    cell_index = F.when(is_probe, other_salt * width + salt).otherwise(
        salt * width + other_salt
    )
    return (
        rows.withColumn("other_strip", F.explode(other_salts))
        .select(
            F.xxhash64("bucket", cell_index).alias("cell"), "is_probe", "id", "value"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_probe")
    )


def get_cell_offsets(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry start, probe start and end offsets for a batch of complete cells."""
    starts = find_run_starts(batch["cell"].to_numpy())
    ends = np.r_[starts[1:], len(batch)]
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    return starts, ends - np.add.reduceat(is_probe, starts, dtype=np.int64), ends
