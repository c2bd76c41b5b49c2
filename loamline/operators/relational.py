"""Relational helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE_CHUNK_SIZE = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns.

    Also use this when the left side is skewed. Adaptive query execution splits skewed partitions
    only if the join does not share its shuffle with an upstream or downstream aggregate, and a
    null-safe join never shares it.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table of readings is not broadcast.

    Spark estimates from file size, and the keys of millions of readings can compress to a few MB.
    """
    return df.hint("merge")


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the first row per ``key`` by ``order``, optionally adding a row count as ``count_as``.

    Partial aggregation reduces each key to one row per task before the shuffle, so heavily
    duplicated keys do not cause skew. Null keys are treated as equal.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    # This aggregate sorts its input. Ids share long prefixes, so a leading hash speeds up the sort.
    deduplicated_df = df.groupBy(F.xxhash64(*key).alias("_key_hash"), *key).agg(
        F.min(F.struct(*order, *other_cols)).alias("_first"), *count_aggs
    )
    columns = (
        name if name in key else F.col("_first")[name].alias(name)
        for name in df.columns
    )
    return deduplicated_df.select(*columns, *([count_as] if count_as else []))


def expand_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, as ``output_col``.

    Each row's first chunk is generated without a shuffle. Further chunks are repartitioned across
    all cores, so even a range spanning centuries never ends up in a single array or task.
    """
    chunk_start = F.col("_chunk_start")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    extra_starts = F.explode(
        F.sequence(first + _RANGE_CHUNK_SIZE, last, F.lit(_RANGE_CHUNK_SIZE))
    )
    extra_chunks_df = df.filter(last - first >= _RANGE_CHUNK_SIZE).withColumn(
        "_chunk_start", extra_starts
    )
    chunks_df = df.withColumn("_chunk_start", first).union(
        extra_chunks_df.repartition(parallelism)
    )
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (_RANGE_CHUNK_SIZE - 1), last)
    )
    return chunks_df.withColumn(output_col, F.explode(chunk_values)).drop(
        "_chunk_start"
    )
