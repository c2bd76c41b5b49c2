"""Bloom filter pre-filtering, so that only rows that may have a match are shuffled.

The filter has no false negatives, and candidate rows are compared exactly, so it cannot change a
result. Its size is bounded, so the false positive rate grows with the number of keys. Input tables
are read more than once and must return the same rows each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.operators.relational import (
    keep_first_per_key,
    null_safe_join,
    hint_shuffle_join,
)
from loamline.scratch import materialize, materialize_and_check_broadcast

# Below this row count, shuffling is faster than building a Bloom filter.
MIN_ROWS = 100_000

# The filter is sized in 64-bit words, from either the number of keys or the rows scanned.
KEYS_PER_WORD = 6
ROWS_PER_WORD = 128
MAX_WORDS = 2**21

HASHES_PER_TASK = 2_000_000

_SAMPLED_ROWS, _HOT_COPIES = 10_000, 10
_DIGEST = "_digest"
_WORD = "_word"
_BITS = "_bits"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over values of ``key``. Without ``words``, every row is a possible match."""

    key: Sequence[str]
    words: DataFrame | None = None
    size: int = 0

    @classmethod
    def of_keys(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter containing every key in ``rows``."""
        return cls._of_digests(
            rows.select(_digest(key)), key, rows.count() // KEYS_PER_WORD
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter containing the duplicate keys in ``rows``."""
        return cls._of_groups(rows.select(_digest(key)), key, F.count("*") > 1)

    @classmethod
    def of_shared(
        cls, left: DataFrame, right: DataFrame, key: Sequence[str]
    ) -> BloomFilter:
        """Build a filter containing the keys present in both tables."""
        if not _key_types_match(left, right, key):
            return cls(key)
        digests_df = left.select(_digest(key), F.lit(True).alias("_left")).union(
            right.select(_digest(key), F.lit(False))
        )
        return cls._of_groups(digests_df, key, F.min("_left") != F.max("_left"))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into definite non-matches and possible matches."""
        if self.words is None:
            return rows.filter(F.lit(False)), rows
        digest = _digest(self.key)
        joined_df = rows.join(
            F.broadcast(self.words), digest % self.size == F.col(_WORD), "left"
        )
        might_match = F.zeroifnull(_BITS).bitwiseAND(_bit_mask(digest)) == _bit_mask(
            digest
        )
        return joined_df.filter(~might_match).drop(_WORD, _BITS), joined_df.filter(
            might_match
        ).drop(_WORD, _BITS)

    @classmethod
    def _of_groups(
        cls, digests_df: DataFrame, key: Sequence[str], wanted: Column
    ) -> BloomFilter:
        """Build a filter from the digests whose rows satisfy the aggregate predicate ``wanted``.

        Nearly all digests are distinct, so aggregating before the shuffle would only spill. To
        avoid skew, the few that are frequent in a sample are added without checking the predicate.
        """
        if digests_df.isStreaming or (row_count := digests_df.count()) <= MIN_ROWS:
            return cls(key)
        spark = digests_df.sparkSession
        sample_counts_df = (
            digests_df.sample(min(1.0, _SAMPLED_ROWS / row_count), seed=0)
            .groupBy(_DIGEST)
            .count()
        )
        hot_digests = [
            row[0]
            for row in sample_counts_df.filter(F.col("count") >= _HOT_COPIES).collect()
        ]
        num_partitions = max(
            spark.sparkContext.defaultParallelism, row_count // HASHES_PER_TASK
        )
        selected_df = (
            digests_df.filter(~F.col(_DIGEST).isin(hot_digests))
            .repartition(num_partitions, _DIGEST)
            .groupBy(_DIGEST)
            .agg(wanted.alias("_wanted"))
            .filter("_wanted")
            .select(_DIGEST)
            .union(spark.tvf.explode(F.lit(hot_digests).cast("array<long>")))
        )
        return cls._of_digests(selected_df, key, row_count // ROWS_PER_WORD)

    @classmethod
    def _of_digests(
        cls, digests_df: DataFrame, key: Sequence[str], words: int
    ) -> BloomFilter:
        digest = F.col(_DIGEST)
        size = min(words + 1, MAX_WORDS)
        by_word = digests_df.groupBy((digest % size).alias(_WORD))
        return cls(
            key,
            materialize(by_word.agg(F.bit_or(_bit_mask(digest)).alias(_BITS))),
            size,
        )


def deduplicate_with_bloom_filter(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like :func:`keep_first_per_key`, but shuffle only the possible duplicates."""
    unique_df, candidates_df = BloomFilter.of_repeats(rows, key).split(rows)
    if count_as:
        unique_df = unique_df.withColumn(count_as, F.lit(1).cast("long"))
    return unique_df.unionByName(
        keep_first_per_key(candidates_df, key, order, count_as)
    )


def join_with_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` :func:`null_safe_join` where few rows match.

    If ``lookup_df`` is too large to broadcast, only the ``rows`` that may match are shuffled.
    """
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return null_safe_join(rows, F.broadcast(lookup_df), key, how)
    bloom_filter = (
        BloomFilter.of_keys(lookup_df, key)
        if _key_types_match(rows, lookup_df, key)
        else BloomFilter(key)
    )
    unmatched_df, candidates_df = bloom_filter.split(rows)
    joined_df = null_safe_join(candidates_df, hint_shuffle_join(lookup_df), key, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _digest(key: Sequence[str]) -> Column:
    """Return a 40-bit key hash. The filter needs no more bits, and they would not compress."""
    return F.shiftrightunsigned(F.xxhash64(*key), 24).alias(_DIGEST)


def _bit_mask(digest: Column) -> Column:
    """Return the mask of the three bits that ``digest`` sets in its word."""
    bit_positions = (
        (F.shiftright(digest, shift) % 64).cast("int") for shift in (22, 28, 34)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _key_types_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the key types match, which is required for equal keys to hash equally."""
    return left.select(*key).dtypes == right.select(*key).dtypes
