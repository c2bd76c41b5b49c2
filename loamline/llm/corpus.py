"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.scratch import materialize_with_join_hint


def to_utf8_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and UTF-8 encoded ``text`` to avoid conflicts with other columns."""
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``rejected``, leaving the rest unchanged.

    The rejecting operator only carries ids. If they are few enough to broadcast, no text is
    shuffled.
    """
    ids = materialize_with_join_hint(rejected.select("doc_id"))
    return drop_null_ids(docs).join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def deterministic_uniform(key: str, *fallback_columns: str) -> Column:
    """Hash ``key`` to a uniform value in [0, 1) that is stable across retries.

    Rows with a null key hash ``fallback_columns`` instead, since they would otherwise all get 0.
    """
    fallbacks = (F.when(F.isnull(key), F.col(name)) for name in fallback_columns)
    return F.shiftrightunsigned(F.xxhash64(key, *fallbacks), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, population_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows out of up to ``population_size``, by ``key``.

    The sample is independent of partitioning. Tasks filter out nearly all other rows first, so
    their combined output does not grow with the number of tasks.
    """
    uniform = deterministic_uniform(key, *df.columns)
    candidates = df.filter(
        uniform * population_size <= 1.2 * sample_size + 32
    ).distinct()
    return candidates.orderBy(uniform, *df.columns).limit(sample_size)
