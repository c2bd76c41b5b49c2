"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents whose fingerprints are within a small Hamming distance share an edge, and each connected
component forms a group. Fingerprints are deduplicated first, so exact copies add no search cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import drop_null_ids, texts, to_utf8_bytes, exclude_documents
from loamline.llm.pigeonhole import CODE_BITS, find_hamming_edges
from loamline.llm.tasks import Batches, map_batches
from loamline.operators.components import connected_components
from loamline.operators.relational import null_safe_join, hint_shuffle_join
from loamline.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_join_hint,
)

SEED = 42

_SHINGLES_PER_BATCH = 2**16 - 1
_FINGERPRINTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint``, ``component_id`` and ``row_count``.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``. Null or blank text has fingerprint 0 and is matched like any other. Rows with
    a null id are dropped. Rows that share an id count as one document and use their smallest
    fingerprint. Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = map_batches(
        texts(drop_null_ids(docs)),
        _fingerprint_batches,
        _FINGERPRINTS_SCHEMA,
        size=shingle_words,
    )
    fingerprints = materialize(
        fingerprints.groupBy("doc_id").agg(
            F.min("fingerprint").alias("fingerprint"), F.count("*").alias("row_count")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("value")).agg(
            F.min("doc_id").alias("id"), F.count("*").alias("documents")
        )
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("id", "value"), max_distance, num_partitions
    )
    components = hint_shuffle_join(
        connected_components(edges).withColumnRenamed("node", "id")
    )
    duplicate_roots = (
        distinct_fingerprints.join(components, "id", "left")
        .filter(F.col("root").isNotNull() | (F.col("documents") > 1))
        .select(
            F.col("value").alias("fingerprint"), F.coalesce("root", "id").alias("root")
        )
    )
    return null_safe_join(
        fingerprints,
        materialize_with_join_hint(duplicate_roots),
        ["fingerprint"],
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("root", "doc_id").alias("component_id"),
        "row_count",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id are dropped. Ties on id are broken by keeping the text that sorts first.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("row_count") > 1
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates, metrics = materialize_with_metrics(
        groups.filter(~is_canonical | has_duplicate_id),
        repeated=F.count_if(is_canonical),
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not metrics["repeated"]:
        return unique_docs
    tied_ids = materialize_with_join_hint(
        duplicates.filter(is_canonical).select("doc_id")
    )
    tied_groups = docs.join(
        tied_ids, docs["doc_id"] == tied_ids["doc_id"], "left_semi"
    ).groupBy("doc_id")
    deduplicated_rows = tied_groups.agg(
        F.min_by(F.struct("*"), to_utf8_bytes("text")).alias("row")
    )
    return unique_docs.union(deduplicated_rows.select("row.*"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(CODE_BITS, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, CODE_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _fingerprint_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [compute_simhash(text.as_py(), size) for text in batch["text"]]
        yield pa.record_batch([batch["doc_id"], fingerprints], _FINGERPRINTS_SCHEMA)
