"""Detect exact and edited copies of benchmark items in training documents.

Rare word n-grams from the items serve as seeds. When a seed occurs in a document, the surrounding
passage is aligned with the item word by word (Smith and Waterman, 1981), which tolerates
substitutions, insertions and deletions.

An n-gram's rarity is estimated from the corpus frequencies of its individual words. The n-gram's
own frequency would be misleading, because it is highest for the most heavily leaked item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm.corpus import drop_null_ids, texts, to_utf8_bytes, exclude_documents
from loamline.llm.tasks import Batches, decode_utf8, map_batches, iter_text_chunks
from loamline.llm.words import BloomFilter, TokenizedTexts
from loamline.operators.relational import null_safe_join, hint_shuffle_join
from loamline.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_join_hint,
)

MATCH, MISMATCH, GAP = 2, -1, -1

# Each Bloom filter is 8 MB regardless of benchmark size. False positives only add join input rows.
_BLOOM_FILTER_CELLS = 2**20

# Smooth word counts as if this many additional words had each been seen once.
_UNSEEN_WORDS = 2**16

# Any number of items can share a passage, so a document's candidates are split across rows.
_CANDIDATES_PER_ROW = 256

_ITEMS_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.list_(pa.int64()),
        "grams": pa.list_(pa.int64()),
    }
)
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
_SEED_HITS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "gram": pa.int64(), "position": pa.int64()}
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for seed selection and contamination detection.

    Any n-gram of ``seed_words`` words with a surprisal of at least ``seed_bits`` is a seed, however
    many items share it. Each item's ``min_seeds`` rarest n-grams are also seeds, unless the whole
    item is too short or too common to qualify as one. To stop shared phrases from displacing
    distinctive ones, so are its ``min_seeds`` rarest among those in at most ``seed_items`` items.

    A match must score at least as high as an exact copy of a ``min_similarity`` fraction of the
    item. That length is at least ``min_words`` (or the whole item, if shorter) and at most
    ``sure_words``.
    """

    seed_words: int = 3
    seed_bits: float = 26
    seed_items: int = 8
    min_seeds: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def required_score(self, item_length: int) -> float:
        """Return the minimum alignment score to match an item of ``item_length`` words."""
        required_words = min(self.min_similarity * item_length, self.sure_words)
        return MATCH * max(required_words, min(self.min_words, item_length))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the best alignment's ``similarity`` (1 for a full copy),
    and its ``start`` and exclusive ``end`` as code point offsets in the document. Ties go to the
    first alignment. Texts are never truncated. Null and empty texts match nothing, documents with a
    null id are skipped, and items with a null id are still reported. Duplicate rows on either side
    are reported once. Other columns are ignored, and an empty input gives an empty result.
    """
    doc_texts = texts(drop_null_ids(docs))
    size = criteria.seed_words
    items = benchmark.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    items = map_batches(items, _tokenize_items, _ITEMS_SCHEMA, size=size)
    items = materialize(items.withColumn("item", F.xxhash64("words")))
    seeds = materialize_with_join_hint(_select_seeds(items, doc_texts, criteria))

    seed_filter = _broadcast_bloom_filter(seeds.select("gram"))
    hits = map_batches(
        doc_texts, _find_seed_hits, _SEED_HITS_SCHEMA, wanted=seed_filter, size=size
    )
    band = F.floor((F.col("position") - F.col("place")) / F.col("item_words"))
    passages = hits.join(seeds, "gram").groupBy("doc_id", "item")
    passages = passages.agg(F.sort_array(F.collect_set(band)).alias("bands"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("item", "item_id")
    )
    candidates = (
        passages.join(materialize_with_join_hint(items.drop("grams")), "item")
        .withColumn("part", F.ceil(row_number / _CANDIDATES_PER_ROW))
        .groupBy("doc_id", "part")
        .agg(F.collect_set(F.struct("item_id", "words", "bands")).alias("suspects"))
        .drop("part")
    )
    candidate_docs = doc_texts.join(materialize_with_join_hint(candidates), "doc_id")
    return map_batches(
        candidate_docs, _align_candidates, _CONTAMINATION_SCHEMA, criteria=criteria
    ).distinct()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or flagged as contaminated, leaving the rest unchanged."""
    return exclude_documents(docs, find_contamination(docs, benchmark, criteria))


def smith_waterman(item: np.ndarray, passages: np.ndarray) -> tuple[int, int, int, int]:
    """Return (score, row, start, end) of the best local alignment of ``item`` with any passage.

    Each cell packs its score into the high digits and its alignment start into the low digits, so
    no traceback is needed. Gaps along a row are resolved with a single cumulative maximum.
    """
    columns = np.arange(passages.shape[1] + 1)
    radix = len(columns)
    gap_penalties = GAP * radix * columns
    cells = np.tile(columns, (len(passages), 1))
    best = cells.copy()
    for word in item:
        diagonal = cells[:, :-1] + np.where(
            passages == word, MATCH * radix, MISMATCH * radix
        )
        cells = np.maximum(cells + GAP * radix, columns)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    row, end = divmod(int((best // radix).argmax()), radix)
    score, start = divmod(int(best[row, end]), radix)
    return score, row, start, end


def _select_seeds(
    items: DataFrame, doc_texts: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    word_filter = _broadcast_bloom_filter(items.select(F.explode("words")))
    counts = map_batches(
        doc_texts.select("text"), _count_words, _WORD_COUNTS_SCHEMA, wanted=word_filter
    )
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts, metrics = materialize_with_metrics(
        counts, words=F.zeroifnull(F.sum("count"))
    )

    tokens = items.dropDuplicates(["item"]).select(
        "item",
        F.size("words").alias("item_words"),
        F.posexplode(F.arrays_zip("words", "grams")).alias("place", "at"),
    )
    tokens = tokens.withColumns({"word": F.col("at.words"), "gram": F.col("at.grams")})
    surprisal = F.log2((metrics["words"] + _UNSEEN_WORDS) / (F.zeroifnull("count") + 1))
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(0, criteria.seed_words - 1)
    ngrams = null_safe_join(tokens, hint_shuffle_join(counts), ["word"], "left").select(
        "item",
        "item_words",
        "place",
        "gram",
        F.sum(surprisal).over(ngram_window).alias("bits"),
        F.sum(surprisal).over(item_window).alias("item_bits"),
    )
    common_ngrams = (
        items.select("item", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count_distinct("item").alias("sharing"))
        .filter(F.col("sharing") > criteria.seed_items)
    )
    rank = F.least(
        F.row_number().over(item_window.orderBy(F.desc("bits"), "place")),
        F.row_number().over(item_window.orderBy("sharing", F.desc("bits"), "place")),
    )
    is_rare = F.col("bits") >= criteria.seed_bits
    return (
        ngrams.filter(
            F.col("gram").isNotNull() & (F.col("item_bits") >= criteria.seed_bits)
        )
        .join(materialize_with_join_hint(common_ngrams), "gram", "left")
        .withColumn("rank", rank)
        .filter(is_rare | (F.col("rank") <= criteria.min_seeds))
        .select("gram", "item", "item_words", "place")
    )


def _broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of ``hashes``, built in Spark so only its bitmap is collected."""
    cell_index = F.expr(f"shiftright(hash, 6) & {_BLOOM_FILTER_CELLS - 1}")
    bits = F.expr("bit_or(shiftleft(1L, int(hash & 63)))")
    indices, values = (
        hashes.toDF("hash").groupBy(cell_index).agg(bits).toArrow().columns
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[indices.to_numpy()] = values.to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(BloomFilter(cells))


def _tokenize_items(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(decode_utf8(chunk["text"]))
        ngrams, is_complete = words.grams(size)
        offsets = words.borders.astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (words.hashes, pa.array(ngrams, mask=~is_complete))
        )
        yield pa.record_batch([chunk["item_id"], *list_arrays], _ITEMS_SCHEMA)


def _count_words(batches: Batches, wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the ``wanted`` Bloom filter; total the rest under a null key."""
    for chunk in iter_text_chunks(batches):
        hashes = TokenizedTexts.of(decode_utf8(chunk["text"])).hashes
        words, counts = np.unique(
            hashes[wanted.value.passes(hashes)], return_counts=True
        )
        yield pa.record_batch([words, counts], _WORD_COUNTS_SCHEMA)
        yield pa.record_batch(
            [[None], [len(hashes) - counts.sum()]], _WORD_COUNTS_SCHEMA
        )


def _find_seed_hits(
    batches: Batches, wanted: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts.of(decode_utf8(chunk["text"]))
        ngrams, is_complete = words.grams(size)
        hits = np.flatnonzero(is_complete & wanted.value.passes(ngrams))
        rows = words.text_of(hits)
        positions = hits - words.borders[rows]
        yield pa.record_batch(
            [chunk["doc_id"].take(rows), ngrams[hits], positions], _SEED_HITS_SCHEMA
        )


def _align_candidates(
    batches: Batches, criteria: ContaminationCriteria
) -> Iterator[pa.RecordBatch]:
    """Align each document with its candidate items and yield matches that meet ``criteria``.

    A band is an item-length range of word positions containing the item start implied by a seed
    hit. Items that differ only in words absent from the document share one cached alignment.
    """

    def find_matches(
        doc_id: int, text: str, candidates: pa.ListScalar
    ) -> Iterator[tuple]:
        words = TokenizedTexts.of([text])
        padded = np.r_[0, words.hashes, 0]
        alignment_cache = {}
        for candidate in candidates:
            item, bands = (
                candidate[name].values.to_numpy() for name in ("words", "bands")
            )
            positions = (bands[:, None] - 1) * len(item) + np.arange(4 * len(item))
            passages = padded.take(positions + 1, mode="clip")
            is_present = np.isin(item, passages)
            min_score = criteria.required_score(len(item))
            if MATCH * is_present.sum() < min_score:
                continue
            cache_key = np.where(is_present, item, 0).tobytes(), bands.tobytes()
            if cache_key not in alignment_cache:
                alignment_cache[cache_key] = smith_waterman(item, passages)
            score, row, start, end = alignment_cache[cache_key]
            if score >= min_score:
                span = (
                    words.starts[positions[row, start]],
                    words.ends[positions[row, end - 1]],
                )
                yield doc_id, candidate["item_id"].as_py(), score / (
                    MATCH * len(item)
                ), *span

    for chunk in iter_text_chunks(batches):
        documents = zip(
            chunk["doc_id"].to_pylist(), decode_utf8(chunk["text"]), chunk["suspects"]
        )
        if matches := [
            match for document in documents for match in find_matches(*document)
        ]:
            yield pa.record_batch([*map(list, zip(*matches))], _CONTAMINATION_SCHEMA)
