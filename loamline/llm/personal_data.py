"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

Regular expressions find candidate spans, checksums validate them, and context words adjust their
scores. All operations are per row, so there is no shuffle and streaming DataFrames are supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm.recognizers import RECOGNIZERS, PiiRecognizer

SUPPORT, OPPOSITION = 0.3, 0.25
CHARS_BEFORE, CHARS_AFTER = 48, 24

_SPANS_TYPE = "array<struct<start:int,priority:int,end:int,kind:string,score:double>>"
_PAGE_CHARS, _SCAN_BLOCK = 256, 128


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full ``text``.

    A span has ``start`` and an exclusive ``end`` in code points, ``kind``, ``score`` and
    ``priority`` (its recognizer's index). Spans are sorted by start, then priority; different kinds
    may overlap. Null or empty text has no spans. Duplicate rows and rows with a null id are
    processed as usual, other columns are ignored, and empty input produces empty output.
    """
    spans = detect_spans(F.col("text").cast("string"), recognizers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged into the first span's placeholder. An ``n_chars`` column is updated
    when the text changes. Rows without spans, including those with null text, are left unchanged.
    """
    text = F.col("text").cast("string")
    temp_col = f"masked_{uuid.uuid4().hex}"
    masked_text = _evaluate_once(
        detect_spans(text, recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
    )
    updates = {"text": F.coalesce(temp_col, text)}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.coalesce(F.length(temp_col), "n_chars")
    return docs.withColumn(temp_col, masked_text).withColumns(updates).drop(temp_col)


def detect_spans(
    text: Column, recognizers: Sequence[PiiRecognizer], min_score: float
) -> Column:
    """Return a sorted array of the PII spans in ``text`` that score at least ``min_score``."""
    all_candidates = F.array(
        *(_find_candidates(text, recognizer) for recognizer in recognizers)
    )

    def score_and_filter(chunks: Column) -> Column:
        spans_by_kind = F.transform(
            all_candidates,
            lambda candidates, priority: _matches_to_spans(
                candidates, priority, chunks
            ),
        )
        spans = F.flatten(F.array_compact(spans_by_kind))
        return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    prefilter_chars = "".join(
        dict.fromkeys(recognizer.marks for recognizer in recognizers)
    )
    detected_spans = F.when(
        text.rlike(f"[{prefilter_chars}]"),
        _evaluate_once(_chunk_text(text), score_and_filter),
    )
    return detected_spans.otherwise(F.array().cast(_SPANS_TYPE))


def _find_candidates(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return a struct describing a recognizer's matches and the gaps around them; null if none."""

    def build_candidates(matches: Column) -> Column:
        validate = recognizer.confirm or (lambda match: F.lit(True))
        candidates = F.struct(
            F.transform(matches, lambda match: F.length(match)).alias("lengths"),
            F.transform(
                F.split(text, recognizer.pattern), lambda gap: F.length(gap)
            ).alias("gaps"),
            F.transform(matches, validate).alias("confirmed"),
            *(
                F.lit(getattr(recognizer, name)).alias(name)
                for name in ("kind", "score", "supporting", "opposing")
            ),
        )
        return F.when(F.size(matches) > 0, candidates)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_candidates
    )


def _matches_to_spans(candidates: Column, priority: Column, chunks: Column) -> Column:
    """Build scored spans. Spark does not expose match offsets, so sum the match and gap lengths."""

    def build_span(prev_end: Column, index: Column) -> Column:
        start = prev_end + candidates["gaps"][index]
        end = start + candidates["lengths"][index]
        left_context = _chunked_substring(
            chunks, F.greatest(start - CHARS_BEFORE, F.lit(0)), start
        )
        context = F.lower(
            F.concat_ws(
                " ", left_context, _chunked_substring(chunks, end, end + CHARS_AFTER)
            )
        )
        context_words = F.regexp_extract_all(context, F.lit(r"\p{L}+"), 0)
        has_supporting, has_opposing = (
            F.arrays_overlap(context_words, F.split(candidates[name], " ")).cast("int")
            for name in ("supporting", "opposing")
        )
        score = F.least(
            candidates["score"] + SUPPORT * has_supporting - OPPOSITION * has_opposing,
            F.lit(1.0),
        )
        fields = {
            "start": start,
            "priority": priority,
            "end": end,
            "kind": candidates["kind"],
            "score": F.round(score, 2),
        }
        span = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(candidates["confirmed"][index], span)

    strides = F.transform(
        candidates["lengths"], lambda length, index: candidates["gaps"][index] + length
    )
    return F.transform(_exclusive_scan(strides, lambda acc, x: acc + x), build_span)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(chunks: Column) -> Column:
        def mask_segment(prev_end: Column, index: Column) -> Column:
            span = spans[index]
            placeholder = F.format_string("<%S>", span["kind"])
            prefix = _chunked_substring(chunks, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, placeholder))

        segments = F.transform(_exclusive_scan(spans["end"], F.greatest), mask_segment)
        return F.concat(
            F.array_join(segments, ""), F.substr(text, F.array_max(spans["end"]) + 1)
        )

    return _evaluate_once(_chunk_text(text), build_masked_text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _chunk_text(text: Column) -> Column:
    """Split text into fixed-size chunks so substring lookups need not scan from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk = (start / _PAGE_CHARS).cast("int")
    num_full_chunks = ((end - start) / _PAGE_CHARS).cast("int")
    joined_chunks = F.array_join(
        F.slice(chunks, first_chunk + 1, num_full_chunks + 2), ""
    )
    return F.substring(joined_chunks, start % _PAGE_CHARS + 1, end - start)


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of ``values`` using ``combine``, starting from 0.

    Appending copies the array, so scan in blocks and then apply a scan of the block totals.
    """

    def scan(items: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(F.lit(0)), accumulate)

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.array_size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        prefixes = F.slice(block, 1, F.size(block) - 1)
        return F.transform(prefixes, lambda value: combine(carry, value))

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return _evaluate_once(_evaluate_once(values, scan_blocks), merge_blocks)
