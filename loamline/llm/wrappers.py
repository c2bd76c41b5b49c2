"""Extract the main text of web pages using per-host wrapper induction.

Each distinct page is aligned with its host's most common layout, which assigns its text blocks to
slots. Text that is constant or recurs frequently in a slot is treated as template. Slots that vary
are content, and the article is the region holding most of their text. Ads and comments can vary
too, so markup that identifies such boilerplate is also taken into account.

Pages are parsed once and aligned within their partitions. Only counts are aggregated by host, so
the job tolerates host skew. Every slot is classified, however few pages contain it. A page is
joined only to the slots of its own layout, so its wrapper does not grow with the size of the host.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm import dom
from loamline.llm.articles import select_article_blocks
from loamline.llm.corpus import to_utf8_bytes
from loamline.llm.dom import TEXT, Node
from loamline.llm.tasks import Batches, decode_utf8, map_batches, iter_text_chunks
from loamline.llm.tree_matching import compute_shapes, assign_slots, get_text_slots
from loamline.llm.urls import extract_host
from loamline.operators.relational import null_safe_join
from loamline.scratch import materialize, materialize_with_join_hint

# Minimum pages for text inside an article to count as template, since two articles can share a
# line by chance.
_MIN_PAGES_IN_ARTICLE = 3

# A slot is rotating boilerplate if its texts recur at least this many times as often as those of
# the slot with the most varying text.
_ROTATION_FACTOR = 3

_PARSED_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "shape": pa.string(),
        "nodes": pa.string(),
        "text": pa.binary(),
    }
)
_SLOT_TEXTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "slot": pa.int64(),
        "digest": pa.int64(),
        "chars": pa.int64(),
        "opens_slot": pa.bool_(),
    }
)
_LAYOUT_SLOTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "layout_pages": pa.int64(),
        "slot": pa.int64(),
    }
)
_EXTRACTED_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


class SlotStats(NamedTuple):
    """A slot's distinct page count, constant text digests and mean length of varying text.

    ``layout_varying_chars`` is the amount of varying text in the most common layout containing the
    slot. A ``rotating`` slot cycles through a small set of texts, such as ads or notices.
    """

    pages: int = 1
    constants: frozenset[int] = frozenset()
    varying_chars: float = 0
    layout_varying_chars: float = 0
    rotating: bool = False


def extract_main_text(pages: DataFrame, template_threshold: float = 0.9) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Text counts as template if it appears on at least two pages and on at least a
    ``template_threshold`` fraction of the pages with its slot. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a space. Pages are never truncated, and null
    or empty HTML yields empty text. A page that has no host, or is the only page on its host, is
    extracted from its own structure alone. Duplicate pages count once towards a template. Duplicate
    rows and rows with a null ID are extracted normally, extra columns are ignored, and empty input
    produces empty output.
    """
    url = F.col("url").cast("string")
    raw_pages = pages.select(
        F.col("page_id").cast("long"),
        url,
        extract_host(url).alias("host"),
        to_utf8_bytes("html").alias("text"),
    )
    parsed = materialize(
        map_batches(raw_pages, _parse_pages, _PARSED_PAGES_SCHEMA), compression="zstd"
    )
    wrappers = _induce_wrappers(parsed.filter(F.col("host") != ""), template_threshold)
    with_layout = parsed.withColumn("layout", F.xxhash64("shape")).drop("shape")
    with_wrapper = null_safe_join(
        with_layout, materialize_with_join_hint(wrappers), ["host", "layout"], "left"
    )
    return map_batches(with_wrapper, _extract_articles, _EXTRACTED_TEXT_SCHEMA)


def _induce_wrappers(parsed: DataFrame, template_threshold: float) -> DataFrame:
    """Return ``model`` and ``wrapper`` as JSON for each layout of every multi-page host."""
    distinct_pages = materialize(
        parsed.select("host", "shape", "nodes").distinct(), compression="zstd"
    )
    layouts = materialize(
        distinct_pages.groupBy("host", "shape").count(), compression="zstd"
    )
    most_common_shape = F.min(F.struct(-F.col("count"), F.length("shape"), "shape"))[
        "shape"
    ]
    hosts = layouts.groupBy("host").agg(
        most_common_shape.alias("model"), F.sum("count").alias("pages")
    )
    hosts = materialize_with_join_hint(hosts.filter(F.col("pages") > 1))

    with_model = null_safe_join(distinct_pages, hosts, ["host"], "inner").select(
        "host", "nodes", "model"
    )
    slot_texts = map_batches(with_model, _emit_slot_texts, _SLOT_TEXTS_SCHEMA).groupBy(
        "host", "slot", "digest"
    )
    slot_texts = materialize(
        slot_texts.agg(
            F.count("*").alias("users"),
            F.sum("chars").alias("chars"),
            F.count_if("opens_slot").alias("openers"),
        )
    )
    layouts = null_safe_join(layouts, hosts, ["host"], "inner")
    layouts = layouts.select(
        "host", F.xxhash64("shape").alias("layout"), "count", "shape", "model"
    )
    slot_stats = _compute_slot_stats(slot_texts, template_threshold)
    layout_slots = null_safe_join(
        map_batches(layouts, _emit_layout_slots, _LAYOUT_SLOTS_SCHEMA),
        slot_stats,
        ["host", "slot"],
        "inner",
    )
    wrappers = _assemble_wrappers(materialize(layout_slots))
    return null_safe_join(
        layouts.drop("count", "shape"), wrappers, ["host", "layout"], "inner"
    )


def _compute_slot_stats(slot_texts: DataFrame, template_threshold: float) -> DataFrame:
    """Aggregate text statistics per host and slot over all pages that contain the slot."""
    page_counts = materialize_with_join_hint(
        slot_texts.groupBy("host", "slot").agg(F.sum("openers").alias("pages"))
    )
    is_constant = F.col("users") >= F.greatest(
        template_threshold * F.col("pages"), F.lit(2)
    )
    varying_chars = F.sum(F.when(~is_constant, F.col("chars")).otherwise(0)) / F.max(
        "pages"
    )
    return materialize_with_join_hint(
        null_safe_join(slot_texts, page_counts, ["host", "slot"], "inner")
        .groupBy("host", "slot")
        .agg(
            F.max("pages").alias("pages"),
            F.collect_list(F.when(is_constant, F.col("digest"))).alias("constants"),
            varying_chars.alias("varying_chars"),
            F.zeroifnull(F.avg(F.when(~is_constant, F.col("users")))).alias(
                "recurrence"
            ),
        )
    )


def _assemble_wrappers(layout_slots: DataFrame) -> DataFrame:
    """Build each layout's wrapper, comparing every slot with the most common layout containing it.

    This way a small site section is compared with itself, and a page that is missing its article
    is compared with pages that have one.
    """
    layouts = layout_slots.groupBy("host", "layout", "layout_pages").agg(
        F.collect_list("slot").alias("slots"),
        F.aggregate(
            F.sort_array(F.collect_list("varying_chars")), F.lit(0.0), add
        ).alias("chars"),
        F.max(F.struct("varying_chars", "recurrence"))["recurrence"].alias(
            "recurrence"
        ),
    )
    reference_stats = (
        layouts.withColumn("slot", F.explode("slots"))
        .groupBy("host", "slot")
        .agg(F.max(F.struct("layout_pages", "chars", "recurrence")).alias("usual"))
    )
    rotation_threshold = _ROTATION_FACTOR * F.greatest("usual.recurrence", F.lit(1))
    return materialize_with_join_hint(
        null_safe_join(
            layout_slots,
            materialize_with_join_hint(reference_stats),
            ["host", "slot"],
            "inner",
        )
        .withColumn("layout_varying_chars", F.col("usual.chars"))
        .withColumn("rotating", F.col("recurrence") >= rotation_threshold)
        .groupBy("host", "layout")
        .agg(
            F.to_json(F.collect_list(F.struct("slot", *SlotStats._fields))).alias(
                "wrapper"
            )
        )
    )


def _parse_pages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Parse HTML pages. Node texts are stored newline-delimited, as none contains a line break."""
    to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode
    for chunk in iter_text_chunks(batches):
        trees = [dom.parse_html(html) for html in decode_utf8(chunk["text"])]
        columns = [
            [to_json(compute_shapes(nodes)[0][0]) for nodes, _ in trees],
            [to_json(nodes) for nodes, _ in trees],
            ["\n".join(texts) for _, texts in trees],
        ]
        yield pa.record_batch(
            [*chunk.drop_columns("text"), *columns], _PARSED_PAGES_SCHEMA
        )


def _emit_slot_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit one row per page, slot and text digest, flagging each slot's first row on a page."""

    def iter_page_rows(host: str, nodes_json: str, model_json: str) -> Iterator[tuple]:
        nodes = _deserialize_nodes(nodes_json)
        char_counts = Counter()
        seen_slots = set()
        for node, slot in zip(nodes, assign_slots(nodes, model_json)):
            if node.label == TEXT and not node.furniture:
                char_counts[slot, node.digest] += node.chars
        for (slot, digest), total in char_counts.items():
            yield host, slot, digest, total, slot not in seen_slots
            seen_slots.add(slot)

    for chunk in (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    ):
        pages = zip(*chunk.to_pydict().values())
        if rows := [row for page in pages for row in iter_page_rows(*page)]:
            yield pa.record_batch([*map(list, zip(*rows))], _SLOT_TEXTS_SCHEMA)


def _emit_layout_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit one row per layout and text slot."""
    for chunk in (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    ):
        layouts = zip(*chunk.to_pydict().values())
        rows = [
            (*key, slot)
            for *key, shape, model in layouts
            for slot in get_text_slots(shape, model)
        ]
        if rows:
            yield pa.record_batch([*map(list, zip(*rows))], _LAYOUT_SLOTS_SCHEMA)


def _extract_articles(batches: Batches) -> Iterator[pa.RecordBatch]:
    def extract_article(
        text: str, nodes_json: str, model_json: str | None, wrapper_json: str | None
    ) -> str:
        nodes = _deserialize_nodes(nodes_json)
        texts = text.split("\n")
        slots = assign_slots(nodes, model_json) if model_json else range(len(nodes))
        weights = _compute_content_weights(
            nodes, slots, _deserialize_wrapper(wrapper_json)
        )
        return " ".join(texts[index] for index in select_article_blocks(nodes, weights))

    for chunk in iter_text_chunks(batches):
        json_columns = (
            chunk[name].to_pylist() for name in ("nodes", "model", "wrapper")
        )
        articles = [*map(extract_article, decode_utf8(chunk["text"]), *json_columns)]
        yield pa.record_batch(
            [chunk["page_id"], chunk["url"], articles], _EXTRACTED_TEXT_SCHEMA
        )


def _compute_content_weights(
    nodes: Sequence[Node], slots: Sequence[int], wrapper: dict[int, SlotStats]
) -> dict[int, float]:
    """Weight each non-template block by the average amount of varying text in its slot.

    If a layout has less varying text than its article has constant text, its pages are
    near-duplicates and the article is not treated as template.
    """
    blocks = [
        i for i, node in enumerate(nodes) if node.label == TEXT and not node.furniture
    ]
    stats = {i: wrapper.get(slots[i]) or SlotStats() for i in blocks}
    constant_blocks = {
        i
        for i in blocks
        if stats[i].layout_varying_chars and nodes[i].digest in stats[i].constants
    }
    article_constants = {i for i in constant_blocks if nodes[i].in_article}
    constant_chars = sum(nodes[i].chars for i in article_constants)
    constant_blocks -= {
        i
        for i in article_constants
        if stats[i].pages < _MIN_PAGES_IN_ARTICLE
        or constant_chars > stats[i].layout_varying_chars
    }
    template_blocks = constant_blocks | _find_rotating_boilerplate(
        nodes, [i for i in blocks if stats[i].rotating]
    )
    blocks = [i for i in blocks if i not in template_blocks]
    blocks_per_slot = Counter(slots[i] for i in blocks)
    return {
        i: stats[i].varying_chars / blocks_per_slot[slots[i]] or nodes[i].chars
        for i in blocks
    }


def _find_rotating_boilerplate(
    nodes: Sequence[Node], rotating_blocks: Sequence[int]
) -> set[int]:
    """Return the rotating blocks whose parent is a ``div`` or ``p``.

    Headings, list items and table cells repeat naturally, so they are excluded. A recurring ``h1``
    indicates duplicated articles, in which case no blocks are returned.
    """
    parent_tags = {index: nodes[nodes[index].parent].tag for index in rotating_blocks}
    if "h1" in parent_tags.values():
        return set()
    return {index for index, tag in parent_tags.items() if tag in ("div", "p")}


def _deserialize_nodes(nodes_json: str) -> list[Node]:
    return [*map(Node._make, json.loads(nodes_json))]


@lru_cache(maxsize=1024)
def _deserialize_wrapper(wrapper_json: str | None) -> dict[int, SlotStats]:
    slots = {slot.pop("slot"): slot for slot in json.loads(wrapper_json or "[]")}
    return {
        slot_id: SlotStats(**stats | {"constants": frozenset(stats["constants"])})
        for slot_id, stats in slots.items()
    }
