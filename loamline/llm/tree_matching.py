"""Align a page with its site's reference page using Simple Tree Matching (Yang, 1991).

Trees are compared as shapes, in which repeated siblings are collapsed. Pages that differ only in
their number of paragraphs or menu items therefore share a shape, so few alignments are computed.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

from loamline.llm.dom import PROSE_TAGS, TEXT, Node

# A nested tuple of the form (label, *child_shapes).
Shape = tuple

# Maximum number of same-shape sibling containers to distinguish by CSS class or position.
_DISTINCT_CONTAINERS = 8


def compute_shapes(nodes: Sequence[Node]) -> tuple[list[Shape], list[int]]:
    """Return each node's shape and its position within its parent's shape."""
    children: list[list[int]] = [[] for _ in nodes]
    shapes: list[Shape] = [()] * len(nodes)
    positions = [0] * len(nodes)
    for index in reversed(range(len(nodes))):
        shape = [nodes[index].label]
        positions_by_shape = {}
        for child in reversed(children[index]):
            node = nodes[child]
            positions_by_key = positions_by_shape.setdefault(shapes[child], {})
            is_anonymous = (
                node.label != TEXT
                and node.label not in PROSE_TAGS
                and " " not in node.label
            )
            dedup_key = child if is_anonymous else node.digest
            if (
                dedup_key not in positions_by_key
                and len(positions_by_key) < _DISTINCT_CONTAINERS
            ):
                positions_by_key[dedup_key] = len(shape)
                shape.append(shapes[child])
            positions[child] = positions_by_key.get(dedup_key) or max(
                positions_by_key.values()
            )
        shapes[index] = tuple(shape)
        children[nodes[index].parent].append(index)
    return shapes, positions


def assign_slots(nodes: Sequence[Node], model_json: str) -> list[int]:
    """Return a slot ID for each node. Nodes that align across pages share the same ID.

    ``model_json`` is the serialized reference shape. A node with no match in it gets an ID derived
    from its parent's slot and its own label, so optional parts of a layout also have slots.
    """
    shapes, positions = compute_shapes(nodes)
    slots = [0]
    matched_shapes = [_deserialize_shape(model_json)]
    alignments = {}
    for node, position in zip(nodes[1:], positions[1:]):
        parent_match = matched_shapes[node.parent]
        if node.parent not in alignments:
            alignments[node.parent] = (
                match_trees(shapes[node.parent], parent_match)[1]
                if parent_match
                else {}
            )
        model_position = alignments[node.parent].get(position)
        matched_shapes.append(parent_match[model_position] if model_position else None)
        slots.append(_hash_slot(slots[node.parent], model_position, node.label))
    return slots


def get_text_slots(shape_json: str, model_json: str) -> set[int]:
    """Return the slot IDs that :func:`assign_slots` gives the text nodes of pages of this shape."""

    def walk(shape: Shape, model_shape: Shape | None, slot: int) -> Iterator[int]:
        if shape[0] == TEXT:
            yield slot
        alignment = match_trees(shape, model_shape)[1] if model_shape else {}
        for position, child in enumerate(shape[1:], 1):
            model_position = alignment.get(position)
            model_child = model_shape[model_position] if model_position else None
            yield from walk(
                child, model_child, _hash_slot(slot, model_position, child[0])
            )

    return set(walk(_deserialize_shape(shape_json), _deserialize_shape(model_json), 0))


@lru_cache(maxsize=2**14)
def match_trees(left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
    """Return the size of the maximum ordered top-down matching and the matched child positions."""
    if left[0] != right[0]:
        return 0, {}
    if left == right:
        positions = range(1, len(left))
        return 1 + sum(match_trees(child, child)[0] for child in left[1:]), dict(
            zip(positions, positions)
        )
    scores = [[0] * len(right) for _ in left]
    for i in range(1, len(left)):
        for j in range(1, len(right)):
            subtree_score = (
                match_trees(left[i], right[j])[0] if left[i][0] == right[j][0] else 0
            )
            scores[i][j] = max(
                scores[i - 1][j], scores[i][j - 1], scores[i - 1][j - 1] + subtree_score
            )
    alignment = {}
    i = len(left) - 1
    j = len(right) - 1
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            alignment[i] = j
            i, j = i - 1, j - 1
    return 1 + scores[-1][-1], alignment


def _hash_slot(parent_slot: int, model_position: int | None, label: str) -> int:
    return zlib.crc32(f"{model_position} {label}".encode(), parent_slot)


@lru_cache(maxsize=1024)
def _deserialize_shape(shape_json: str) -> Shape:
    def to_tuple(shape: list) -> Shape:
        return (shape[0], *map(to_tuple, shape[1:]))

    return to_tuple(json.loads(shape_json))
