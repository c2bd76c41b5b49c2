"""Extract the main article from the non-boilerplate blocks of a page."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from loamline.llm.dom import HEADING_TAGS, PROSE_TAGS, TEXT, Node

# Weight multipliers for text in an article element and for text in a headline's container.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 8, 3


def select_article_blocks(
    nodes: Sequence[Node], content: Mapping[int, float]
) -> list[int]:
    """Return the article's block indices in page order, given candidate weights in ``content``.

    The search descends into the container with most of the content and prunes its siblings. It
    stops at an article element, next to a headline, or at a body made of several similar parts. A
    headline above the body is kept, along with the prose that follows it.
    """
    tree = _ContentTree(nodes, content)
    dropped, current = [False] * len(nodes), 0
    while parts := tree.body_within(current):
        for child in tree.left_behind(current, parts):
            dropped[child] = True
        current = parts[0]
        if len(parts) > 1:
            break
    for index, node in enumerate(nodes):
        dropped[index] |= dropped[node.parent]
    if tree.headlines and all(dropped[index] for index in tree.headlines):
        for index in tree.opening_before(current):
            dropped[index] = False
    return [index for index in content if not dropped[index]]


class _ContentTree:
    """The DOM elements that contain content, with a content weight for each subtree."""

    def __init__(self, nodes: Sequence[Node], content: Mapping[int, float]):
        self._nodes = nodes
        self._tags = {index: nodes[nodes[index].parent].tag for index in content}
        self.headlines = self._blocks_in("h1") or self._blocks_in("h2")[:1]
        self._headed = {self._container_of(index) for index in self.headlines}
        self._with_headline = self._ancestors_of(self.headlines)
        self._with_article = self._ancestors_of(self._trusted_article_blocks())

        self._children: list[list[int]] = [[] for _ in nodes]
        self._chars = [content.get(index, 0.0) for index in range(len(nodes))]
        self._weights = [
            chars * _ARTICLE_WEIGHT if index in self._with_article else chars
            for index, chars in enumerate(self._chars)
        ]
        self._add_up()

    def body_within(self, parent: int) -> list[int]:
        """Return the top-weighted child and similar siblings if they hold most of the weight."""
        if not self._children[parent] or self._nodes[parent].in_article:
            return []
        top_child = max(self._children[parent], key=self._weights.__getitem__)
        signature = self._kind(top_child)
        parts = [
            child for child in self._children[parent] if self._kind(child) == signature
        ]
        has_majority = (
            2 * sum(self._weights[part] for part in parts) > self._weights[parent]
        )
        return parts if has_majority and not self._is_prose(top_child) else []

    def left_behind(self, parent: int, parts: list[int]) -> set[int]:
        """Return the siblings to prune. Prose is kept unless ``parts`` form a complete article."""
        siblings = set(self._children[parent]).difference(parts)
        prose = set(filter(self._is_prose, siblings))
        body_chars, prose_chars = (
            sum(self._chars[i] for i in group) for group in (parts, prose)
        )
        has_headline = not self._with_headline.isdisjoint(parts)
        is_complete = (
            not self._with_article.isdisjoint(parts)
            or has_headline
            and body_chars > prose_chars
        )
        return siblings if is_complete else siblings - prose

    def opening_before(self, body: int) -> list[int]:
        """Return the last headline before ``body`` and its lead text, else the first headline."""
        headline = max(
            (i for i in self.headlines if i < body), default=self.headlines[0]
        )
        following = (i for i in self._blocks_in(*PROSE_TAGS) if headline < i < body)
        container = self._container_of(headline)
        return [headline, *(i for i in following if self._container_of(i) == container)]

    def _trusted_article_blocks(self) -> list[int]:
        """Return the blocks in article elements, unless they appear to be user comments.

        They count as comments if none is a heading and a headline has its own sibling paragraphs.
        """
        article_blocks = [
            index for index in self._tags if self._nodes[index].in_article
        ]
        if any(self._tags[index] in HEADING_TAGS for index in article_blocks):
            return article_blocks
        has_body_text = any(
            self._container_of(i) in self._headed for i in self._blocks_in("p")
        )
        return [] if has_body_text else article_blocks

    def _add_up(self) -> None:
        """Aggregate weights and character counts bottom-up and build the child lists.

        Weights of similar sibling containers are divided by the square root of their count,
        because a long list is likely to be a comment section.
        """
        records = (
            node for node in self._nodes if " " in node.label or node.label == "article"
        )
        sibling_counts = Counter(
            (node.parent, node.label, node.digest) for node in records
        )
        for index in range(len(self._nodes) - 1, 0, -1):
            if index in self._tags or self._children[index]:
                node = self._nodes[index]
                if index in self._headed:
                    self._weights[index] *= _HEADLINE_WEIGHT
                elif not self._is_prose(index):
                    num_similar = sibling_counts[node.parent, node.label, node.digest]
                    self._weights[index] /= max(num_similar, 1) ** 0.5
                self._weights[node.parent] += self._weights[index]
                self._chars[node.parent] += self._chars[index]
                self._children[node.parent].append(index)
        for children in self._children:
            children.reverse()

    def _kind(self, index: int) -> tuple:
        """Return the structural signature used to group siblings into one article body."""
        node = self._nodes[index]
        has_headline = index in self._with_headline
        if node.tag == "section":
            return (node.label,)
        if node.tag == "article":
            return node.label, has_headline
        if " " in node.label:
            return node.label, node.digest
        child_labels = {self._nodes[child].label for child in self._children[index]}
        return node.label, has_headline, child_labels

    def _blocks_in(self, *tags: str) -> list[int]:
        return [index for index, tag in self._tags.items() if tag in tags]

    def _container_of(self, block: int) -> int:
        return self._nodes[self._nodes[block].parent].parent

    def _ancestors_of(self, blocks: Sequence[int]) -> set[int]:
        ancestors: set[int] = set()
        for index in blocks:
            while index not in ancestors:
                ancestors.add(index)
                index = self._nodes[index].parent
        return ancestors

    def _is_prose(self, index: int) -> bool:
        return self._nodes[index].label == TEXT or self._nodes[index].tag in PROSE_TAGS
