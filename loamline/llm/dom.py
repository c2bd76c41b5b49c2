"""Parse HTML into a tree of block-level elements with visible text blocks as leaves."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# Block-level elements, split into prose elements and structural containers.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu"
    " nav section summary table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS

# Void elements, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply share sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar".split()
)

# Tags and keywords that indicate a content section. A nested header belongs to that section.
_CONTENT_KEYWORDS = frozenset("article content entry main post section story".split())

# Classes like "has-sidebar" or "tag-cookies" describe a state or topic, not the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

# Link density for these elements is measured over the enclosing list or row.
_ITEM_TAGS = frozenset("li dt dd td th".split())

# Deeper nodes are reparented to stay at this depth, which bounds recursion over the tree.
_MAX_DEPTH = 60


class Node(NamedTuple):
    """An element or text block. Nodes are indexed in document order, with the root at 0.

    ``label`` is the tag followed by its class or id. For a text block, ``digest`` is a hash of
    the text and ``chars`` is the number of non-link characters. For an element, ``digest`` is a
    hash of its class attribute.
    """

    parent: int
    label: str
    furniture: bool
    in_article: bool
    digest: int
    chars: int

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]


def parse_html(html: str) -> tuple[list[Node], list[str]]:
    """Parse possibly malformed HTML into nodes and their texts (empty for elements)."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but HTMLParser raises on malformed ones.
    builder.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<!_")))
    builder.close()
    return builder.finish(), builder.texts


class _ElementFeatures(NamedTuple):
    """Features derived from an element's tag and attributes."""

    tag: str
    label: str
    classes: int = 0
    furniture: bool = False
    header: bool = False
    matter: bool = False
    hidden: bool = False


_ROOT_MARKS = _ElementFeatures("body", "body")
_TEXT_MARKS = _ElementFeatures(TEXT, TEXT)


class _OpenElement(NamedTuple):
    tag: str
    block: int
    block_depth: int
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts = [""]
        self._nodes = [(0, _ROOT_MARKS, 0)]
        self._open = [_OpenElement("", 0, 0, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        features = _extract_element_features(
            tag, tuple(attr for attr in attrs if attr[0] != "href")
        )
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._end_implied(tag)
        _, block, depth, skip_text = self._open[-1]
        skip_text = (
            skip_text
            or features.hidden
            or features.furniture
            and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS:
            block = self._add(block, features, "", 0)
            depth = len(self._open)
        self._open.append(_OpenElement(tag, block, depth, skip_text))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        if self._open_tags[tag]:
            stop_depth = (
                0
                if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
                else self._open[-1].block_depth
            )
            for depth in range(len(self._open) - 1, stop_depth, -1):
                if self._open[depth].tag == tag:
                    self._close_down_to(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def finish(self) -> list[Node]:
        """Return the nodes, with boilerplate and article flags propagated to descendants."""
        self._end_text()
        nodes = [Node(0, "body", False, False, 0, 0)]
        depths = [0]
        entries = zip(self._nodes[1:], self.texts[1:], self._furniture())
        for (parent, features, chars), text, is_boilerplate in entries:
            parent_node = nodes[parent]
            depths.append(min(depths[parent] + 1, _MAX_DEPTH))
            parent = parent_node.parent if depths[parent] == _MAX_DEPTH else parent
            flags = (
                parent_node.furniture or is_boilerplate,
                parent_node.in_article or features.tag == "article",
            )
            digest = zlib.crc32(text.encode()) if text else features.classes
            nodes.append(Node(parent, features.label, *flags, digest, chars))
        return nodes

    def _furniture(self) -> Iterator[bool]:
        """Yield whether each non-root node is boilerplate, ignoring inherited flags.

        Boilerplate tags and keywords apply, except on article wrappers and the article's own
        header. Bare text and lists outside an article are also flagged if they are mostly links.
        """
        parents, features, non_link_chars = map(list, zip(*self._nodes))
        total_chars = [*map(len, self.texts)]
        has_main_content = [node.tag in ("h1", "main") for node in features]
        has_heading = [node.tag in HEADING_TAGS for node in features]
        for index in range(len(features) - 1, 0, -1):
            parent = parents[index]
            total_chars[parent] += total_chars[index]
            non_link_chars[parent] += non_link_chars[index]
            has_main_content[parent] |= has_main_content[index]
            has_heading[parent] |= has_heading[index]

        in_content, in_article = [False], [False]
        for index in range(1, len(features)):
            node, parent = features[index], parents[index]
            in_content.append(in_content[parent] or node.matter)
            in_article.append(in_article[parent] or node.tag == "article")
            if node.tag == TEXT:
                parent_tag = features[parent].tag
                scope = parents[parent] if parent_tag in _ITEM_TAGS else index
                is_bare_text = (
                    parent_tag not in HEADING_TAGS
                    and parent_tag != "p"
                    and not in_article[index]
                )
                yield is_bare_text and 2 * non_link_chars[scope] < total_chars[scope]
            elif node.header:
                yield not (in_content[index] and has_heading[index])
            elif node.furniture and (
                node.tag not in _BOILERPLATE_TAGS or node.tag == "form"
            ):
                is_large = (
                    node.tag in ("article", "main")
                    or 2 * non_link_chars[index] > non_link_chars[0]
                )
                yield not (has_main_content[index] and is_large)
            else:
                yield node.furniture

    def _add(
        self, parent: int, features: _ElementFeatures, text: str, chars: int
    ) -> int:
        self._nodes.append((parent, features, chars))
        self.texts.append(text)
        return len(self._nodes) - 1

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    self._open[-1].block,
                    _TEXT_MARKS,
                    text,
                    max(len(text) - self._linked, 0),
                )
            self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        while depth := self._open[-1].block_depth:
            innermost = self._open[depth].tag
            ends_heading = innermost in HEADING_TAGS and tag in PROSE_TAGS
            if not (
                innermost == "p"
                or ends_heading
                or innermost in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1


@lru_cache(maxsize=4096)
def _extract_element_features(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> _ElementFeatures:
    values = {name: value or "" for name, value in attrs}
    # Ignore heading ids, which are usually generated from the heading text.
    relevant_attrs = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(values.get(name, "") for name in relevant_attrs)
    label = " ".join([tag, *re.sub("[0-9]+", "", names.lower()).split()[:1]])
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", names)
    words = set(
        re.findall(
            "[a-z]+", _STATE_CLASS_PATTERN.sub("", f"{names} {hyphenated}".lower())
        )
    )
    boilerplate_hints = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if tag not in _BLOCK_TAGS:
        # On inline elements, "comment" is a syntax highlighting class in code samples.
        boilerplate_hints -= {"comment"}
    if tag not in ("div", "header", "section"):
        boilerplate_hints -= {"header"}
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return _ElementFeatures(
        tag,
        label,
        classes=zlib.crc32(values.get("class", "").encode()),
        furniture=bool(boilerplate_hints),
        header=boilerplate_hints == {"header"},
        matter=not _CONTENT_KEYWORDS.isdisjoint({tag, *words}),
        hidden=hidden or tag in _NON_TEXT_TAGS,
    )
