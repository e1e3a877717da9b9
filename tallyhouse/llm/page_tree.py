"""Parse a web page into a tree of block elements with text leaves, and extract node features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements whose content is never rendered as text.
_UNRENDERED_TAGS = set("iframe noscript script style svg template title".split())
# Void elements that end a text block.
_BREAK_TAGS = {"br", "hr"}
# Other void elements (no content or end tag).
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Document-level elements, whose attributes are ignored.
_DOCUMENT_TAGS = {"html", "head", "body"}
# Form controls get their own block, but do not close an enclosing paragraph.
_CONTROL_TAGS = set("button label option select textarea".split())
# Elements that start a block. Others are treated as inline styling unless marked as boilerplate.
_BLOCK_TAGS = _CONTROL_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks treated as continuous text, such as code containing a span with class "comment".
_TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p pre".split())
# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Landmarks: features whose position relative to a node helps locate the main content.
_MAIN_CONTENT_FEATURES = {"tag article", "tag main", "tag h1", "named article"}
# Comments and teasers often use article markup too, so their landmarks are ignored.
_SECONDARY_CONTENT_FEATURES = {"named comments", "named teasers", "tag aside"}
# Markers of boilerplate sections, whose text length does not help locate the main content.
_BOILERPLATE_TAGS = _CONTROL_TAGS | set("dialog footer form header menu nav".split())
_BOILERPLATE_FEATURES = {
    "named boilerplate",
    "hidden",
    *(f"tag {tag}" for tag in _BOILERPLATE_TAGS),
}

# Common keywords in class, id and role attributes, grouped by the section they usually indicate.
SECTION_KEYWORDS = {
    "article": "article body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar".split(),
    "header": "banner header masthead topbar".split(),
    "footer": "colophon contentinfo copyright footer legal".split(),
    "sidebar": "aside complementary side sidebar widget".split(),
    "teasers": "popular recommended related teaser teasers trending".split(),
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice popup".split(),
    "advert": "ad ads advert advertisement promo share social sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion replies reply respond".split(),
}
_SECTION_BY_KEYWORD = {
    word: section for section, words in SECTION_KEYWORDS.items() for word in words
}

_NAMING_ATTRIBUTES = ("class", "id", "role")
_FEATURE_ATTRIBUTES = {*_NAMING_ATTRIBUTES, "hidden", "style"}
# Names such as has-sidebar, tag-social and comments-open describe a state or topic, not a section.
_QUALIFIER = re.compile(
    r"(?:category|has|no|tag|with|without)[-_]|.*[-_](?:closed|enabled|open)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references far outside the Unicode range, which can exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``text`` is set. Character counts cover the whole subtree."""

    tag: str
    parent: int
    depth: int
    features: list[str]
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    # Character count excluding links and descendant margin nodes.
    plain_chars: int = 0
    # Whether the node is in a margin: a subtree that is empty, or boilerplate without a landmark.
    in_margin: bool = False
    # Distance to the deepest descendant text block, excluding margins.
    height: int = 0
    # Landmarks on the node and its ancestors (inside), and on its descendants (holds).
    inside: frozenset[str] = frozenset()
    holds: set[str] = field(default_factory=set)


def parse_page(html: str) -> list[Node]:
    """Return the page's nodes in document order, root first. Any text is accepted as HTML."""
    parser = _TreeBuilder()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    nodes = parser.nodes
    for node in reversed(nodes[1:]):
        _accumulate_into_parent(node, nodes[node.parent])
    for node in nodes:
        node.in_margin |= nodes[node.parent].in_margin
        node.features += _extract_node_features(node, nodes[0])
    return nodes


def _accumulate_into_parent(node: Node, parent: Node) -> None:
    """Add a fully aggregated node's statistics to its parent."""
    is_secondary = not _SECONDARY_CONTENT_FEATURES.isdisjoint(node.features)
    is_boilerplate = not _BOILERPLATE_FEATURES.isdisjoint(node.features)
    node.in_margin = not node.chars or is_secondary or is_boilerplate and not node.holds
    parent.chars += node.chars
    parent.link_chars += node.link_chars
    if node.in_margin:
        # Counted once per child, so an article with many ads is not classified as boilerplate.
        parent.features.append("margin child")
    else:
        parent.plain_chars += node.plain_chars
        parent.height = max(parent.height, node.height + 1)
        parent.holds |= node.holds | _MAIN_CONTENT_FEATURES.intersection(node.features)


def _extract_node_features(node: Node, root: Node) -> list[str]:
    if node.in_margin:
        return ["margin text" if node.text else "margin"]
    link_density_bin = 4 * node.link_chars // max(node.chars, 1)
    if node.text:
        return [
            f"text size {node.chars.bit_length() // 2}",
            f"text links {link_density_bin}",
        ]
    text_share_bin = 5 * node.plain_chars // max(root.plain_chars, 1)
    features = [
        f"links {link_density_bin}",
        f"share {text_share_bin}",
        f"height {min(node.height, 3)}",
    ]
    context = "in an article" if node.inside else "in the open"
    features += [
        f"{marker} {context}"
        for marker in sorted(_BOILERPLATE_FEATURES.intersection(node.features))
    ]
    for landmark in sorted(root.holds):
        if landmark in node.holds:
            features.append(f"above {landmark}")
        elif landmark in node.features:
            features.append(f"innermost {landmark}")
        else:
            features.append(
                f"{'inside' if landmark in node.inside else 'beside'} {landmark}"
            )
    return features


def _extract_attribute_features(
    tag: str, attributes: dict[str, str | None]
) -> list[str]:
    """Extract features from an element's attributes, treating a custom tag like a class name."""
    names = [tag] if "-" in tag else []
    if not names and _FEATURE_ATTRIBUTES.isdisjoint(attributes):
        return []
    names += " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES).split()
    filtered_names = " ".join(name for name in names if not _QUALIFIER.match(name))
    words = {word.lower() for word in _NAME_WORD.findall(filtered_names)}
    sections = {
        _SECTION_BY_KEYWORD[word] for word in words if word in _SECTION_BY_KEYWORD
    }
    features = [
        f"word {word}" for word in sorted(words) if word not in _SECTION_BY_KEYWORD
    ]
    if boilerplate_sections := sorted(sections - {"article"}):
        features += [
            "named boilerplate",
            *(f"named {section}" for section in boilerplate_sections),
        ]
    elif sections:
        features.append("named article")
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        features.append("hidden")
    return features


class _TreeBuilder(HTMLParser):
    """HTML parser that builds the node tree, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("page", 0, 0, ["page"])]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._unrendered: str | None = None
        self._in_link = False
        self._pieces: list[str] = []
        self._link_chars = 0
        # Text buffered before each open inline node, restored when that node closes.
        self._interrupted: dict[int, tuple[list[str], int]] = {}
        # Counts of open elements nested inside an inline node with the same tag.
        self._namesakes: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unrendered:
            return
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in _UNRENDERED_TAGS:
            self._unrendered = tag
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if tag not in _CONTROL_TAGS and self._open_tags["p"]:
                self._close("p")
            while (
                innermost_tag := self.nodes[self._open[-1]].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(innermost_tag)
            self._start(tag, _extract_attribute_features(tag, dict(attrs)))
        elif self._open_tags[tag]:
            self._namesakes[tag] += 1
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._start_inline(tag, _extract_attribute_features(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if self._unrendered:
            if tag == self._unrendered:
                self._unrendered = None
            return
        if tag == "a":
            self._in_link = False
        if self._namesakes[tag]:
            self._namesakes[tag] -= 1
        elif self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unrendered:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the standard library raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do, to avoid quadratic reparsing."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()

    def _add(self, tag: str, features: list[str]) -> Node:
        node = Node(tag, self._open[-1], len(self._open), [f"tag {tag}", *features])
        node.inside = self.nodes[
            node.parent
        ].inside | _MAIN_CONTENT_FEATURES.intersection(node.features)
        self.nodes.append(node)
        return node

    def _start(self, tag: str, features: list[str]) -> None:
        self._add(tag, features)
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _start_inline(self, tag: str, features: list[str]) -> None:
        """Open a node if the inline element is hidden, or is boilerplate outside running text."""
        if (
            "hidden" in features
            or "named boilerplate" in features
            and not self._in_running_text()
        ):
            self._interrupted[len(self.nodes)] = self._pieces, self._link_chars
            self._pieces, self._link_chars = [], 0
            self._start(tag, features)

    def _in_running_text(self) -> bool:
        follows_text = self._pieces and not self._pieces[-1].isspace()
        return bool(follows_text) or self.nodes[self._open[-1]].tag in _TEXT_TAGS

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            self._end_block()
            closed_tag = self.nodes[node_idx := self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if node_idx in self._interrupted:
                self._pieces, self._link_chars = self._interrupted.pop(node_idx)
                self._namesakes[closed_tag] = 0

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := b" ".join("".join(self._pieces).encode().split()).decode():
            block = self._add("text", [])
            block.text, block.chars = text, len(text)
            block.link_chars = min(self._link_chars, len(text))
            block.plain_chars = block.chars - block.link_chars
        self._pieces, self._link_chars = [], 0
