"""Parse HTML pages into trees of block elements and align them using simple tree matching.

See Yang, "Identifying Syntactic Differences Between Two Programs" (1991).
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple, Self

# Tags grouped by their role in text extraction. All others are inline and contribute only text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies search share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Deeper elements are flattened into their ancestor's node, as in browsers. Their text is kept.
_MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """A block element. Siblings with the same label, such as paragraphs, share a single node."""

    label: str
    is_furniture: bool = False
    children: dict[str, "Node"] = field(default_factory=dict)

    @classmethod
    def from_layout(cls, layout: str) -> Self:
        """Deserialize a tree from its JSON ``layout``."""

        def build(label: str, is_boilerplate: bool, *children: list) -> Node:
            return cls(
                label, is_boilerplate, {child[0]: build(*child) for child in children}
            )

        return build(*json.loads(layout))

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    def layout(self) -> str:
        """Serialize the tree to JSON. Pages with the same structure produce the same string."""

        def to_list(node: Node) -> list:
            return [
                node.label,
                node.is_furniture,
                *map(to_list, node.children.values()),
            ]

        return json.dumps(to_list(self), separators=(",", ":"))

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children.values():
            yield from child.walk()


class Block(NamedTuple):
    """The text between two block boundaries, with its node and non-link character count."""

    node: Node
    text: str
    plain_chars: int


class Page(NamedTuple):
    """A parsed page: its tree and its text blocks in document order."""

    root: Node
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding entities and collapsing whitespace within each block."""
    builder = _PageBuilder()
    builder.feed(
        html.replace("<![", "<!-[")
    )  # Treat marked sections as comments, as browsers do.
    builder.close()
    builder.end_block()
    return builder.page


def align_trees(tree: Node, other: Node) -> list[tuple[Node, Node]]:
    """Return the maximum matching of same-label nodes that preserves ancestry and sibling order."""
    positions = {label: position for position, label in enumerate(other.children)}
    # Sibling labels are unique, so this reduces to a maximum-weight increasing subsequence.
    chains: list[tuple[int, int, list, tuple | None]] = [(0, -1, [], None)]
    for label, child in tree.children.items():
        if label in positions:
            pairs = align_trees(child, other.children[label])
            prev = max(
                (c for c in chains if c[1] < positions[label]),
                key=lambda chain: chain[0],
            )
            chains.append((prev[0] + len(pairs), positions[label], pairs, prev))
    matching, chain = [(tree, other)], max(chains, key=lambda chain: chain[0])
    while chain:
        _, _, pairs, chain = chain
        matching += pairs
    return matching


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page(Node("body"), [])
        self._open = [("body", self.page.root)]
        self._depths = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # The non-text element being skipped, and the counts of open tags within it.
        self._hiding: str | None = None
        self._hidden_depths = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hiding:
            self._hidden_depths[tag] += 1
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._enter(tag, dict(attrs))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _NON_TEXT_TAGS:
            self._hiding, self._hidden_depths = tag, Counter([tag])

    def handle_endtag(self, tag: str) -> None:
        if self._hiding and self._hidden_depths[tag]:
            self._hidden_depths[tag] -= 1
            if not self._hidden_depths[self._hiding]:
                self._hiding = None
        elif tag == "a":
            self._in_link = False
        elif self._depths[tag]:
            self.end_block()
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            plain_chars = max(len(text) - self._link_chars, 0)
            self.page.blocks.append(Block(self._open[-1][1], text, plain_chars))
        self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        node = parent = self._open[-1][1]
        if len(self._open) < _MAX_DEPTH:
            label = _build_node_label(tag, attributes) if attributes else tag
            if label not in parent.children:
                parent.children[label] = Node(label, self._is_furniture(tag, label))
            node = parent.children[label]
        self._open.append((tag, node))
        self._depths[tag] += 1

    def _close(self) -> str:
        """Close the innermost block and any unclosed elements inside it, and return its tag."""
        tag, _ = self._open.pop()
        self._hiding, self._in_link = None, False
        self._depths[tag] -= 1
        return tag

    def _is_furniture(self, tag: str, label: str) -> bool:
        words = {word.lower() for word in _NAME_WORD.findall(label)}
        if self._depths["article"] or self._depths["main"]:
            words.discard(
                "header"
            )  # Inside <article> or <main>, the header holds the headline.
        markers = words & {*_BOILERPLATE_WORDS, *_BOILERPLATE_TAGS, "hidden"}
        return bool(markers) and (
            tag not in ("article", "main") or "comment" in markers
        )


def _build_node_label(tag: str, attributes: dict[str, str | None]) -> str:
    """Build a label from the tag, classes, id and role, stripping digits as they vary by page."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or _NOT_DISPLAYED.search(
        attributes.get("style") or ""
    )
    words = sorted(set(_NUMBER.sub("", names).split()))
    return " ".join([tag, *words, "hidden"] if is_hidden else [tag, *words])
