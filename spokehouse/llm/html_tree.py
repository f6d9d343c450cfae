"""Parse HTML into a tree of blocks and text lines. Accepts any input and runs in linear time without recursion."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NODELESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("p", *HEADING_TAGS), {"p", *HEADING_TAGS}),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text line within one if ``tag`` is empty. Inline elements are flattened into their line."""

    tag: str
    parent: Node | None
    attributes: dict[str, str]
    children: list[Node] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def line(self) -> str:
        """Return the node's own text with whitespace trimmed and collapsed."""
        return " ".join("".join(self.parts).split())


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    in_link: bool
    hidden: bool


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_PROSE_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None, {})]
        self.stack = [_OpenElement("body", self.nodes[0], False, False)]
        self.open_tags: Counter[str] = Counter()
        self.line: Node | None = None

    def add(self, tag: str, attributes: dict[str, str]) -> Node:
        node = Node(tag, self.stack[-1].block, attributes)
        node.parent.children.append(node)
        self.nodes.append(node)
        self.line = None if tag else node
        return node

    def text(self, text: str) -> None:
        if self.stack[-1].hidden or (self.line is None and text.isspace()):
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
        line = self.line or self.add("", {})
        char_count = len(text.strip())
        line.parts.append(text)
        line.chars += char_count
        line.link_chars += char_count * self.stack[-1].in_link

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self.stack[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self.stack[-1].block.tag)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        _, block, in_link, hidden = self.stack[-1]
        hidden = hidden or _is_hidden(tag, attributes)
        if tag in _BLOCK_TAGS:
            block = self.add(tag, attributes)
        elif tag == "a" and "href" in attributes and not hidden:
            line = self.line or self.add("", {})
            in_link = True
            line.tags += 1
            line.links += 1
        self.stack.append(_OpenElement(tag, block, in_link, hidden))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost matching element and its unclosed descendants. An unmatched end tag closes nothing."""
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS
            or self.stack[-1].hidden
            or self.stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag in _BLOCK_TAGS:
            self.line = None

    def line_break(self) -> None:
        if not self.stack[-1].hidden:
            self.stack[-1].block.tags += 1
            self.line = None


def parse_html(markup: str) -> list[Node]:
    """Return nodes in document order, body first, omitting scripts, styles, comments, controls and hidden text."""
    builder = _TreeBuilder()
    for token in _TOKEN_RE.finditer(markup):
        text, _, closing, tag, raw_attributes = token.groups()
        if text:
            builder.text(text)
        elif tag and (tag := tag.lower()) not in _NODELESS_TAGS:
            if tag in ("br", "hr"):
                builder.line_break()
            elif closing:
                builder.end(tag)
            else:
                builder.start(tag, raw_attributes)
    return builder.nodes
