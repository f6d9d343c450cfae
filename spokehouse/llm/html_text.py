"""Main content extraction from web pages using composite text density.

Each node is scored by its density: characters per tag, penalized by the proportion of link text. The article is the
subtree with the highest sum of child densities. The minimum density on the path from that node to the body is the
threshold for including additional sections (Sun, Song and Liao, "DOM based content extraction via text density", 2011).

Density alone cannot distinguish a long comment or notice from an article paragraph, so text that the markup identifies
as boilerplate counts as link text and is excluded from the output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.batches import map_text_batches
from spokehouse.llm.html_tree import HEADING_TAGS, Node, parse_html

# Tags, class/id/role tokens and leading headings that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion
    recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
_BOILERPLATE_HEADING_RE = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader |user )?comments?|responses|replies|leave a (?:reply|comment)|advertisement|sponsored"
    r"|related(?: articles| posts| stories)?|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# Modifier classes such as has-sidebar or tag-cookies do not identify the element's own role.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody tr ul".split()
)

# The density sum multiplier for nodes marked up as main content, and the minimum fraction of the best density sum
# required of an additional section that shares neither a class nor a parent with the best node.
_DECLARED_CONTENT_WEIGHT = 3.0
_UNNAMED_PART_SHARE = 0.5


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _with_ancestors(nodes: list[Node], tag: str) -> set[Node]:
    result: set[Node] = set()
    for node in reversed(nodes):
        if node.tag == tag or node in result:
            result.update((node, node.parent))
    return result


def _with_descendants(nodes: list[Node], roots: set[Node]) -> set[Node]:
    result = set(roots)
    for node in nodes:
        if node.parent in result:
            result.add(node)
    return result


def _get_boilerplate_signals(node: Node) -> set[str]:
    """Return the boilerplate signals in a block's tag, attributes and leading heading."""
    signals = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes:
        # Ignore ids on headings and paragraphs, since they are anchors generated from the text.
        attr_names = (
            ("class", "role")
            if node.tag in HEADING_TAGS or node.tag == "p"
            else ("class", "role", "id")
        )
        attr_text = _MODIFIER_CLASS_RE.sub(
            "", " ".join(node.attributes.get(name, "") for name in attr_names)
        )
        signals |= _BOILERPLATE_NAMES.intersection(
            map(str.lower, _NAME_TOKEN_RE.findall(attr_text))
        )
    if (
        node.children
        and (first_child := node.children[0]).tag in HEADING_TAGS
        and first_child.tag != "h1"
    ):
        signals |= {
            "heading"
            for line in first_child.children[:1]
            if _BOILERPLATE_HEADING_RE.fullmatch(line.line())
        }
    return signals


def _find_boilerplate(nodes: list[Node], declared_content: set[Node]) -> set[Node]:
    """Return boilerplate blocks and their descendants, exempting the article's own header and page-level wrappers."""
    h1_ancestors = _with_ancestors(nodes, "h1")
    main_ancestors = _with_ancestors(nodes, "main")
    boilerplate_roots = set()
    for node in nodes[1:]:
        if node.tag and (signals := _get_boilerplate_signals(node)):
            is_title = (
                signals == {"header"}
                and node in declared_content
                and node in h1_ancestors
            )
            is_page = (
                node in h1_ancestors
                or node.tag == "form"
                and node.tags > 20
                and node.chars > 0.9 * nodes[0].chars
            )
            is_wrapper = (
                node in main_ancestors
                or is_page
                and "header" not in signals
                and 2 * node.chars > nodes[0].chars
            )
            if not is_title and not is_wrapper:
                boilerplate_roots.add(node)
    return _with_descendants(nodes, boilerplate_roots)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as the proportion of link text grows."""
    tags = node.tags or 1
    links = node.links or 1
    link_chars = node.link_chars or 1
    if node.chars <= node.link_chars:
        return 0.0
    base = math.log(
        node.chars / (node.chars - node.link_chars) * link_chars
        + page_link_ratio * node.chars
        + math.e
    )
    return node.chars / tags * math.log(node.chars / link_chars * tags / links, base)


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    for node in nodes[:0:-1]:
        node.parent.chars += node.chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links


def _score_nodes(nodes: list[Node], boilerplate: set[Node]) -> None:
    for node in nodes[:0:-1]:
        if node in boilerplate:
            node.link_chars = node.chars
        node.parent.link_chars += node.link_chars
    page_link_ratio = nodes[0].link_chars / (nodes[0].chars or 1)
    for node in nodes:
        node.density = composite_density(node, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density


def _is_content_wrapper(node: Node) -> bool:
    """Return whether a node has no direct prose blocks but has a child that contains several."""

    def count_prose_blocks(container: Node) -> int:
        return sum(
            child.tag in _PROSE_TAGS or not child.tag for child in container.children
        )

    return not count_prose_blocks(node) and any(
        count_prose_blocks(child) > 1 for child in node.children
    )


def _is_article_continuation(node: Node, article: Node, lacks_paragraphs: bool) -> bool:
    """Return whether a high-density node is the article's title, its lead or a similarly structured section.

    ``lacks_paragraphs`` is true if the article has no ``<p>`` children.
    """
    if node.parent is article.parent and node.tag in _PROSE_TAGS:
        return (
            node.tag == "h1" or article.tag != "article" and node.parent.tag != "body"
        )
    if (node.tag, node.attributes.get("class")) != (
        article.tag,
        article.attributes.get("class"),
    ):
        return False
    is_sibling = node.parent is article.parent
    if (
        "class" in node.attributes
        or is_sibling
        and node.tag == "section"
        and node.parent.tag != "body"
    ):
        return True
    # Without a class, only structure distinguishes an article section from an unmarked notice or reply.
    if is_sibling:
        return any(
            child.tag in _PROSE_TAGS or lacks_paragraphs and not child.tag
            for child in node.children
        )
    paragraph_count = sum(child.tag == "p" for child in node.children)
    return (
        node.density_sum >= _UNNAMED_PART_SHARE * article.density_sum
        and paragraph_count > 1
    )


def _is_link_list(node: Node, threshold: float) -> bool:
    is_container = (
        node.tag not in ("", "p", "li", "td", "tr") and node.tag not in HEADING_TAGS
    )
    return (
        is_container
        and node.links > 1
        and 3 * node.link_chars > 2 * node.chars
        and node.density <= threshold
    )


def extract_main_text(markup: str) -> str:
    """Extract the article text from an HTML page, one block per line."""
    nodes = parse_html(markup)
    _accumulate_subtree_counts(nodes)
    declared_content = _with_descendants(
        nodes, {node for node in nodes if node.tag in ("article", "main")}
    )
    boilerplate = _find_boilerplate(nodes, declared_content)
    _score_nodes(nodes, boilerplate)

    declared_content |= {
        node.parent for node in nodes if node.tag == "h1" and node.parent.tag != "body"
    }
    candidates = (
        node
        for node in nodes
        if node.chars < nodes[0].chars or not _is_content_wrapper(node)
    )
    best_node = max(
        candidates,
        key=lambda node: node.density_sum
        * (_DECLARED_CONTENT_WEIGHT if node in declared_content else 1),
    )
    path = list(_iter_path_to_root(best_node))
    threshold = min(node.density for node in path)
    containers = [node for node in path if node.tag not in _PROSE_TAGS]
    article = next(
        (node for node in containers if node.tag == "article"), containers[0]
    )

    low_density = _with_descendants(
        nodes, {node for node in nodes if node.density < threshold}
    )
    lacks_paragraphs = all(child.tag != "p" for child in article.children)
    continuations = {
        node
        for node in nodes
        if node not in low_density
        and _is_article_continuation(node, article, lacks_paragraphs)
    }.difference(path)
    link_lists = {node for node in nodes if _is_link_list(node, threshold)}.difference(
        path if best_node.density_sum else ()
    )
    content = (
        _with_descendants(nodes, continuations | {article})
        - _with_descendants(nodes, link_lists)
        - boilerplate
    )
    return "\n".join(
        line
        for node in nodes
        if node.parts and node in content and (line := node.line())
    )


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's article as ``text``, stripping markup, menus, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Pages are parsed in full regardless of length, nesting depth or malformed markup. A null, empty or
    boilerplate-only page produces an empty string. Rows are processed independently without a shuffle, so duplicates
    are preserved. An existing ``text`` column is replaced.
    """

    def extract_batch(batch: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_main_text(markup.decode("utf-8-sig", "replace"))
                for markup in batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", map_text_batches(html_col, extract_batch, "string"))
