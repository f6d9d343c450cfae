import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.html_text import composite_density, extract_main_text
from spokehouse.llm.html_tree import Node
from tests.llm.corpora import read_input_rows, random_text, write_corpus
from tests.support import assert_same_rows

ONE, TWO, THREE, FOUR, OTHER = (random_text(n, 60) for n in range(5))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>So.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nSo.\n{TWO}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
REPLIES = f'<div><a href="/who">Reader</a><p>{OTHER}</p></div>' * 6

LAYOUTS = {
    "elements": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside>",
    "classes": f'<div class="cookieBar">{OTHER}</div><div class=post>{ARTICLE_HTML}</div><div id="comments">{REPLIES}</div>',
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div>{ARTICLE_HTML}</div><div>{REPLIES}</div><div>Terms</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>Title<br>{ONE}<br>So.<br>{TWO}<tr><td>Fine print</table>",
    "wrapper": f'<form><div class="page sidebar-left"><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div></div></form>',
    "inside": f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><ul>{LINKS}</ul><form>Name</form><p hidden>No</article>",
    "own header": f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>So.</div><div><p>{TWO}</div></article>",
    "headed comments": f"<main><div>{ARTICLE_HTML}</div><div><h3>9 Comments</h3>{f'<p>{OTHER}</p>' * 9}</div></main>",
    "open menu": f"<nav><ul>{LINKS}</ul><article>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_additional_sections_and_their_ancestors_must_meet_density_threshold():
    first, second, nested = map(
        "<div class=part><p>{}<p>{}</div>".format,
        (ONE, THREE, OTHER[:99]),
        (TWO, FOUR, "So."),
    )
    page = f"{first}<div>Buy this</div>{second}<div><ul>{LINKS * 9}</ul>{nested}</div>"
    assert extract_main_text(page) == f"{ONE}\n{TWO}\n{THREE}\n{FOUR}"


@pytest.mark.parametrize("head, tail", [(5, 1), (30, 2), (1, 5)])
@pytest.mark.parametrize(
    "box, block",
    [
        ("<div class=text>{}</div>", "<p>{}</p>"),
        ("<div><div class=text>{}</div></div>", "<p>{}</p>"),
        ("<div>{}</div>", "<p>{}</p>"),
        ("<div>{}</div>", "{}<br>"),
    ],
    ids=["same class", "wrapped", "no class", "bare lines"],
)
def test_keeps_dense_additional_section_regardless_of_length(box, block, head, tail):
    # Synthetic test page.
    texts = [random_text(n, 60) for n in range(head + tail)]
    first, second = (
        box.format("".join(map(block.format, part)))
        for part in (texts[:head], texts[head:])
    )
    assert extract_main_text(
        f"<nav>{LINKS}</nav>{first}<div class=ad>Buy this</div>{second}"
    ) == "\n".join(texts)


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>caf&eacute; &#x41;&#66;&nbsp;&amp;lt; 1 < 2 AT&T</p>",
            "café AB &lt; 1 < 2 AT&T",
        ),
        (
            "<P TITLE='a>b'>un<B>bro</b>ken \n\t <a href=x>link</a> text<BR/>next",
            "unbroken link text\nnext",
        ),
        (
            '<script>t="</p><p>x"</script><style>p{}</style><!-- <p>no</p> --><p>yes<svg><text>no</text></svg>',
            "yes",
        ),
        ("<p>kept</p></div></b><p>too<!-- never closed <p>", "kept\ntoo"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=[
        "references",
        "inline",
        "not shown",
        "stray tags",
        "huge reference",
        "all furniture",
        "all links",
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_main_text(markup) == text


def test_composite_density_matches_formula():
    node = Node("div", None, {}, chars=200, link_chars=40, tags=10, links=2)
    assert composite_density(node, 0.3) == pytest.approx(
        20 * math.log(25) / math.log(math.log(50 + 60 + math.e))
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert extract_main_text(f"<article>{f'<p>{ONE}' * 5_000}") == "\n".join(
        [ONE] * 5_000
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#-!a\n",
                "<a href",
                *"<p <h1> </p> <nav> <li> <script <td>".split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_query_returns_article_text_per_page(spark, data_root, tmp_path):
    def extract_article(markup):
        inner_html = (markup or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in inner_html.split("<p>")
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    edge_cases = [(None, None, None), (-1, "", ""), *[(-2, "u", "<article>😀")] * 2]
    pages = read_input_rows(data_root, "pages", "sf0.01") + edge_cases
    expected = [
        dict(
            page_id=n,
            url=url,
            text=extract_article(page),
            n_chars=len(extract_article(page)),
        )
        for n, url, page in pages
    ]
    assert_same_rows(
        queries.page_texts(spark, write_corpus(tmp_path, pages=pages)), expected
    )
