"""Tests for main text extraction on sample pages and synthetic HTML layouts."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm import main_text, queries
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import to_sorted_tuples, with_clashing_columns
from tests.support import read_source_rows

FIRST = "The council met on Monday and spoke at length. " * 4
SECOND = "Nobody had expected the bridge to open. " * 3
OPENING = f"<h1>A bridge</h1><p>{FIRST}</p>"
ENDING = f"<p>Yes.</p><p>{SECOND}</p>"
STORY = OPENING + ENDING
EXPECTED_TEXT = f"A bridge\n{FIRST.strip()}\nYes.\n{SECOND.strip()}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I have crossed many a bridge in my time, and will gladly tell you about every one.</p>"
    * 12
)
MARKUP_FRAGMENTS = '< > </ <! <![ <!-- --> & &# ; x = " p a div td h1 script svg <p> </p> <a> <nav> <main> <h1> <article>'.split()


def wrap_in_div(inner_html: str) -> str:
    return f"<div>{inner_html}</div>"


LAYOUTS = {
    "semantic": f"<header>The Daily</header><nav>{LINKS}</nav><article>{STORY}</article><footer>Imprint</footer>",
    "plain boxes": wrap_in_div(LINKS)
    + wrap_in_div("We use cookies.")
    + wrap_in_div(wrap_in_div(STORY) + wrap_in_div(LINKS))
    + wrap_in_div("2024"),
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved</table>",
    "longer comments": f'<div class="post">{STORY}</div><div id="readerComments">{COMMENTS_HTML}</div>',
    "comments as articles": f'<main><article>{STORY}</article><div class="comments"><article>{COMMENTS_HTML}</main>',
    "unmarked comments": f"<div>{LINKS}</div><article>{STORY}</article><div><h3>Readers say</h3>{COMMENTS_HTML}</div>",
    "comments in plain boxes": wrap_in_div(
        wrap_in_div(LINKS)
        + wrap_in_div(STORY)
        + wrap_in_div(wrap_in_div(f"<b>Kim</b><p>{FIRST * 2}</p>") * 3)
    ),
    "long notices": wrap_in_div(FIRST * 2)
    + wrap_in_div(LINKS)
    + wrap_in_div(STORY)
    + wrap_in_div(SECOND * 3),
    "sections": wrap_in_div(LINKS)
    + wrap_in_div(f"<section>{OPENING}</section><section>{ENDING}</section>")
    + wrap_in_div("Imprint"),
    "site title": wrap_in_div("<h1>The Daily</h1><p>Since 1900</p>")
    + wrap_in_div(LINKS)
    + wrap_in_div(STORY.replace("h1", "h2")),
    "comments inside": wrap_in_div(
        f'{STORY}<div class="comments">{COMMENTS_HTML * 9}</div>'
    ),
    "menu left open": f"<nav>{LINKS}<article>{STORY}</article>",
    "furniture inside": f'<article>{OPENING}<div class="ad-box">Buy!</div>{LINKS}<form>Mail</form>{ENDING}',
    "wrapped in a form": f'<form><div class="with-sidebar"><main>{STORY}</main><aside>{COMMENTS_HTML}</aside></div></form>',
    "wrapper named like furniture": f'<div class="sidebar-right">{wrap_in_div(STORY)}<div class="sidebar">{LINKS}</div></div>',
    "heading apart": wrap_in_div(LINKS)
    + wrap_in_div(STORY.replace("</h1>", "</h1><div>") + "</div>")
    + wrap_in_div("Imprint"),
    "own header": "<article><header>"
    + STORY.replace("</h1>", "</h1></header><section>")
    + "</section></article>",
    "two halves": wrap_in_div(LINKS)
    + wrap_in_div(OPENING)
    + wrap_in_div(LINKS)
    + wrap_in_div(ENDING),
    "unseen": f'<title>T</title><style>p{{}}</style><script>a="</p>"</script><!-- <p>x --><p hidden>No</p>{STORY}',
    "unclosed": "<div>" + STORY.replace("</p>", "").replace("<p>", "<P><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text.main_text(f"<html><body>{LAYOUTS[layout]}") == EXPECTED_TEXT


def test_link_only_page_returns_empty_text():
    assert (
        main_text.main_text(wrap_in_div(LINKS) + wrap_in_div(wrap_in_div(LINKS))) == ""
    )


def test_blocks_are_decoded_and_trimmed_and_inline_markup_adds_no_space():
    page = "<p> A&amp;B\n\t<i>c</i><a href=x>d</a>&#233;&#x21;&nbsp;&amp;lt; </p><ul><li>1 < 2<li>x<br>y</ul>end"
    assert main_text.main_text(page) == "A&B cdé! &lt;\n1 < 2\nx\ny\nend"


def test_text_densities_match_formula():
    nodes = main_text.parse(
        f'<div><p>{"a" * 80}</p><p>{"b" * 10}<a href="/">{"c" * 10}</a></p></div>'
    )
    main_text.measure_densities(nodes)
    _, div, plain_p, linked_p, link = nodes
    assert plain_p.density == pytest.approx(
        80 * math.log(80, math.log(0.1 * 80 + math.e))
    )
    assert div.density == pytest.approx(
        100 / 3 * math.log(10 * 3, math.log(100 / 90 * 10 + 0.1 * 100 + math.e))
    )
    assert (
        link.density == 0
        and div.density_sum == plain_p.density + linked_p.density
        and nodes[0].best is div
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text.main_text("".join(fragments)).splitlines()
    )


def test_extracts_full_article_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_source_rows(sample, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, sample).collect()) == sorted(expected)


def test_returns_text_for_every_edge_case_page(spark):
    texts = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "bare": "bare",
        "<div>" * 20_000 + "deep": "deep",
    }
    texts["<p>long" * 50_000] = "\n".join(["long"] * 50_000)
    texts |= {
        "cut off" + unclosed_tag * 100_000: "cut off"
        for unclosed_tag in ("<!--", "<a ", "<a b='")
    }
    rows = [
        (None, None, "bare"),
        (None, None, "bare"),
        *((page_id, "u", page) for page_id, page in enumerate(texts)),
    ]
    for inputs in (rows, []):
        pages_df = with_clashing_columns(
            create_literal_df(spark, inputs, "page_id bigint, url string, html string")
        )
        actual = main_text.extract_main_text(
            pages_df.selectExpr("*", "0 AS text")
        ).collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            (page_id, url, texts[page]) for page_id, url, page in inputs
        )
