"""Test main-text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pytest

from lanewright.llm.html_text import main_text
from lanewright.llm.queries import page_texts
from tests.helpers import sort_rows, collect_dict, collect_rows
from tests.llm.corpora import connect_duckdb, table

FIRST_PARAGRAPH = (
    "The ferry left the harbour at dawn with forty crates of apples on board. " * 3
    + "It rained."
)
TWO = (
    "By noon the crew had sold every crate at the market across the bay. " * 3
    + "They sang."
)
ARTICLE_HTML = f"<h1>Ferry day</h1><p>{FIRST_PARAGRAPH}</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Ferry day\n\n{FIRST_PARAGRAPH}\n\n{TWO}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>What a fine story, I once took that ferry myself and have a lot to say.</p>"
    * 30
)
TEASER_HTML = "<article><h3>Also today</h3><p>The bridge is closed.</p></article>"

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
        f"<aside>{COMMENTS_HTML}</aside><footer>All rights</footer>",
        ARTICLE_TEXT,
    ),
    "unlabelled": (
        f"<div>{LINKS_HTML}</div><div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>"
        '<div>Imprint <a href="/x">here</a></div>',
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        ARTICLE_TEXT,
    ),
    "long comments": (
        f'<div class="post">{ARTICLE_HTML}</div>'
        f'<div id="readerComments"><article>{COMMENTS_HTML}</article></div>',
        ARTICLE_TEXT,
    ),
    "unlabelled comments": (
        f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "beside a teaser": (
        f'<nav>{LINKS_HTML}</nav><div class="post">{ARTICLE_HTML}</div>{TEASER_HTML}',
        ARTICLE_TEXT,
    ),
    "after a titled teaser": (
        f"{TEASER_HTML.replace('h3', 'h1')}<div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "outside main": (
        f"<main><p>Welcome.</p></main><div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "sibling articles": (
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><article><p>{TWO}</p></article>"
        f"<article><h2>Later</h2><p>{FIRST_PARAGRAPH}</p></article>",
        f"{ARTICLE_TEXT}\n\n{TWO}\n\nLater\n\n{FIRST_PARAGRAPH}",
    ),
    "only the lead in an article": (
        f"<article><h1>Ferry day</h1><p>Lead.</p></article><div><p>{FIRST_PARAGRAPH}</p><p>{TWO}</p></div>",
        f"Ferry day\n\nLead.\n\n{FIRST_PARAGRAPH}\n\n{TWO}",
    ),
    "continued after the article": (
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div><p>{TWO}</p><p>{FIRST_PARAGRAPH}</p></div>",
        f"{ARTICLE_TEXT}\n\n{TWO}\n\n{FIRST_PARAGRAPH}",
    ),
    "furniture inside": (
        f'<article><header><h1>Ferry day</h1><a href="/s">Share</a></header><p>{FIRST_PARAGRAPH}</p>'
        f'<div class="ad-slot">Buy</div><p hidden>No</p><div>{LINKS_HTML}</div><p>{TWO}</p>'
        f'<form><label>Mail</label><input></form><section class="comments">{COMMENTS_HTML}</section>',
        ARTICLE_TEXT,
    ),
    "wrappers": (
        f'<form><div class="layout-sidebar"><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "title apart": (
        f"<div>{LINKS_HTML}</div><h1>Ferry day</h1><div><p>{FIRST_PARAGRAPH}<p>{TWO}</div>",
        ARTICLE_TEXT,
    ),
    "own header": (
        '<div id="header"><h1>Site</h1></div><div><div class="post-header"><h1>Ferry day</h1></div>'
        f"<div><p>{FIRST_PARAGRAPH}</p><p>{TWO}</p></div></div>",
        ARTICLE_TEXT,
    ),
    "split": (
        f'<div>{LINKS_HTML}</div><div class="part">{ARTICLE_HTML}</div><div>Buy</div>'
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div>',
        f"{ARTICLE_TEXT}\n\n{FIRST_PARAGRAPH}",
    ),
    "nested parts": (
        f"<div>{LINKS_HTML}</div><div><h1>Ferry day</h1><p>Lead.</p><div><p>{FIRST_PARAGRAPH}</p><p>{TWO}</p></div>"
        "<p>End.</p></div>",
        f"Ferry day\n\nLead.\n\n{FIRST_PARAGRAPH}\n\n{TWO}\n\nEnd.",
    ),
    "blocks": (
        "<article><h2>A &amp;\n B</h2>loose<p>in<b>li</b>ne<br>and <a href=x>linked</a>"
        " &#233;&lt;p&gt;<ul><li>one<li>two</ul><script>var p = '</p>no';</script><!-- no -->"
        "<blockquote> q </article>",
        "A & B\n\nloose\n\ninline and linked é<p>\n\none\n\ntwo\n\nq",
    ),
    "deep": ("<div>" * 5000 + "deep", "deep"),
    "long": (
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 10_000,
        "\n\n".join([FIRST_PARAGRAPH] * 10_000),
    ),
    "broken": ("<![odd[ x ]]></div><p>still <i>read", "still read"),
    "plain": ("no markup", "no markup"),
    "only furniture": (
        f"<title>Site</title><nav>{LINKS_HTML}</nav><footer>All rights</footer>",
        "",
    ),
    "only links": (f"<div>{LINKS_HTML}</div>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = table(
        spark,
        "pages",
        [(None, layout, page_html) for layout, (page_html, _) in PAGES.items()],
    )
    return collect_dict(pages_df.withColumn("text", main_text("html")), "url", "text")


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(extracted, layout):
    assert extracted[layout] == PAGES[layout][1]


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page_id, url, page_html in (
        connect_duckdb(sample_dir).sql("FROM pages").fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(page_texts(spark, sample_dir)) == sort_rows(expected)


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    pages_df = table(spark, "pages", [(1, None, "<p>a")] * 2)
    assert collect_rows(pages_df.select(main_text("html"))) == [("a",), ("a",)]
    assert collect_rows(pages_df.limit(0).select(main_text("html"))) == []
