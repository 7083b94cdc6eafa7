"""Tests for main-text extraction on synthetic HTML pages with different layouts."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatgauge.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.corpus import make_df, generate_prose, with_clashing_columns

ONE, TWO, THREE, OTHER = (generate_prose(seed, 30) for seed in range(4))
ARTICLE = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}\n\n{THREE}"
FIRST_HALF = f"<p>{ONE}</p><p>Short.</p>"
SECOND_HALF = f"<p>{TWO}</p><p>{THREE}</p>"
BODY = f"<h1>Title</h1>{FIRST_HALF}{SECOND_HALF}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT = (
    f'<div class="c9"><a href="/u">reader</a> <span>today</span><p>{OTHER}</p></div>'
)
UNLINKED_COMMENT = f"<div><b>reader</b> <span>today</span><p>{OTHER}</p></div>"
LESSER_BODY = BODY.replace("h1", "h2")

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>{OTHER}</footer></article><section id="comments"><article>{COMMENT * 9}</article>
        </section></main><aside><p>{OTHER}</p></aside><script>let end = "</p>";</script>""",
    "named divisions": f"""<div class="cookieBar">{OTHER}</div><div id="header">{OTHER}</div>
        <div class="page has-sidebar"><div class="text"><h1>Title</h1>{FIRST_HALF}
        <div class="ad-slot">{OTHER}</div>{SECOND_HALF}<form><p>{OTHER}</p></form></div>
        <div class="sidebar"><p>{OTHER * 9}</p></div></div>""",
    "nameless divisions": f"""<div class="a1">{LINKS}</div><div class="b2"><div class="c3">{BODY}
        {LINKS}</div><div class="d4"><h3>About</h3><p>{OTHER}</p>{LINKS}</div>
        <div class="e5">{COMMENT * 12}</div></div><div class="f6">{OTHER}</div>""",
    "all in the body": f"""<div>{LINKS}</div>{BODY}<div><h3>Replies</h3>{COMMENT * 3}</div>
        <div><p>{OTHER}</p>{LINKS}</div>""",
    "split by an advert": f"""<div>{LINKS}</div><div><h1>Title</h1><div class="part">{FIRST_HALF}
        </div><div class="x7">Buy now, while stocks last</div><div class="part">{SECOND_HALF}</div>
        </div>""",
    "sections": f"""{LINKS}<article><header><h1>Title</h1></header><section>{FIRST_HALF}</section>
        <section>{SECOND_HALF}</section></article><article><h2>Next</h2><p>{OTHER}</article>""",
    "table": f"<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{BODY}<tr><td>{OTHER}</table>",
    "line breaks": f"{LINKS}<div>{ARTICLE.replace('\n', '<br> ')}</div><div>{LINKS}Contact</div>",
    "inside a form": f"<form><div>{LINKS}</div><div>{BODY}</div><input></form>",
    "no end tags": f"{LINKS}<div><h1>Title</h1><p><b>{ONE}<p>Short.<p>{TWO}</b><p>{THREE}",
    "hidden parts": f"<div>{BODY}<p hidden>{OTHER}</p><p style='display: none'>{OTHER}</p></div>",
    "bare": BODY,
    "more comments than text": f"""<div>{LINKS}</div><div class="k1">{LESSER_BODY}</div>
        <div class="k2"><h3>Comments</h3>{UNLINKED_COMMENT * 14}</div>""",
    "comments in the article": f"""<article>{BODY}<section><h3>3 Comments</h3>
        {UNLINKED_COMMENT * 3}</section></article>""",
    "one comment": f"<div>{LINKS}</div><div>{BODY}<div><h3>Comments (1)</h3>{COMMENT}</div></div>",
    "inline adverts": f"""<div><h1>Title</h1>{FIRST_HALF}<span class="advert">Buy now</span>
        {SECOND_HALF}<ins class="ad-unit">Sale</ins></div>""",
    "labelled advert": f"""<div><h1>Title</h1>{FIRST_HALF}<div class="q"><span>Advertisement</span>
        <p>Buy now, while stocks last</p></div>{SECOND_HALF}</div>""",
    "label of an empty slot": f"""<article><h1>Title</h1><div><p>Advertisement</p>{FIRST_HALF}
        {SECOND_HALF}</div></article>""",
    "rows of links": f"""<div><p><a href="/">Home</a> &gt; <a href="/n">News</a></p>{BODY}
        <p><a href="/s">Share</a> | <a href="/p">Print</a></p></div>""",
    "skip link": f'<a class="skip" href="#text">Skip to content</a>{BODY}',
    "wrapper named as furniture": f"""<div>{LINKS}</div><div class="content-sidebar-wrap">
        <div class="entry">{LESSER_BODY}</div><div class="sidebar">{LINKS}</div></div>""",
    "boxed headline": f"""<div>{LINKS}</div><div><div class="u"><h1>Title</h1></div>
        <div class="v">{FIRST_HALF}{SECOND_HALF}</div><div><h3>{OTHER}</h3></div></div>""",
    "boxed site name": f'<div class="u"><h1>Site</h1></div><div class="v">{BODY}</div>',
    "boxed paragraphs": f"""<div>{LINKS}</div><div><div><h1>Title</h1></div><div><div><p>{ONE}</div>
        <div><p>Short.</div><div><p>{TWO}</div><div><p>{THREE}</div></div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_text_density_finds_articles_without_semantic_markup(sample):
    pages = pq.read_table(sample / "pages.parquet")["html"].to_pylist()

    def strip_semantic_markup(html):
        for i, tag in enumerate(["div", "nav", "article", "footer", "h1"]):
            html = re.sub(rf"<(/?){tag}\b[^>]*>", rf'<\1div class="x{i}">', html)
        return html

    assert sum(
        main_text(strip_semantic_markup(html)) == main_text(html) for html in pages
    ) >= 0.95 * len(pages)


def test_blocks_are_decoded_trimmed_and_joined_in_order():
    html = """<article><h2> Fish &amp;\n chips </h2>loose<p>a <a href="/">li</a><i>nk</i>,<br>&#233;
        &lt;p&gt;<!-- unseen --></p><ul><li>one<li>two</ul>
        <table><tr><td>x<td>y</table></article>"""
    assert (
        main_text(html)
        == "Fish & chips\n\nloose\n\na link, é <p>\n\none\n\ntwo\n\nx\n\ny"
    )


def test_keeps_content_that_resembles_boilerplate():
    html = """<article><h1>Comments</h1><pre>x <span class="comment"># why</span></pre>
        <p><a href="/a">This</a> and <a href="/b">that</a>.</p><p><b>Sponsored</b> by nobody.</p>
        <table><tr><th>Comments<td>none</table></article>"""
    expected_blocks = [
        "Comments",
        "x # why",
        "This and that.",
        "Sponsored by nobody.",
        "Comments",
        "none",
    ]
    assert main_text(html).split("\n\n") == expected_blocks


def test_links_and_tags_lower_the_density():
    baseline = composite_density(300, 0, 3, 0, 0.2)
    assert (
        baseline
        > composite_density(300, 100, 3, 1, 0.2)
        > composite_density(300, 300, 3, 3, 0.2)
    )
    assert (
        baseline
        > composite_density(300, 0, 30, 0, 0.2)
        > composite_density(0, 0, 3, 0, 0.2)
        == 0
    )


_TAGS = "a href=x,p,div,div class=ad,td,tr,li,h1,article,main,nav,form,b,br,svg,script".split(
    ","
)
_HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in _TAGS),
    *(f"</{tag}>" for tag in _TAGS),
    "<",
    "<![x",
    "&#",
    "w ",
]


@given(
    st.lists(st.sampled_from(_HTML_FRAGMENTS + ["word"] * 9), max_size=60).map("".join)
)
def test_malformed_html_yields_whitespace_normalized_blocks(html):
    text = main_text(html)
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_handles_edge_case_pages(spark):
    paragraphs = generate_prose(7, 60_000).split("\n")
    cases = [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{OTHER}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = make_df(
        spark, "page_id BIGINT, html STRING, text INT", ((None, c[0], 0) for c in cases)
    )
    assert (
        extract_main_text(with_clashing_columns(pages_df))
        .select("html", "text")
        .collect()
        == cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
