"""Tests for main text extraction from semantic, non-semantic and malformed HTML. All pages are synthetic."""

from __future__ import annotations

import html
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sidewatch.llm.extraction import extract_text, extract_main_text
from tests.llm.texts import CONFLICTING_COLUMNS, with_conflicting_columns, words
from tests.support import assert_rows_equal, make_df, collect_tuples

ONE, TWO, THREE, OTHER = (" ".join(words(Random(seed), 40)) for seed in range(4))
ARTICLE_TEXT = "\n".join(["Title", ONE, "Short.", TWO, THREE, "End."])

BODY_HTML = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p><p>End.</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(f"<div><b>reader{i}</b><p>{OTHER}</p></div>" for i in range(9))

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>
        <header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article><header><h1>Title</h1></header>{BODY_HTML}
        <footer>{OTHER}</footer></article><section><article><p>{OTHER[:60]}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer></body></html>""",
    "named": f"""<div id="cookieNotice"><p>{OTHER}</p></div><div class="page has-sidebar"><div class="post">
        <h1>Title</h1><span class="byline">By somebody</span><div class="text">{BODY_HTML}</div>
        <div id="comments">{COMMENTS_HTML}</div></div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "nameless": f"""<div>{LINKS_HTML}</div><div>{OTHER}</div><div><div><h1>Title</h1>{BODY_HTML}</div>
        <div>{COMMENTS_HTML}</div></div><div>{OTHER}</div>""",
    "nameless without a headline": f"""<div>{LINKS_HTML}</div><div><p>{OTHER}</p><p>Accept</p></div><div class="c7">
        <h2>Title</h2>{BODY_HTML}</div><div>{OTHER}</div>""",
    "remarks inside the article's box": f"""<div><h1>Title</h1><div class="a">{BODY_HTML}</div>
        <div class="b"><h3>9 remarks</h3>{COMMENTS_HTML}</div></div>""",
    "remarks as articles": f"""<div><h1>Title</h1>{BODY_HTML}</div>
        <div><article><p>{OTHER}</p><p>{OTHER}</p></article></div>""",
    "a sidebar beside the headline's box": f"""<div><div><h1>Site</h1></div><div class="a"><h2>Title</h2>{BODY_HTML}</div>
        <div class="b"><p>{OTHER}</p>{LINKS_HTML}</div></div>""".replace(
        "<h1>Site</h1>", '<h1><a href="/">Site</a></h1>'
    ),
    "an introduction and a body": f"""<main><div><header><h1>Title</h1></header><div class="a"><p>{ONE}<p>Short.</div>
        <div class="b"><p>{TWO}<p>{THREE}<p>End.</div></div><div class="c"><p>{OTHER}<p>{OTHER}</div></main>""",
    "sections after a lead": f"""<div><h1>Title</h1><p>{ONE}</p><div><h2>Short.</h2><p>{TWO}</div>
        <div><p>{THREE}<p>End.</div></div><div><p>{OTHER}<p>{OTHER}</div>""",
    "two like boxes around an advert": f"""<div class="x"><h1>Title</h1><p>{ONE}<p>Short.</div>
        <div class="y">{OTHER}</div><div class="x"><p>{TWO}<p>{THREE}<p>End.</div><div class="z">{COMMENTS_HTML}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{BODY_HTML}<td><p>{OTHER}<p>Buy<tr><td>{OTHER}</table>",
    "line breaks": f"{LINKS_HTML}<div>Title<br>{ONE}<br><br>Short.<br/>{TWO}<BR>{THREE}<br>End.</div>{LINKS_HTML}<p>Imprint</p>",
    "a box per paragraph": f"{LINKS_HTML}<div>Title</div>{BODY_HTML.replace('p>', 'div>')}{LINKS_HTML}",
    "interrupted": f"""<article><h1>Title</h1><div class="share">{LINKS_HTML}</div><p>{ONE}</p><div class="ad">{OTHER}</div>
        <section><h2>Short.</h2><ul><li>{TWO}</ul></section><form><p>{OTHER}</p><input></form><p hidden>{OTHER}</p>
        <blockquote>{THREE}</blockquote>{LINKS_HTML}<p>End.</p><article><p>{OTHER}</p></article></article>""",
    "inside a form": f"<form><div>{LINKS_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><footer>{OTHER}</footer></form>",
    "inside a wrapper": f'<nav><h1>Site</h1></nav><div class="sidebar-layout"><article><h2>Title</h2>{BODY_HTML}',
    "broken": f"""<script>var t = "</p><p>{OTHER}";</script><!-- <p>{OTHER}</p> --></div></b><nav>{LINKS_HTML}</nav>
        <ARTICLE><h1>Title</h1><p><b>{ONE}<br><p title="a > b">Sh<i>or</i>t.<p>{TWO}<p>{THREE}<p>End.<footer>{OTHER}""",
}
MALFORMED_HTML_FRAGMENTS = [
    "<div>x",
    "<b>x</i>",
    "<a href='",
    "<!--",
    "<script ",
    "<",
    "&#" + "9" * 5000,
    "<p =",
    "<h1>x",
]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(PAGES[layout]) == ARTICLE_TEXT


def test_content_boundaries_follow_text_density():
    def make_page(num_links: int) -> str:
        return (
            "<p>Lead</p><p>"
            + ONE
            + "</p>"
            + '<p><a href="/">link</a></p>' * num_links
            + "<p>Tail</p>"
        )

    assert extract_main_text(make_page(2)) == f"Lead\n{ONE}\nTail"
    assert extract_main_text(make_page(3)) == f"Lead\n{ONE}"
    assert (
        extract_main_text(make_page(3), window=4)
        == extract_main_text(make_page(3), surge=4)
        == f"Lead\n{ONE}\nTail"
    )


def test_extraction_resumes_after_low_density_gap():
    assert (
        extract_main_text(f"<div><p>{ONE}</p>{LINKS_HTML}<p>{TWO}</p></div>")
        == f"{ONE}\n{TWO}"
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p>\n a&nbsp;&amp;amp;\t&lt;b&gt; 1 < 2 <a href=x>&#x1F600;</a>&eacute </p><p> </p></article>"
    assert extract_main_text(page) == "a &amp; <b> 1 < 2 😀é"


@settings(deadline=None)
@given(
    st.lists(
        st.text(min_size=1).map(lambda text: " ".join(text.split())).filter(bool),
        min_size=1,
        max_size=5,
    )
)
def test_escaped_paragraphs_round_trip(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    page = f"<nav>{LINKS_HTML}</nav><div>{OTHER}</div><article><h1>Title</h1>{body}</article><div>{OTHER}</div>"
    assert extract_main_text(page) == "\n".join(["Title", *paragraphs])


@pytest.mark.parametrize("unit", MALFORMED_HTML_FRAGMENTS, ids=lambda unit: unit[:10])
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_main_text(unit * (300_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_extract_text_handles_edge_case_rows(spark):
    long_text = "\n".join([ONE] * 5_000)
    rows = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
        ("plain 😀", "plain 😀"),
    ]
    rows += [
        ("<p>" + long_text.replace("\n", "<p>"), long_text),
        *[(PAGES["named"], ARTICLE_TEXT)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "html string", rows).withColumn("text", lit(1))
    )
    assert_rows_equal(
        extract_text(pages_df),
        [(page, text, *CONFLICTING_COLUMNS, len(text)) for page, text in rows],
    )
    assert collect_tuples(extract_text(pages_df.limit(0))) == []
