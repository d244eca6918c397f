"""Tests for main text extraction across a range of HTML layouts. All pages are synthetic test data."""

import html
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from servocast.llm import plans
from servocast.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from tests.llm.support import (
    generate_random_text,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)

ONE = generate_random_text(1, 60)
TWO = generate_random_text(2, 45)
OTHER = generate_random_text(3, 25)
BODY = f"<p>{ONE}</p><h2>Part two</h2><p>{TWO}</p><p>End.</p>"
EXPECTED_ARTICLE_TEXT = f"Title\n{ONE}\nPart two\n{TWO}\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a></li>' for word in OTHER.split()[:8])
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main>
        <article><header><h1>Title</h1><p>By me</p></header>{BODY}<footer>{OTHER}</footer></article>
        <aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>""",
    "named": f"""<div id="topNav">{OTHER}</div>
        <div class="post has-sidebar"><h1>Title</h1><div class="ad-slot">{OTHER}</div>{BODY}</div>
        <div class="cookie-notice"><p>{OTHER}</p></div><div id="comments">{f"<p>{OTHER}</p>" * 30}</div>""",
    "unnamed": f"""<div>{MENU}</div><div><div><h1>Title</h1>{BODY}</div><div><h3>More</h3><p>{OTHER}</p>{MENU}</div>
        </div><div><div><b>Ann</b><p>{OTHER}</p></div><div><b>Bo</b><p>{OTHER}</p></div></div><div>Imprint</div>""",
    "divisions": f"<div>{MENU}</div><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>Imprint</div>",
    "flat": f"<div>{MENU}</div><div>Buy now</div><h1>Title</h1>{BODY}<div>All rights kept</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{ONE}<br>Part two<br><br>{TWO}<br>End.<tr><td>Imprint</table>",
    "sections": f"""<div>{MENU}</div><div><h1>Title</h1><section><p>{ONE}</p><h2>Part two</h2></section>
        <section><p>{TWO}</p><p>End.</p></section></div><div>{MENU}</div>""",
    "framed": f'<form><div class="layout-sidebar"><div><h1>Title</h1>{BODY}</div><nav>{MENU}</nav></div></form>',
    "replies": f"<article><h1>Title</h1>{BODY}<article><p>{OTHER}</p></article><form><p>{OTHER}</p></form></article>",
    "teasers": f"<div><h1>Title</h1>{BODY}</div>{MENU}<div><article><h3>Next</h3><p>{OTHER}</p></article></div>",
    "unclosed": f"""<article><h1>Title</h1><p><b>{ONE}<br><p class="ad">{OTHER}
        <h2>Part two</h2><p>{TWO}<p hidden>no<p>End.""",
    "stateful": f'<html class="nav-open"><body style="display: none"><article><h1>Title</h1>{BODY}</article>',
    "custom": f"""<app-root class="sidebar-open"><x-menu class="menu">{OTHER}</x-menu>
        <article><h1>Title</h1>{BODY}</article></app-root>""",
    "blog": f"""<header><h1>Site</h1></header><div class="post"><div class="entry-header"><h1>Title</h1></div>
        <div>{BODY.replace("<h2>", '<h2 id="related-work" class="section-header">')}</div></div>""",
    "labelled": f"""<main><h1>Title <span class="ad">Buy</span></h1><div aria-label="Advertisement">{OTHER}</div>
        <div><small>Advertisement</small><p>{OTHER}</p></div>{BODY}<h3>2 Comments</h3><p>{OTHER}</p></main>""",
    "discussed": f"""<div><p>Advertisement</p><h2>Title</h2>{BODY}</div>
        <div><h3>Comments (30)</h3>{f"<p>{TWO}</p>" * 30}</div>""",
    "signed": f"""<main><h1>Title</h1>{BODY}<div>{f"<div><b>Ann</b> says:<p>{OTHER}</p></div>" * 30}</div></main>""",
    "answerable": f"""<main><div><h1>Title</h1>{BODY}</div>
        <ol>{f'<li><p>Bo</p><p>{OTHER}</p><p><a href="#new">Reply</a></p></li>' * 2}</ol></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p>"</script></head><body>'
    assert main_text(head + LAYOUTS[layout]) == EXPECTED_ARTICLE_TEXT


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Title</h1><h2>Comments</h2>{BODY}</article>"
    assert main_text(page) == EXPECTED_ARTICLE_TEXT.replace("Title", "Title\nComments")


def test_article_quotes_are_not_treated_as_comments():
    quotes = f"<div><p>Ann said:</p><blockquote>{OTHER}</blockquote></div>" * 2
    assert (
        main_text(f"<main><h1>Title</h1>{BODY}{quotes}</main>")
        == EXPECTED_ARTICLE_TEXT + f"\nAnn said:\n{OTHER}" * 2
    )


def test_link_only_paragraph_is_kept_within_body_but_dropped_after_it():
    link = '<p><a href="/report">The whole report</a></p>'
    page = f"<div>{MENU}</div><div><h1>Title</h1>{BODY.replace('<h2>', f'{link}<h2>')}{link}</div>"
    assert main_text(page) == EXPECTED_ARTICLE_TEXT.replace(
        "Part two", "The whole report\nPart two"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = '<p> Fish &amp;\n\tch<b>i</b>ps&#33; <a href="x">See &lt;this&gt;</a><!-- no --><button>Like</button></p>'
    assert main_text(page) == "Fish & chips! See <this>"


@pytest.mark.parametrize(
    "ending",
    ['<a href="x', "<a " * 20_000, "<!-- open"],
    ids=["tag", "tags", "comment"],
)
def test_ignores_truncated_markup(ending):
    assert main_text(f"<p>Fish &amp; chips{ending}") == "Fish & chips"


def test_smoothed_density_threshold_keeps_short_line_between_dense_lines():
    density = gaussian_smooth(np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 0.0]))
    assert np.flatnonzero(density >= cluster_threshold(density)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


HTML_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<article>|</body>|<body>|<h1>|<header>|<main>|<td>|<a href>|<nav>|<br>|</span>"
    "|<span hidden>|<![x|<!--|<|&#|&|text |<h2>|Comments|Advertisement|<x-y class=header>|<li>|Reply"
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split("|")), max_size=25))
@example(["<div>", "<h1>", "<a href>", "text "])
def test_handles_malformed_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "plain &#" + "9" * 5000,
        "<div>" * 20_000 + "deep",
        f"<p>{ONE}</p>" * 5000,
    ]
    texts = [
        "",
        "",
        "",
        "plain \N{REPLACEMENT CHARACTER}",
        "deep",
        "\n".join([ONE] * 5000),
    ]
    schema = "page_id long, url string, html string, text string"
    rows = [(None, None, "same", "own")] * 2 + [
        (page_id, "url", page, "own") for page_id, page in enumerate(pages)
    ]
    expected = [(None, None, "same", 4)] * 2 + [
        (page_id, "url", text, len(text)) for page_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(extract_main_text(table(spark, rows, schema))) == expected
    )
    assert extract_main_text(table(spark, [], schema)).collect() == []


def test_query_returns_article_text_for_every_page(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_sample_table("pages")
    )
    assert (
        collect_sorted_tuples(
            plans.page_texts(spark, get_sample_dir()), "page_id", "text"
        )
        == expected
    )
