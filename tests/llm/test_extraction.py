"""Tests for main content extraction, using synthetic HTML pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from callcast.llm import jobs
from callcast.llm.extraction import (
    cluster_threshold,
    extract_main_lines,
    main_text,
    gaussian_smooth,
)
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import collect_sorted_rows, run_sql

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
REMARK = generate_text(3, 45)
SMALL_PRINT = generate_text(4, 14)
ARTICLE_LINES = ["A headline", FIRST, "Short.", "One", "Two", SECOND, "The end."]
BODY_HTML = f"<p>{FIRST}</p><p>Short.</p><ul><li>One<li>Two</ul><p>{SECOND}</p><p>The <a href=x>end</a>.</p>"
ARTICLE_HTML = f"<h1>A headline</h1>{BODY_HTML}"
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word}</a></li>" for word in generate_text(5, 8).split()
    )
    + "</ul>"
)
COMMENTS_HTML = f"<div><a href=u>reader</a><p>{REMARK}</p></div>" * 4

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside><p>{REMARK}</p></aside><footer>{SMALL_PRINT}</footer>",
    "named": f"<body class=has-sidebar><div id=cookieBar>{REMARK}</div><div class=post>{ARTICLE_HTML}<p class=ad-slot>Buy</p>"
    f"<div id=comments>{COMMENTS_HTML}</div></div><form><p>{REMARK}</p><button>Send</button></form>",
    "unnamed": f"<div><div>{MENU_HTML}</div><div>{SMALL_PRINT}</div><div>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div></div>"
    f"<div>{MENU_HTML}<p>{SMALL_PRINT}</p></div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}{SMALL_PRINT}<tr><td>{SMALL_PRINT}</table>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<div>Imprint</div>",
    "headline apart": f"{MENU_HTML}<div><h1>A headline</h1></div><div>{BODY_HTML}</div><div><p>{SMALL_PRINT}</p></div>",
    "nested comments": f"<article><header><h1>A headline</h1><p>By someone</p></header>{BODY_HTML}{MENU_HTML}"
    f"<article><p>{REMARK}</p></article><footer>{SMALL_PRINT}</footer></article>",
    "form around all": f"<form>{MENU_HTML}<div class=sidebar-layout><div role=main>{ARTICLE_HTML}</div></div></form>",
    "form around unnamed": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{SMALL_PRINT}</div></form>",
    "misnamed": f"<div class=left-sidebar>{MENU_HTML}<div class=ad-supported>{ARTICLE_HTML}</div></div><div>{SMALL_PRINT}</div>",
    "titled": f"<title>A headline | Site</title><div><h2>A headline</h2>{BODY_HTML}</div><div><p>{REMARK * 5}</p></div>",
    "no paragraphs": f"{MENU_HTML}<div>{''.join(f'<div class=t>{line}</div>' for line in ARTICLE_LINES)}</div>{MENU_HTML}",
    "teasers": f"<div>{f'<article><a href=x>More</a><p>{SMALL_PRINT}</p></article>' * 3}</div><div>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_lines(LAYOUTS[layout]) == ARTICLE_LINES


@pytest.mark.parametrize("content", ["main", "div"])
@pytest.mark.parametrize(
    "second",
    ["<div>{}</div>", "<div class=more>{}</div>", "<section><div>{}</div></section>"],
)
def test_extracts_article_split_across_divs(content, second):
    a, b, c, d = (generate_text(seed, 50) for seed in range(10, 14))
    body_html = (
        f"<div><p>{a}</p><p>{b}</p></div><aside><p>{REMARK}</p></aside>"
        + second.format(f"<p>{c}</p><p>{d}</p>")
    )
    page = f"{MENU_HTML}<{content}><h1>T</h1>{body_html}<div>{COMMENTS_HTML}</div></{content}><div><p>{SMALL_PRINT}</p></div>"
    assert extract_main_lines(page) == ["T", a, b, c, d]


def test_decodes_entities_normalizes_whitespace_and_drops_hidden_content():
    page = """<title>Tab</title><script>x = "</p>"</script><article><p><b>Fish &amp;\n chi</b>ps&#33;<br>caf&eacute;
        <span class=ad>Buy</span><span hidden>secret</span><style>p {}</style><!-- note --><p>1 < 2"""
    assert extract_main_lines(page) == ["Fish & chips!", "café", "1 < 2"]
    assert (
        extract_main_lines(MENU_HTML)
        == extract_main_lines(f"<nav><p>{FIRST}</p></nav>")
        == extract_main_lines("")
        == []
    )


def test_smoothing_and_clustering():
    impulse_response = gaussian_smooth(np.eye(9)[4])
    assert impulse_response.sum() == pytest.approx(1) and impulse_response[
        3
    ] / impulse_response[4] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([9, 1, 2, 7, 1, 8])) == 7


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <article> </article> <main> <h1> <b> </b> <nav> <svg> <td> <![ <!-- < > & &# text"


@settings(database=None, deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.sampled_from([*HTML_FRAGMENTS.split(), "<a href=x>", " "]),
        max_size=25,
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_lines("".join(fragments))
    )


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_main_lines("<div><b>" * 30_000 + "deep &#" + "9" * 5_000 + ";") == [
        "deep �"
    ]
    assert extract_main_lines(LONG_TEXT.replace("\n", "<p>")) == LONG_TEXT.split("\n")


def test_returns_text_for_every_edge_case_row(odd_documents):
    rows = collect_sorted_rows(
        odd_documents.select("doc_id", main_text("text").alias("main"))
    )
    assert len(rows) == 11 and rows[:4] == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_TEXT.replace("\n", " ")),
    ]


def test_job_extracts_article_from_each_page(spark, medium_data):
    def extract_article(page):
        markup = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = collect_sorted_rows(run_sql("FROM pages", medium_data))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(jobs.main_texts(spark, medium_data)) == expected
