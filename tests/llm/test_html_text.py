"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
import time

import pytest

from storeline.llm import jobs
from storeline.llm.html_text import extract_main_text, main_text
from storeline.sources.files import create_literal_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_dataset_dir,
    read_fixture_table,
    collect_tuples,
)

A, B, C, CHATTER = (generate_text(seed, 45) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p><p>End.</p>"
ARTICLE_TEXT = "\n\n".join(["Title", A, "Short.", B, C, "End."])
NAV_LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Another page of this site</a>" * 12 + "</ul>"
)
LAYOUTS = {
    "semantic": f"""<header><p>{CHATTER}</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        </article><aside><p>{CHATTER}</p></aside></main><footer>{CHATTER}</footer>""",
    "named": f"""<div id=header>Site</div><div class="cookie-notice">{CHATTER}</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div><div id="comments">
        {f"<article><p>{CHATTER}</p></article>" * 9}</div>
        <div class='sidebar'>{CHATTER}</div></div>""",
    "nameless": f"""<div>{NAV_LINKS_HTML}</div><div><p>We use cookies.</p></div><div>{ARTICLE_HTML}</div>
        <div><p>{CHATTER}</p></div><div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>""",
    "long comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><p>{CHATTER * 5}</p></div>' * 4}</div>",
    "beside it in main": f"""<main><article>{ARTICLE_HTML}</article><div><p>{CHATTER * 9}</p></div>
        <article><h2>Read next</h2><p>{CHATTER}</p></article></main>""",
    "headline apart": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div><div>")
    + "</div></div>",
    "resumed": "<div>"
    + ARTICLE_HTML.replace(
        f"<p>{C}", f"{NAV_LINKS_HTML}<div><div><img></div></div><p>{C}"
    )
    + "</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><p>Buy now</table>",
    "one big form": f"<form><main>{ARTICLE_HTML}</main><label>Search</label><input></form>",
    "interrupted": "<div>"
    + ARTICLE_HTML.replace(
        "<p>Short", f"<div class=ad><p>{CHATTER}</p></div><form>Sign up</form><p>Short"
    )
    + "</div>",
    "sections": "<article><header><h1>Title</h1></header>"
    + "".join(
        f"<section><div><p>{p}</p></div></section>" for p in (A, "Short.", B, C, "End.")
    )
    + f"{NAV_LINKS_HTML}<footer>Share this</footer></article>",
    "invisible": f"""<title>Site</title><style>p {{}}</style><script>x = "</p><p>{CHATTER}"</script>
        <!-- <p>{CHATTER}</p> --><div hidden>{CHATTER}</div>
        <p style="display: none">x</p>{ARTICLE_HTML}""",
    "open for comments": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "beside a sidebar": f"""<div class="layout sidebar-right"><article>{ARTICLE_HTML}<div class=share>
        {CHATTER}</div></article><div class=sidebar>{CHATTER}</div></div><p>Imprint</p>""",
    "unmarked beside a sidebar": f"""<div class="layout sidebar-right"><div>{ARTICLE_HTML}</div>
        <div>{NAV_LINKS_HTML}</div><div hidden>{CHATTER}</div></div>""",
    "unclosed": f"<DIV CLASS=AD>Buy</DIV><ARTICLE>{ARTICLE_HTML.replace('</p>', '')}<script>var x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = """<p title="a > b">Fish &amp;amp; <b>ch</b>ips&nbsp;\n for&#x20;&euro;5<br>if 1 < 2,
        says <a href=x>Ann</a> &lt;p&gt;<br> <br>Next</p>"""
    assert main_text(page) == "Fish &amp; chips for €5 if 1 < 2, says Ann <p>\n\nNext"
    assert main_text("<nav><article><a name=top>One</p>Two") == "One\n\nTwo"


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<div>", "</b><i>", "<!--", "<script ", "9"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start = time.process_time()
    main_text("&#" + unit * 100_000)
    assert time.process_time() - start < 5


def test_edge_case_rows_and_empty_input(spark):
    duplicate_row = (3, "u", "<p>é😀</p>")
    long_row = (4, "u", f"<p>{A}</p>" * 8000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{A}</nav>"),
        duplicate_row,
        duplicate_row,
        long_row,
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, jobs.SCHEMAS["pages"])
    )
    texts = ["", "", "", "é😀", "é😀", "\n\n".join([A] * 8000)]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_blocks_from_fixture_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = collect_tuples(read_fixture_table("pages", "sf0.01"), "page_id", "html")
    expected = [(page_id, extract_article(page)) for page_id, page in pages]
    assert_rows(
        jobs.page_texts(spark, get_dataset_dir("sf0.01")), expected, "page_id", "text"
    )
