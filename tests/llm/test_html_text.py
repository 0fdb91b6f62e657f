"""Tests for main-text extraction from synthetic pages in several layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelake.llm.html_text import (
    extract_main_text,
    extract_article_text,
    smooth,
    two_means_threshold,
)
from storelake.llm.reports import page_texts
from storelake.sources.datasets import read_dataset
from tests.llm.corpus import generate_text, with_extra_columns
from tests.llm.pages import MARKUP_STYLES, PageGenerator
from tests.support import assert_rows_equal, create_df, get_sample_folder

BLOCKS = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 40),
    "Subheading",
    generate_text(3, 90),
    "End.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}</p><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*BLOCKS[1:])
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a></li>' for n in range(8))
NOTICE = f"<p>{generate_text(4, 30)}</p>"
COMMENT_THREAD = "".join(
    f'<div class="c9"><a href="/u">reader</a> <span>today</span><p>{generate_text(n, 60)}</p></div>'
    for n in range(10, 20)
)
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> </h1> <nav> <main> <article> </article> <br/> <b> </b> <td> "
    "<section> <script> </script> <svg> <![x <!-- --> < > & &#x110000; word <form>"
).split()
LAYOUTS = {
    "semantic": f"""<head><title>T</title><script>let a = "</p>";</script>
        <style>p{{}}</style></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{HEADLINE}<p>By the editors</p></header>
        <aside>{NOTICE}</aside>{BODY}<form>{NOTICE}</form><footer>{NOTICE}</footer></article>
        <section id="comments"><article>{COMMENT_THREAD}</article></section></main>""",
    "named": f"""<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">
        <div class="post">{HEADLINE}<div class="ad-slot">{NOTICE}</div>{BODY}
        <p hidden>{generate_text(5)}</p></div><div role="complementary">{NOTICE}</div></div>""",
    "unmarked": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{NOTICE}</div>
        <div class="x3">{HEADLINE}{BODY}<ul>{LINKS}</ul></div><div class="x4">{COMMENT_THREAD}</div>
        <div class="x5">{NOTICE}</div>""",
    "headline apart": f"""<div><ul>{LINKS}</ul></div><div>{HEADLINE}<div>{BODY}</div></div>
        <div>{NOTICE}</div>""",
    "table": f"""<form><table><tr><td><ul>{LINKS}</ul></td><td>{HEADLINE}{BODY}</td>
        <td>{NOTICE}</td></tr></table></form>""",
    "sections": f"""<ul>{LINKS}</ul><div>{HEADLINE}
        <section>{BODY.replace("<h2>", "</section><section><h2>")}</section></div>
        <div>{NOTICE}</div>""",
    "divs as paragraphs": f"""<div><ul>{LINKS}</ul></div><div>{HEADLINE}
        {"".join(f"<div>{block}</div>" for block in BLOCKS[1:])}</div><div>{COMMENT_THREAD}</div>""",
    "line breaks": f"<ul>{LINKS}</ul><div>{'<br><br>'.join(BLOCKS)}</div><div>{NOTICE}</div>",
    "bare": HEADLINE + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_extracts_article_from_random_layouts(style):
    pages = [PageGenerator(seed, style).page() for seed in range(1000, 1200)]
    assert (
        sum(extract_article_text(page).split("\n") == blocks for page, blocks in pages)
        >= 196
    )


def test_prefers_short_article_over_long_unmarked_notice():
    page = f"<ul>{LINKS}</ul><article><h1>Brief news</h1><p>{generate_text(2, 6)}</article>{NOTICE}"
    assert extract_article_text(page) == f"Brief news\n{generate_text(2, 6)}"


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> Fish\n\t&amp;amp; <b>chi</b>ps&nbsp;&#233; <a href=x>&lt;now&gt;</a><!--x--> </p>"
    assert extract_article_text(page) == "Fish &amp; chips é <now>"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([0, 0, 0, 2, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0.0])
    smoothed = smooth(ratios, 1.0)
    assert smoothed.sum() == pytest.approx(ratios.sum())
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        7,
        8,
        9,
        10,
        11,
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert "\n\n" not in extract_article_text("".join(fragments))


def test_edge_case_pages_produce_one_row_each(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "no markup 😀": "no markup 😀",
        "<div>" * 20_000 + "deep": "deep",
        "<p>broken off" + '<a b="' * 50_000: "broken off",
        "<p>again</p>" * 20_000: "\n".join(["again"] * 20_000),
        f"<p>&#{'9' * 5000};</p>": "�",
    }
    pages = with_extra_columns(
        create_df(spark, "html string", zip([*expected_by_html, *expected_by_html])),
        "text",
        "n_chars",
    )
    extracted_df = extract_main_text(pages).select("text", "n_chars")
    assert_rows_equal(
        extracted_df, [(text, len(text)) for text in expected_by_html.values()] * 2
    )


def test_extracts_article_blocks_from_sample_pages(spark):
    folder, expected = get_sample_folder("sf0.1"), []
    for page_id, url, page in read_dataset(spark, folder, "pages").collect():
        article = re.search("(?s)<article>(.*?)</article>", page)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, folder), expected)
