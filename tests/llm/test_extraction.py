"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.extraction import (
    extract_main_text,
    gaussian_smoothing,
    html_to_main_text,
    two_means_threshold,
)
from tests.llm.support import index_by_id, prose, sample_rows
from tests.support import make_df, collect_sorted_tuples

BLOCKS = [prose(1, 60), "Short.", prose(2, 45), prose(3, 50), "The end."]
ARTICLE = "\n".join(["Title", *BLOCKS])
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
UNRELATED_TEXT = prose(9, 25)
REPLIES = "".join(
    f'<div><div><a href="/u">user{n}</a> <i>May {n}</i></div><p>{prose(n, 50)}</div>'
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>"
    f"{PARAGRAPHS}<aside><p>{UNRELATED_TEXT}</p></aside><footer>{UNRELATED_TEXT}</footer></article>"
    f'<section id="comments">{REPLIES}</section></main>',
    "named divisions": f'<body class="has-sidebar"><div class="cookieNotice">{UNRELATED_TEXT}</div><div class="with-sidebar">'
    f'<div class="post">{BODY}<div class="ad-slot">{UNRELATED_TEXT}</div></div><div id="sidebar"><p>{UNRELATED_TEXT}</p></div></div>',
    "bare divisions": f"<div>{MENU}</div><div>{UNRELATED_TEXT}</div><div>{BODY}</div><div><h3>Replies</h3>{REPLIES}</div>"
    f"<div>{MENU}<p>{UNRELATED_TEXT}</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{'<br><br>'.join(BLOCKS)}<td>{UNRELATED_TEXT}<tr><td>(c) us</table>",
    "divisions as paragraphs": f'<div class="x">{MENU}</div><div class="y"><h2>Title</h2>'
    + "".join(f'<div class="z">{block}</div>' for block in BLOCKS)
    + f'</div><div class="w">{MENU}{UNRELATED_TEXT}</div>',
    "form around all": f"<form>{MENU}<div>{BODY}</div><button>Go</button></form><form><p>{UNRELATED_TEXT}</p></form>",
    "sections": f"{MENU}<div><h1>Title</h1><section><p>{BLOCKS[0]}<p>{BLOCKS[1]}</section>"
    f"<section><p>{BLOCKS[2]}<p>{BLOCKS[3]}</section><section><p>{BLOCKS[4]}</section></div>{MENU}",
    "wrapped paragraphs": f"{MENU}<div><h1>Title</h1>{PARAGRAPHS.replace('<p>', '<div><p>').replace('</p>', '</div>')}",
    "longer replies": f'<div class="a no-ads">{BODY}</div><div class="b"><p>{prose(5, 200)}<p>{prose(6, 200)}</div>',
    "headed replies": f"<main>{BODY}<div><h3>2 Comments</h3><p>{prose(5, 900)}<p>{prose(6, 900)}</div></main>",
    "headline from the title": f"<title>Title | Us</title><div><p>{prose(5, 90)}<p>{prose(6, 90)}</div>"
    f"<div><h2>Title</h2>{PARAGRAPHS}</div>",
    "inserts": f'<article>{BODY.replace("<p>Short", "<div class=x9>Buy now</div><p>Short")}<article>{UNRELATED_TEXT}</article>',
    "flat": f"<title>x</title>{MENU}{BODY}{MENU}<div>(c) us</div>",
    "hidden parts": f'<div>{BODY}<p hidden>{UNRELATED_TEXT}</p><div style="DISPLAY: none"><p>{UNRELATED_TEXT}</div><!-- <p>{UNRELATED_TEXT} -->'
    f'<script>a = "</p>{UNRELATED_TEXT}"</script><style>p {{}}</style><noscript><p>{UNRELATED_TEXT}</p></noscript>{MENU}</div>',
    "cut off": f"<nav>{MENU}</nav><article>{BODY.replace('</p>', '')}<a href='/nex",
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(page):
    assert html_to_main_text(page) == ARTICLE


SPLIT_LAYOUTS = {
    "subheading": "<div><h1>Title</h1><p>{0}<p>{1}</div><div><h2>Part</h2><p>{2}<p>{3}</div>",
    "other class": '<div class="a"><h1>Title</h1><p>{0}<p>{1}</div><div class="b"><p>{2}<p>{3}</div>',
    "short end": "<div><h1>Title</h1><p>{0}<p>{1}<p>{2}</div><div><p>{3}</div>",
    "short start": '<div class="a"><p>{0}</div><div class="b"><h2>Part</h2><p>{1}<p>{2}<p>{3}</div>',
    "heading between": '<div><h1>Title</h1><p>{0}<p>{1}</div><h2>Part</h2><div class="b"><p>{2}<p>{3}</div>',
    "advert between": '<div><h1>Title</h1><p>{0}<p>{1}</div><div class="ad">Buy</div><div class="b"><p>{2}<p>{3}</div>',
    "wrapped": "<div><div><h1>Title</h1><p>{0}<p>{1}</div></div><div><div><h2>Part</h2><p>{2}<p>{3}</div></div>",
}
ENDINGS = {
    "nothing": "",
    "comments": f'<div class="comments"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>',
    "signed replies": REPLIES,
    "menu": f"<div>{MENU}<p>{UNRELATED_TEXT}</div>",
    "notice": "<div class=n><p>(c) us</div>",
}


@pytest.mark.parametrize("ending", ENDINGS.values(), ids=ENDINGS)
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS.values(), ids=SPLIT_LAYOUTS)
def test_extracts_article_split_across_divs_without_boilerplate(layout, ending):
    article = layout.format(*(prose(seed, 60) for seed in range(11, 15)))
    expected_lines = [
        line for line in re.split("<[^>]*>", article) if line not in ("", "Buy")
    ]
    assert html_to_main_text(f"<div>{MENU}</div>{article}{ending}") == "\n".join(
        expected_lines
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p>\n a&amp;b &lt;p&gt;\t&#233;&#x20AC; <b>bo</b>ld <a href=x>link</a> in a sentence."
    page += "<ul><li>x<li>y</ul>"
    assert html_to_main_text(page) == "a&b <p> é€ bold link in a sentence.\nx\ny"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = gaussian_smoothing(
        np.array([0, 0, 0, 2, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0.0]), 1
    )
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        7,
        8,
        9,
        10,
        11,
    ]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                f"<{slash}{tag}>"
                for slash in ("", "/")
                for tag in "p div a b li ul td tr h1 nav article html svg br".split()
            ]
            + [
                "<![x[",
                "<!",
                "<",
                "&#",
                "&#" + "9" * 5000,
                "\0",
                "&nbsp;",
                " text ",
                UNRELATED_TEXT,
                "<i class>",
                "<p/>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(seed, 30) for seed in range(8000)]
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "plain",
        "<div>" * 50_000 + "deep",
        "<p>".join(["<div>", *paragraphs]),
    ]
    pages_df = make_df(
        spark, "page_id BIGINT, html STRING", [*enumerate(pages), (3, "plain")]
    ).withColumn("text", lit(1))
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]
    assert texts == ["", "", "", "plain", "plain", "deep", "\n".join(paragraphs)]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_articles_from_sample_pages(spark, sample_folder):
    results = index_by_id(queries.page_texts(spark, sample_folder), "page_id")
    pages = sample_rows(sample_folder, "pages", "page_id")
    assert results.keys() == pages.keys()
    for page_id, page in pages.items():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected_text = "\n".join(filter(None, lines))
        assert (results[page_id]["text"], results[page_id]["n_chars"]) == (
            expected_text,
            len(expected_text),
        )
