"""Tests for main text extraction. The HTML pages defined here are synthetic; some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adprism.llm import queries
from adprism.llm.main_text import extract_main_text, main_text
from tests.llm.support import EDGE_CASE_TEXTS, count_python_operators
from tests.support import collect_by_key, table

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, and by dawn the bridge was gone."
SECOND_PARAGRAPH = (
    "Volunteers, most of them students, filled sandbags until the rain stopped at noon."
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Ok.</p>"
)
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nOk."
LONG_COMMENT_HTML = (
    "<p>"
    + "First, let me say, with respect, that I disagree, and strongly, with all of it. "
    * 9
    + "</p>"
)
LINK_LIST_HTML = (
    "<ul>"
    + '<li><a href="/more">Another story, from our archive, that you may like</a>' * 6
    + "</ul>"
)
HTML_FRAGMENTS = '< > </ <! <![ <!-- --> p a li td div article form h1 script href= " & # ; , x'.split()
UNTITLED_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{LONG_COMMENT_HTML}</aside><footer>{LONG_COMMENT_HTML}</footer>",
    "named": f'<div id="siteHeader">Daily</div><div class="cookie-notice">{LONG_COMMENT_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="side_bar sidebar">{LONG_COMMENT_HTML}</div>',
    "unnamed": f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "longer comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{f"<article>{LONG_COMMENT_HTML}</article>" * 5}</section>',
    "comments inside": f'<article>{ARTICLE_HTML}<div class="comment-list">{LONG_COMMENT_HTML * 3}</div></article>',
    "furniture inside": f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{LONG_COMMENT_HTML}</div><p>{SECOND_PARAGRAPH}'
    f"<form>{LONG_COMMENT_HTML}<input></form><div><h3>More</h3>{LINK_LIST_HTML}</div><p>Ok.<footer>Filed under news</footer></article>",
    "sections": f"<article><section><h1>Flood</h1></section><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section>"
    "<div>Ok.</div></article>",
    "siblings": f'<div><h1>Flood</h1><div class="c"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Buy</div><div class="c">Ok.</div></div>',
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>Ok.<tr><td>Since 1999</table>",
    "misleading wrapper": f'<div class="has-sidebar comments-open"><main>{ARTICLE_HTML}</main><aside>{LONG_COMMENT_HTML}</aside></div>',
    "page in a form": f"<form><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><button>Send, now, please</button></form>",
    "hidden": f'<div hidden>{LONG_COMMENT_HTML}</div><div style="DISPLAY: none">{LONG_COMMENT_HTML}</div><div>{ARTICLE_HTML}</div>'
    f"<template>{LONG_COMMENT_HTML}</template><noscript>{LONG_COMMENT_HTML}</noscript><!-- {LONG_COMMENT_HTML} -->",
    "scripts": f'<title>Daily</title><style>p{{}}</style><script>x = "</div>{LONG_COMMENT_HTML}"</script><div>{ARTICLE_HTML}</div>',
    "unclosed": f"<div><label><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</b></span><p>Ok.",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><div>Ann</div><p>{SECOND_PARAGRAPH}</div>' * 6}</div><div>{FIRST_PARAGRAPH}</div>",
    "announced comments": f"<div>{ARTICLE_HTML}<div><h3>12 Comments</h3>{LONG_COMMENT_HTML * 3}</div></div>",
    "title apart": f'<div class="with-sidebar"><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Ok.</div></div>',
    "bare divisions": f"<div><div>Flood</div><div>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div><div>Ok.</div></div>",
    "no container": ARTICLE_HTML,
    "loose comments": f"<article>{ARTICLE_HTML}<h3>Comments</h3>{f'<div><b>Ann</b><p>{SECOND_PARAGRAPH}</div>' * 4}</article>",
    "listed comments": f"<div>{ARTICLE_HTML}<h2>3 comments</h2><ol>{f'<li><p>{SECOND_PARAGRAPH}' * 3}</ol><h2>Leave a reply</h2></div>",
    "wrapped heading": f"<div>{ARTICLE_HTML}</div><div><div><h3>Comments</h3></div><div>{LONG_COMMENT_HTML * 3}</div></div>",
    "responses": f"<div>{ARTICLE_HTML}</div><div><h3>4 Responses</h3>{LONG_COMMENT_HTML * 3}</div>",
    "discussion": f'<div>{ARTICLE_HTML}</div><div class="discussion">{LONG_COMMENT_HTML * 3}</div><div class="side">{LONG_COMMENT_HTML}</div>',
    "long unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><span>Ann</span>{LONG_COMMENT_HTML}</div>' * 6}</div>",
    "comments as articles": f"<article>{ARTICLE_HTML}</article><section>{f'<article>{LONG_COMMENT_HTML}</article>' * 5}</section>",
    "nested articles": f"<article>{ARTICLE_HTML}<section>{f'<article>{LONG_COMMENT_HTML}</article>' * 3}</section></article>",
    "linked site name": f'<div><h1><a href="/">Daily</a></h1></div><div class="a">{UNTITLED_ARTICLE_HTML}</div>',
    "logo": f'<div id="logo"><h1>Daily</h1></div><div>{UNTITLED_ARTICLE_HTML}</div>',
    "wrapper of both": f'<div class="content-sidebar-wrap"><div class="content">{UNTITLED_ARTICLE_HTML}</div>{LINK_LIST_HTML}</div>',
    "link bar": f"<article>{ARTICLE_HTML}<p><a href=a>Share</a> | <a href=b>Print</a> | <a href=c>Mail</a></article>",
    "inline adverts": f'<article>{ARTICLE_HTML}<ins class="ads">Buy</ins><div>- Advertisement -</div></article>',
    "custom tags": f"<app-header>{FIRST_PARAGRAPH}</app-header>\n<app-page>{ARTICLE_HTML}</app-page>\n<app-footer>{SECOND_PARAGRAPH}</app-footer>",
    "anchors": f'<article><h1 id="social-flood">Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<h2 id="related-work">Ok.</h2></article>',
    "glued names": f'<div id="mainmenu">{FIRST_PARAGRAPH}</div><div>{ARTICLE_HTML}</div><div id="rightsidebar">{LONG_COMMENT_HTML}</div>',
}
# Article content that resembles boilerplate, as (markup, expected lines) pairs.
BOILERPLATE_LOOKALIKES = {
    "chapter on comments": (
        f"<h2>Comments</h2><p>{FIRST_PARAGRAPH}<h2>Loops</h2><p>{SECOND_PARAGRAPH}",
        ["Comments", FIRST_PARAGRAPH, "Loops", SECOND_PARAGRAPH],
    ),
    "discussion": (
        f'<section id="discussion"><h2>Discussion</h2><p>{FIRST_PARAGRAPH}</section>',
        ["Discussion", FIRST_PARAGRAPH],
    ),
    "chapters": (
        f"<div>{f'<section><h2>Part</h2><p>{FIRST_PARAGRAPH}</section>' * 3}</div>",
        ["Part", FIRST_PARAGRAPH] * 3,
    ),
    "interview": (
        f"<div><b>Ann</b><p>{FIRST_PARAGRAPH}</div>" * 3,
        ["Ann", FIRST_PARAGRAPH] * 3,
    ),
    "custom inline tag": (
        "<p>It fell <time-ago>today</time-ago>.</p>",
        ["It fell today."],
    ),
    "heading on adverts": (
        f"<h2>Advertisement</h2><p>{FIRST_PARAGRAPH}",
        ["Advertisement", FIRST_PARAGRAPH],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize("part", BOILERPLATE_LOOKALIKES)
def test_preserves_content_that_resembles_boilerplate(part, container):
    markup, expected_lines = BOILERPLATE_LOOKALIKES[part]
    assert extract_main_text(
        f"<{container}>{ARTICLE_HTML}{markup}</{container}>"
    ) == "\n".join([EXPECTED_TEXT, *expected_lines])


def test_comment_count_below_title_does_not_truncate_article():
    actual = extract_main_text(
        f"<article><h1>Flood</h1><div><h4>3 comments</h4></div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>"
    )
    assert actual.startswith("Flood\n") and actual.endswith(
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_includes_high_scoring_sibling_in_article():
    page = f'<div class="a">{LONG_COMMENT_HTML * 2}</div><div class="b">{FIRST_PARAGRAPH}</div><div class="c"><div>{LONG_COMMENT_HTML}</div></div>'
    assert extract_main_text(page) == "\n".join([LONG_COMMENT_HTML[3:-5]] * 3)


def test_preserves_article_block_elements_in_document_order():
    blocks = "<ul><li>a<li>b<ol><li>c</ol></ul>loose<blockquote>d</blockquote><pre> e\n  f</pre>"
    blocks += "<table><tr><td>g<td>h</table>"
    page = f'<article><p>{FIRST_PARAGRAPH} See <a href="x">this</a>.</p>{blocks}<p><a href="y">Source</a></article>'
    assert extract_main_text(page).split("\n") == [
        f"{FIRST_PARAGRAPH} See this.",
        *"abc",
        "loose",
        "d",
        "e f",
        *"gh",
        "Source",
    ]


def test_html_entities_are_decoded_once_and_inline_markup_does_not_split_words():
    page = "<p> un<i>believ</i>able&nbsp;\n &amp;lt; &lt;b&gt; &#233;&#x1F64F; &#0000000065; &nosuch; 1 < 2 </p>"
    assert extract_main_text(page) == "unbelievable &lt; <b> é🙏 A &nosuch; 1 < 2"
    assert extract_main_text(f"a&#{'9' * 5000};") == "a\N{REPLACEMENT CHARACTER}"


def test_containers_are_ranked_by_commas_and_links_with_ties_resolving_to_first():
    def build_page(*paragraphs):
        return "".join(
            f'<div id="{n}">x<div><p>{text}<p>{text}</div></div>'
            for n, text in enumerate(paragraphs)
        )

    without_commas = FIRST_PARAGRAPH.replace(",", "-")
    assert (
        extract_main_text(build_page(without_commas, FIRST_PARAGRAPH))
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )
    assert (
        extract_main_text(
            build_page(
                f'<a href="x">{FIRST_PARAGRAPH[:30]}</a>{FIRST_PARAGRAPH[30:]}!',
                FIRST_PARAGRAPH,
            )
        )
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )
    assert (
        extract_main_text(build_page(FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper()))
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


@given(st.lists(st.text(st.characters(codec="utf-8")), max_size=5))
def test_arbitrary_paragraphs_round_trip_through_html(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    page = f'<nav>{LINK_LIST_HTML}</nav><div class="ad">{LONG_COMMENT_HTML}</div><article>{body}</article>'
    assert extract_main_text(page) == "\n".join(
        filter(None, (" ".join(text.split()) for text in paragraphs))
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_main_text("<div><b>" * 50_000 + FIRST_PARAGRAPH + "</i>" * 50_000)
        == FIRST_PARAGRAPH
    )
    assert (
        extract_main_text(f"<p>{FIRST_PARAGRAPH}" * 50_000 + "<p>End")
        == f"{FIRST_PARAGRAPH}\n" * 50_000 + "End"
    )
    for unclosed_markup in ("<a ", "<!--", "<![", '<a b="', "<script>"):
        assert (
            extract_main_text(FIRST_PARAGRAPH + unclosed_markup * 200_000)
            == FIRST_PARAGRAPH
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    sources = [
        None,
        "",
        f"<nav>{LINK_LIST_HTML}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        *EDGE_CASE_TEXTS[2:5],
    ]
    pages_df = table(
        spark, "html string, text int", [(source, 0) for source in sources]
    )
    result_df = pages_df.select(main_text("html").alias("text"))
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "",
        "One",
        "one",
    ]
    assert pages_df.limit(0).select(main_text("html")).isEmpty()


def test_query_extracts_article_from_every_page(spark, sample_dir):
    def extract_expected_text(source):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    pages = collect_by_key(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    result_df = queries.extract_page_texts(spark, sample_dir)
    expected = {
        page_id: (
            url,
            extract_expected_text(source),
            len(extract_expected_text(source)),
        )
        for page_id, (url, source) in pages.items()
    }
    assert collect_by_key(result_df, "page_id", "url", "text", "n_chars") == expected
    assert count_python_operators(result_df) == 1
