"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskflow.llm.html_tree import parse_page
from riskflow.llm.main_text import extract_main_text, with_main_text
from riskflow.llm.queries import page_main_texts
from tests.llm.support import corpus_database
from tests.support import create_df, collect_sorted_tuples

FIRST_PARAGRAPH = "First, a paragraph that is long enough to count as prose, with commas, clauses and an end."
SECOND_PARAGRAPH = "Second, another paragraph of about the same length, which goes on, and then comes to a stop."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = f"<div><b>A reader</b><p>{FIRST_PARAGRAPH}</p></div>" * 6
HTML_FRAGMENTS = "<p> </p> <article> </article> <h1> <li> <td> <a <nav> > ' x , &# <br> </ <svg/>".split()
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long link to story {n}, with commas, and more</a>'
    for n in range(9)
)


@pytest.mark.parametrize(
    "markup",
    [
        BODY,
        f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY}</div><div>Imprint</div>",
        f"<header><h1>Site</h1></header><nav>Home</nav><main>{BODY}</main><aside>{BODY * 3}</aside><footer>c</footer>",
        f'<article>{BODY}<section id="comments">{BODY * 5}</section></article>',
        f'<div class="post">{BODY}</div><ol class="commentList"><li><article>{BODY * 4}</article></ol>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, now</div><form>Name<input></form><ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}',
        f"<div><div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div><div>Top</div></div>",
        f"<table><tr><td><a href=/>Home</a><br><a href=/a>About</a><td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>c 2024</table>",
        f'<body class="has-sidebar"><form><div class="with-sidebar"><main>{BODY}</main></div></form>',
        f'<DIV title="a > b">{BODY}<p hidden>x<p style="display: none">y</p><!-- <p>z --></DIV><script>"<p>s"',
        f'<div role="dialog">{BODY * 2}</div><div class="cookie_notice">{BODY}</div></span></div><div>{BODY}',
        f'<div class="layout has-sidebar"><div class="c1">{BODY}</div><div class="sidebar"><p>{FIRST_PARAGRAPH}</div></div>',
        f'<article class="post tag-social category-search comments-open">{BODY}</article>',
        f'<article><p>{FIRST_PARAGRAPH}<div>Advertisement</div><ins class="adsbygoogle">Buy</ins><p>{SECOND_PARAGRAPH}<p aria-hidden="true">x',
        f"<div>{BODY}</div><div><h3><b>12</b> comments</h3>{BODY * 4}</div>",
        f"<div><p>{FIRST_PARAGRAPH}<h3>Related stories</h3><h4>Elsewhere</h4><p>{FIRST_PARAGRAPH}<h2></h2><p>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_extracts_only_article_text(markup):
    assert extract_main_text(markup) == TEXT


@pytest.mark.parametrize(
    "markup",
    [
        f'<div class="x1">{FIRST_PARAGRAPH}</div><div class="k7"><h1>Title</h1>{BODY}</div><div class="q2">{COMMENTS_HTML}</div>',
        f"<div>{FIRST_PARAGRAPH}</div><div><h1>Title</h1>{BODY}</div><div><h3>Your say</h3>{COMMENTS_HTML}</div>",
        f'<div class="part-1"><h1>Title</h1><p>{FIRST_PARAGRAPH}</div><div class="z">{FIRST_PARAGRAPH}</div><div class="part-2"><p>{SECOND_PARAGRAPH}</div>',
        f'<main><header><h1>Title</h1><p>By someone</p></header><div class="text">{BODY}</div></main><p>{FIRST_PARAGRAPH}',
        f'<article><div class="entry-header"><h1>Title</h1><p>By someone</p></div>{BODY}</article>',
        f'<div class="has-sidebar"><div id="story"><h1>Title</h1>{BODY}</div></div><footer>{BODY * 9}</footer>',
        f'<div>Home, news, sport</div><h1>Title</h1><div id="content">{BODY}</div><div>{FIRST_PARAGRAPH}</div>',
        f"<div>Menu</div><h1>Title</h1><div>{BODY}</div><div>All rights reserved</div>",
        f'<h1>Title</h1><div class="entry-content no-ads">{BODY}</div><p>All rights reserved',
        f"<article><h1>Title</h1>{BODY}<section>{f'<article>{BODY}</article>' * 3}</section></article>",
        f"<article><h1>Title</h1><article>{BODY}</article></article>",
        f"<div><h1>Title</h1>{BODY}<h3>Comments (6)</h3>{COMMENTS_HTML}</div>",
        f"<form><div><a href=/>Home</a></div><div><h2>Title</h2>{BODY}</div></form>",
        f'<div id="content-sidebar-wrap"><div id="content"><h2>Title</h2>{BODY}</div><div id="sidebar">{BODY}</div>',
        f'<div class="post"><h2>Title</h2>{BODY}</div><div class="post-comments"><h2>Your say</h2>{BODY * 4}</div>',
        f"<table><tr><td><a href=/>Home</a><td><h1>Title</h1>{BODY}<td><p>{FIRST_PARAGRAPH}</table>",
    ],
)
def test_title_is_kept_and_used_to_locate_article(markup):
    assert extract_main_text(markup) == f"Title\n{TEXT}"


def test_preserves_all_article_blocks_in_order():
    markup = (
        "<title>Tab</title><article><header><h1>A <i>title</i></h1><p>By someone</p></header>"
        f"<section><h2 id=related-work>Part</h2>{BODY * 3}</section>"
        "<p><b>Un<i>closed</i><br><p>Ok.<ul><li>a<li>b<br>c</ul>"
        "<blockquote>x &amp;amp;\n\t&lt;y&gt; &#233;&nbsp;1 < 2</blockquote><p><a href=/s>Source</a></article>"
    )
    blocks = [
        "A title",
        "Part",
        *[TEXT] * 3,
        "Unclosed",
        "Ok.",
        "a",
        "b",
        "c",
        "x &amp; <y> é 1 < 2",
        "Source",
    ]
    assert extract_main_text(markup) == "\n".join(blocks)


def test_keeps_short_sections_under_title_alongside_long_section():
    sections = f"<section><h2>a</h2><p>Short.</section><section>{BODY * 4}</section><section><p>Bye.</section>"
    assert extract_main_text(
        f"<div><h1>Title</h1>{sections}</div><div>Imprint</div>"
    ) == "\n".join(["Title", "a", "Short.", *[TEXT] * 4, "Bye."])
    assert extract_main_text(
        f"<div><h1>Title</h1><ul><li>a<li>b</ul><div>{BODY * 4}</div><p>End.</div><p>Top"
    ) == "\n".join(["Title", "a", "b", *[TEXT] * 4, "End."])


def test_ranks_unmarked_containers_by_commas_and_link_density():
    plain_text = "word " * 30
    link_html = f'<a href="/">{"word, " * 200}</a>'
    assert (
        extract_main_text(
            f"<div>{plain_text}</div><div>{'a, ' * 40}</div><div>{link_html}</div>"
        )
        == ("a, " * 40).strip()
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<b></p>", "<a x='", "<", "<!--", "<p a=", "</div ", "&#1"]
)
def test_pathological_markup_takes_linear_time(piece):
    assert extract_main_text(
        f"<article>{BODY}</article>" + piece * 50_000 + "1" * 5000
    ).startswith(TEXT)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_nonempty_whitespace_normalized_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_with_main_text_handles_edge_case_pages(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (4, BODY * 10_000),
        (None, "plain"),
        (None, "plain"),
    ]
    pages_df = create_df(spark, "page_id long, html string", pages).withColumn(
        "text", F.lit(0)
    )
    expected = [
        (None, "plain"),
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join([TEXT] * 10_000)),
    ]
    assert (
        collect_sorted_tuples(with_main_text(pages_df), "page_id", "text") == expected
    )
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_elements(spark, large_data_dir):
    articles_sql = "SELECT page_id, regexp_extract(html, '(?s)<article>(.*)</article>', 1) FROM pages ORDER BY 1"
    with corpus_database(large_data_dir) as database:
        expected = [
            (page_id, _extract_block_text(article))
            for page_id, article in database.sql(articles_sql).fetchall()
        ]
    assert (
        collect_sorted_tuples(page_main_texts(spark, large_data_dir), "page_id", "text")
        == expected
    )


def _extract_block_text(article):
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def test_unclosed_link_does_not_affect_article_extraction():
    content_html = f'<div><h1>Title</h1>{BODY}<a href=/a></a><a href=/b></a></div><div class="z">{FIRST_PARAGRAPH}</div>'
    assert (
        extract_main_text(f"<a href=/>Home{content_html}")
        == extract_main_text(f"<a href=/>Home</a>{content_html}")
        == f"Title\n{TEXT}"
    )


def test_blocks_inside_closed_links_count_as_link_text():
    teasers = f"<a href=/a><div>{FIRST_PARAGRAPH}</div></a>" * 2
    assert (
        extract_main_text(f"<div><h1>Title</h1>{BODY}<div>{teasers}</div></div>")
        == f"Title\n{TEXT}"
    )


def test_heading_is_closed_by_end_tag_of_any_level():
    assert parse_page(f"<h1>Title</h2>{BODY}") == parse_page(f"<h1>Title</h1>{BODY}")


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f'<div id="{element_id}"><p>{FIRST_PARAGRAPH}</p></div>'
            for element_id in ("adbox", "cookiebar", "disqus_thread", "respond")
        ),
        "<label>Name</label><datalist><option>Ada</datalist>",
        '<div class="widget-header"><h3>Popular</h3></div>',
        "<header><nav><h2>Sections</h2></nav></header>",
        "<header><h3>3 comments</h3></header>",
        f"<article><header><h4>A reader</h4></header><p>{FIRST_PARAGRAPH}</p></article>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        extract_main_text(f"<article><h1>Title</h1>{BODY}{furniture}</article>")
        == f"Title\n{TEXT}"
    )


def test_keeps_headings_in_article_and_section_headers():
    header = "<header><hgroup><h2>Title</h2><h3>Subtitle</h3></hgroup><p>By someone</p></header>"
    section = f'<section><div class="section-header"><h3>Part</h3></div><p>{SECOND_PARAGRAPH}</p></section>'
    markup = f"<header><h2>Site</h2></header><article>{header}<p>{FIRST_PARAGRAPH}</p>{section}</article>"
    assert (
        extract_main_text(markup)
        == f"Title\nSubtitle\n{FIRST_PARAGRAPH}\nPart\n{SECOND_PARAGRAPH}"
    )


def test_removes_only_inline_ads_from_sentences():
    sentence = 'See <a class="related" href=/a>this</a> and <b class="search-term">that</b><i class="ad"> Buy</i>.'
    markup = (
        f'<article>{BODY}<p>{sentence} <a class="share" href=/s>Share</a></p></article>'
    )
    assert extract_main_text(markup) == f"{TEXT}\nSee this and that."
