"""Tests for main text extraction. All pages, reader comments and notices here are synthetic."""

import re
import time
from html import unescape

import pytest

from reelwright.llm.main_text import (
    BlockRules,
    extract_main_text,
    select_main_blocks,
    split_blocks,
)
from reelwright.llm.queries import page_texts
from tests.llm.support import collect_sorted, read_table_rows

FIRST, SECOND, REMARK = (
    f"The {subject} was seen by all of the people in the town, and it is said that they came from far away to look "
    "at it for as long as the light of the day would let them stay."
    for subject in ("comet", "whale", "post")
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News of the day</a></ul>'


def lines(html):
    return [
        block.text for block in select_main_blocks(split_blocks(html), BlockRules())
    ]


def test_uses_block_heuristics_without_semantic_markup():
    keywords = "cheap flights hotels rentals cruises insurance tickets holidays resorts tours deals offers"
    page = (
        f"<div>{MENU_HTML}Log in</div><div>{keywords}</div><div><h2>Sightings</h2><p>{FIRST}<p>Then night fell.<p>{SECOND}"
        f"<p>The end.</div><div>Back to top</div>{MENU_HTML}<div>&copy; {REMARK}</div>"
    )
    assert lines(page) == ["Sightings", FIRST, "Then night fell.", SECOND, "The end."]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    blocks = [
        MENU_HTML,
        "Between menus",
        MENU_HTML,
        FIRST,
        "One",
        "Two",
        SECOND,
        "Before a menu",
        MENU_HTML,
    ]
    assert lines("".join(f"<div>{block}</div>" for block in blocks)) == [
        FIRST,
        "One",
        "Two",
        SECOND,
    ]


def test_removes_marked_boilerplate_even_if_it_contains_prose():
    page = f"""<body class="has-sidebar"><header>{REMARK}</header><div id="cookie-notice">{REMARK}</div><form><main>
        <article class="tag-social"><header><h1>Sightings</h1>By a writer</header><p>{FIRST}</p>
        <div class=ad>{REMARK}</div><p hidden>{REMARK}</p><p>1 2 3</p><button>Share</button>{MENU_HTML}</article>
        <section id='comments'><article>{REMARK}</article></section></main></form><aside>{REMARK}</aside>{REMARK}"""
    assert lines(page) == ["Sightings", FIRST, "1 2 3"]


def test_keeps_prose_outside_short_content_region():
    assert lines(
        f'<div class="post-date">Today</div>{MENU_HTML}<div><p>{FIRST}</div>'
    ) == [FIRST]
    assert lines(
        f"<article>Read on</article>{MENU_HTML}<div><p>{FIRST}<p>{SECOND}</div>"
    ) == [FIRST, SECOND]


@pytest.mark.parametrize(
    "opening",
    [
        "<form><article>",
        "<nav><article>",
        "<div id=sidebar-wrap><article>",
        "<article class=comments-open>",
    ],
)
def test_keeps_article_inside_wrapper_marked_as_boilerplate(opening):
    page = f"{opening}<header><h1>Sightings</h1>By a writer</header><p>{FIRST}<div class=ad>{REMARK}</div></article>"
    assert lines(f"{page}Log in<footer>{REMARK}</footer>") == ["Sightings", FIRST]


def test_recognizes_camel_case_class_names():
    boilerplate = "".join(
        f'<div CLASS="{name}">{REMARK}</div>'
        for name in ("cookieBanner", "commentList", "sideBar")
    )
    assert lines(
        f'<div class="hasSidebar"><p>{FIRST}</p>{boilerplate}<p style="DISPLAY: None">{SECOND}</div>'
    ) == [FIRST]


def test_teasers_and_comments_are_not_selected_as_main_text():
    teaser = (
        f"<aside><article><header><h1>Elsewhere</h1></header>{REMARK}</article></aside>"
    )
    assert lines(f"{teaser}<div>{FIRST}</div>") == [FIRST]
    assert lines(f"{teaser}<article>Brief</article>") == ["Brief"]
    assert (
        lines(
            f'<article></article><div id="comments"><article>{REMARK}</article></div>'
        )
        == []
    )


@pytest.mark.parametrize(
    "heading", ["Comments", "12 <b>Kommentare</b>", "Comentarios (1,024):"]
)
def test_removes_comment_sections_identified_only_by_heading(heading):
    comments_html = f"<h3>{heading}</h3><div><h4>A reader</h4><p>{REMARK}</div><article>{REMARK}</article>"
    assert lines(f"<div><p>{FIRST}</div><div>{comments_html}</div>") == [FIRST]
    assert lines(f"<article><p>{FIRST}{comments_html}<p>{SECOND}</article>") == [
        FIRST,
        SECOND,
    ]
    assert lines(
        f"<div><p>{FIRST}</div>{comments_html}<div><h2>Later</h2><p>{SECOND}</div>"
    ) == [FIRST, "Later", SECOND]


def test_keeps_article_text_after_comments_heading():
    assert lines(f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}</article>") == [
        FIRST,
        "Comments",
        SECOND,
    ]
    assert lines(f"<div><h4>3 comments</h4></div>{MENU_HTML}<div><p>{FIRST}</div>") == [
        FIRST
    ]


def test_keeps_text_without_known_stop_words():
    cjk_text = "彗星 町 人々 遠方 夕方 " * 12
    assert lines(f"{MENU_HTML}<div><p>{FIRST}<p>{cjk_text}</div>{MENU_HTML}") == [
        FIRST,
        cjk_text.strip(),
    ]
    assert (
        lines(f"{MENU_HTML}<div><p>{cjk_text}<p>{cjk_text}</div>{MENU_HTML}Log in")
        == [cjk_text.strip()] * 2
    )


def test_extracts_corpus_articles_without_semantic_markup(corpus):
    pages = [page["html"] for page in read_table_rows(corpus, "pages") if page["html"]]
    stripped_pages = (
        re.sub(r"<(/?)(?:article|div|footer|nav)\b[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        lines(page) == lines(stripped) for page, stripped in zip(pages, stripped_pages)
    ) >= 0.9 * len(pages)


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<!DOCTYPE html><title>No</title><article><script>t="</p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->
        <P title="a>b">  Fish\n&amp;&nbsp;ch<b>i</b>ps &lt;b&gt; &#233;&#x1F600;
        1 < 2<svg/><br>next<br> <br>apart<p>open"""
    assert lines(page) == ["Fish & chips <b> é😀 1 < 2 next", "apart", "open"]


def test_recovers_from_unclosed_cell_and_oversized_character_reference():
    assert lines(
        f'<table><tr><td class="menu">Home<td>&#{"9" * 5000}; {FIRST}</table>'
    ) == [f"\ufffd {FIRST}"]


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<div>", "<b></i>", "<!--", "<script>", "<p>word", "&"],
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    lines(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_empty_and_very_long_pages(spark):
    pages = [None, "", MENU_HTML, "plain words", f"<p>{FIRST}" * 20_000]
    rows = collect_sorted(
        extract_main_text(
            spark.createDataFrame(enumerate(pages), "doc_id bigint, html string")
        )
    )
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        "plain words",
        "\n".join([FIRST] * 20_000),
    ]


def test_job_extracts_exact_article_text_for_each_page(spark, corpus):
    rows_by_page_id = {row.page_id: row for row in page_texts(spark, corpus).collect()}
    for page in read_table_rows(corpus, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = [
            " ".join(unescape(re.sub("<.*?>", "", block)).split())
            for block in article.split("<p>")
        ]
        expected_text = "\n".join(filter(None, blocks))
        assert rows_by_page_id.pop(page["page_id"]) == (
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        )
    assert not rows_by_page_id
