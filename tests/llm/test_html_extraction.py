"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import html
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_row_occurrences,
    create_corpus_df,
    read_sample_rows,
)
from tiermill.llm.html_extraction import extract_main_text, main_text
from tiermill.llm.jobs import page_articles

FIRST_PARAGRAPH = "The river rose overnight, flooding cellars, fields and the only road into the village."
SECOND_PARAGRAPH = (
    "By noon, with pumps from three towns running, the water had begun to fall again."
)
NOISE = "Well, yes, I think, frankly, that this, too, is wrong, and long, and full of commas."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "<ul>" + f'<li><a href="/x">{NOISE}</a>' * 6 + "</ul>"
HEADLINE = "<h1>Flood</h1>"
STORY_WITH_HEADLINE = HEADLINE + STORY
COMMENT = f"<div><b>Ann</b><p>{NOISE}</p></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><nav>{LINKS}</nav><article>{STORY}</article><footer>{NOISE}",
        f"<header><h1>Site</h1><p>{NOISE}</header><div>{STORY}</div><aside><p>{NOISE}</aside>",
        f"<div><div>{LINKS}</div><div>{STORY}</div><div>Buy now</div></div>",
        f'<div class="post">{STORY}<div id="commentList">{f"<p>{NOISE}" * 30}</div></div>',
        f'<main><p>{FIRST_PARAGRAPH}<div class="ad-slot">{NOISE}</div>{LINKS}<p>{SECOND_PARAGRAPH}</main>',
        f"<article>{STORY}<form><p>{NOISE}<button>Go</button></form></article><p>{NOISE}",
        f'<div role="dialog"><p>{NOISE}</div>{STORY}<p hidden>x<p style="display: none">y',
        f'<form><div class="layout-sidebar"><main>{STORY}</main></div></form>',
        f'<body class="menu-open"><div class="has-sidebar">{STORY}</div>',
        f"<article><section><p>{FIRST_PARAGRAPH}</section><div><div><p>{SECOND_PARAGRAPH}</div></div></article>",
        f'<div class="part"><p>{FIRST_PARAGRAPH}</div><div>Buy now</div><div class="part"><p>{SECOND_PARAGRAPH}</div>',
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</table>",
        f'<script>x = "<p>{NOISE}</p>"</script><style>p{{}}</style><!-- <p>{NOISE} -->{STORY}',
        f'</div></b><![odd]><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<a href="cut',
        "<div>" * 5000 + STORY,
        f'<div class="text">{STORY}</div><div>{f"<div><b>Ann</b><p>{NOISE}</div>" * 4}</div>',
    ],
    ids=lambda page: page[:30],
)
def test_extracts_only_article_body(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<table><tr><td>{LINKS}<td>{STORY_WITH_HEADLINE}<td>{NOISE}</table>",
        f"<section>{STORY_WITH_HEADLINE}</section><section><h2>3 comments</h2>{COMMENT * 3}</section>",
        f"<section>{STORY_WITH_HEADLINE}</section><section>{COMMENT * 3}</section>",
        f"<body><p>{NOISE}</p><div>{STORY_WITH_HEADLINE}</div><p>&copy; 2020 The Site</p></body>",
        f"<article>{STORY_WITH_HEADLINE}<section><h2>Comments</h2>{COMMENT}</section></article>",
        f"<article>{STORY_WITH_HEADLINE}<section>{f'<article><p>{NOISE}</article>' * 3}</section></article>",
        f"<main>{STORY_WITH_HEADLINE}<h3>Comments (2)</h3>{COMMENT * 2}</main>",
        f"<div>{STORY_WITH_HEADLINE}</div><div>{COMMENT * 30}</div>",
        f"<article>{STORY_WITH_HEADLINE}</article><div>{COMMENT * 400}</div>",
        f"<div>{STORY_WITH_HEADLINE}</div><ol>{f'<li><b>Ann</b><p>{NOISE}' * 4}</ol>",
        f'<div class="post comments-open">{STORY_WITH_HEADLINE}</div>',
        f'<div><div class="title">{HEADLINE}</div><div class="text">{STORY}</div></div>',
        f'<main><header>{HEADLINE}</header><div class="content">{STORY}</div></main>',
        f"<div><h1>Site</h1><p>News daily</p></div><div>{STORY_WITH_HEADLINE}</div>",
        f"<h1>Site</h1><article>{STORY_WITH_HEADLINE}</article>",
        f"<header><h1>Site</h1><p>{NOISE}</header><div>{HEADLINE}{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
        f"<article>{HEADLINE}<b><p>{FIRST_PARAGRAPH[:20]}</b>{FIRST_PARAGRAPH[20:]}<p>{SECOND_PARAGRAPH}</article>",
        f'<div class="sidebar-right"><div>{STORY_WITH_HEADLINE}</div><div class="sidebar">{NOISE}</div></div>',
        f'<article><h1 id="social-side-effects">Flood</h1>{STORY}</article>',
    ],
    ids=lambda page: page[:30],
)
def test_extracts_only_headline_and_article_body(page):
    assert main_text(page).split("\n\n") == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_extraction_resumes_after_related_links_section():
    page = f"<article><p>{FIRST_PARAGRAPH}<h2>Related</h2><h3>Storm</h3><p>{NOISE}<h2>Noon</h2><p>{SECOND_PARAGRAPH}"
    assert main_text(page).split("\n\n") == [FIRST_PARAGRAPH, "Noon", SECOND_PARAGRAPH]


def test_labelled_steps_in_article_are_not_classified_as_comments():
    steps = f"<ol><li><b>One</b><p>{FIRST_PARAGRAPH}<li><b>Two</b><p>{SECOND_PARAGRAPH}</ol>"
    page = f"<div>{HEADLINE}{steps}</div><div>Buy now</div>"
    assert main_text(page).split("\n\n") == [
        "Flood",
        "One",
        FIRST_PARAGRAPH,
        "Two",
        SECOND_PARAGRAPH,
    ]


def test_extracts_all_article_blocks_in_document_order():
    page = f"""<article><header><h1>Flood &amp; ebb</h1></header>
        <p>A  <i>sh</i>ort\n one&#33;<br>Caf&eacute;&nbsp;&lt;b&gt;<p><a href="/x">A source</a>
        <h2 class="section-header">Then</h2>loose<ul><li>one<li>two</ul>
        <blockquote>{FIRST_PARAGRAPH}</blockquote><table><tr><td>1<td>2</table></article>"""
    blocks = [
        "Flood & ebb",
        "A short one! Café <b>",
        "A source",
        "Then",
        "loose",
        "one",
        "two",
    ]
    assert main_text(page).split("\n\n") == [*blocks, FIRST_PARAGRAPH, "1", "2"]


def test_keeps_post_headline_and_drops_site_header():
    post = f'<div class="post"><header><h1>Flood</h1></header>{STORY}</div>'
    page = f'<body class="single-post"><header><h1>Site</h1></header>{post}</body>'
    assert main_text(page).split("\n\n") == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_includes_prose_from_sibling_without_class_or_id():
    page = f'<div class="text">{STORY}</div><div>Buy now</div><div>{STORY * 3}</div>'
    assert main_text(page).split("\n\n") == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 4


def test_prefers_short_article_over_longer_unrelated_text():
    page = f"<div><div>{NOISE}</div></div><div><h1>Note</h1><p>Closed.</p></div>"
    assert main_text(page) == "Note\n\nClosed."


def test_selects_first_container_on_tie():
    assert main_text("<article><p>left</article><article><p>also</article>") == "left"


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{STORY * 10_000}</article>"
    pages = [(1, None), (2, ""), (3, f"<nav>{NOISE}</nav>"), (4, LINKS), (5, long_page)]
    pages += [(None, "plain words")] * 2
    result = extract_main_text(create_corpus_df(spark, pages), html="text")
    expected = [(n, "") for n in range(1, 5)] + [
        (5, "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000))
    ]
    assert count_row_occurrences(result, "doc_id", "text") == Counter(
        expected + pages[-2:]
    )
    assert_extra_columns_preserved(result)


def test_job_extracts_article_element_from_each_sample_page(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        return text, len(text)

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = Counter(
        (page_id, url, *extract_article(page)) for page_id, url, page in pages
    )
    assert count_row_occurrences(page_articles(spark, sample_dir)) == expected
