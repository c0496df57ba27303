"""Classify HTML elements using markup heuristics, before any text is scored."""

from __future__ import annotations

import re
from collections import Counter

from tiermill.llm.html_tree import HEADINGS, Block, Element

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Class/id keywords that explicitly name an article, and a broader set that suggests one.
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("body content main text".split())
# Qualified names such as "has-sidebar" or "tag-menu" do not describe the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings of comment and related-article sections, with digits and punctuation removed.
_APPENDIX_HEADINGS = frozenset(
    "comment, comments, reader comments, replies, responses, leave a comment, leave a reply, "
    "kommentare, commentaires, comentarios, related, related articles, related posts, "
    "related stories".split(", ")
)
_SUBHEADINGS = HEADINGS - {"h1"}
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Class/id keywords for site headers and article titles, respectively.
_HEADER_WORDS = frozenset("banner header masthead".split())
_TITLE_WORDS = frozenset("header headline title".split())
_STORY_PARAGRAPHS = 3


def find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements identified as boilerplate by their own or an ancestor's markup.

    Article wrappers are exempt regardless of class or id, as is a form wrapping the whole page.
    """
    h1_ancestors, paragraph_counts = set(), Counter()
    for element in reversed(elements):
        paragraph_counts[element.parent] += paragraph_counts[element] + (
            element.tag == "p"
        )
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
    wrappers = _find_article_wrappers(elements, h1_ancestors, paragraph_counts)
    appendices = _find_appendices(elements, blocks) | _find_nested_articles(
        elements, h1_ancestors
    )

    boilerplate, article_elements = set(), set()
    for element in elements:
        is_story = (
            element in h1_ancestors and element.tag == "div" and _is_story(element)
        )
        if (
            is_story
            or element.tag in ("article", "main")
            or element.parent in article_elements
        ):
            article_elements.add(element)
        is_title = element in article_elements and element in h1_ancestors
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or (
                element not in wrappers
                and (element in appendices or _has_boilerplate_hint(element, is_title))
            )
        ):
            boilerplate.add(element)
    return boilerplate


def has_article_hint(element: Element) -> bool:
    """Return whether an element's tag, classes or id suggest article content."""
    return element.tag in ("article", "main") or bool(
        _get_class_and_id_words(element) & _ARTICLE_WORDS
    )


def has_title_hint(element: Element) -> bool:
    """Return whether an element, assumed not to be boilerplate, is marked as an article header."""
    return element.tag in ("header", "hgroup") or bool(
        _get_class_and_id_words(element) & _TITLE_WORDS
    )


def _find_article_wrappers(
    elements: list[Element],
    h1_ancestors: set[Element],
    paragraph_counts: Counter[Element],
) -> set[Element]:
    """Find elements wrapping a headline and a body (several paragraphs, or most of the page's)."""
    wrappers = set()
    for element in reversed(elements):
        is_titled_article = element in h1_ancestors and (
            element.tag == "article"
            or paragraph_counts[element] >= _STORY_PARAGRAPHS
            or (
                2 * paragraph_counts[element] > paragraph_counts[elements[0]]
                and not _is_header(element)
            )
        )
        if is_titled_article or element.tag in ("body", "main") or element in wrappers:
            wrappers |= {element, element.parent}
    return wrappers


def _find_appendices(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find headings like "3 comments" and their siblings up to the next equal or higher heading."""

    def normalise_heading(block: Block) -> str:
        return " ".join(
            _LETTERS_PATTERN.findall("".join(text for _, text in block.parts).lower())
        )

    subheadings = (block for block in blocks if block.element.tag in _SUBHEADINGS)
    section_starts = {
        block.element
        for block in subheadings
        if normalise_heading(block) in _APPENDIX_HEADINGS
    }
    appendices, open_levels = set(), {}
    for element in elements if section_starts else ():
        if element.tag in HEADINGS and element.tag <= open_levels.get(
            element.parent, ""
        ):
            del open_levels[element.parent]
        if element in section_starts:
            open_levels.setdefault(element.parent, element.tag)
        if element.parent in open_levels:
            appendices.add(element)
    return appendices


def _find_nested_articles(
    elements: list[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Find articles nested in a titled article after its text, the HTML convention for comments."""
    nearest_article = {}
    articles_with_text = set()
    nested_articles = set()
    for element in elements:
        outer_article = nearest_article.get(element.parent)
        nearest_article[element] = (
            element if element.tag == "article" else outer_article
        )
        if element.tag == "p" and outer_article is not None:
            articles_with_text.add(outer_article)
        elif (
            element.tag == "article"
            and outer_article in articles_with_text
            and outer_article in h1_ancestors
        ):
            nested_articles.add(element)
    return nested_articles


def _get_class_and_id_words(element: Element) -> set[str]:
    """Split an element's classes and id into lowercase words, skipping qualified names.

    Heading ids are ignored because they usually just repeat the heading text.
    """
    if not element.attributes:
        return set()
    keys = ["class"] if element.tag in HEADINGS else ["class", "id"]
    names = " ".join(element.attributes.get(key) or "" for key in keys)
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in names.split()
    ]
    return set().union(*(words for words in word_sets if not words & _QUALIFIERS))


def _is_story(element: Element) -> bool:
    return bool(_get_class_and_id_words(element) & _STORY_WORDS)


def _is_header(element: Element) -> bool:
    has_header_word = element.tag not in HEADINGS and bool(
        _get_class_and_id_words(element) & _HEADER_WORDS
    )
    return (
        has_header_word
        or element.tag == "header"
        or element.attributes.get("role") == "banner"
    )


def _has_boilerplate_hint(element: Element, is_title: bool) -> bool:
    """Return whether an element is a form, a page header, hidden, or marked as boilerplate."""
    attributes = element.attributes
    return bool(
        element.tag == "form"
        or (not is_title and _is_header(element))
        or _get_class_and_id_words(element) & _BOILERPLATE_WORDS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
