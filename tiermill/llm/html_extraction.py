"""Extract the main article from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weights. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tiermill.functions import ColumnOrName
from tiermill.llm.batches import map_chunks
from tiermill.llm.html_hints import find_boilerplate, has_article_hint, has_title_hint
from tiermill.llm.html_tree import HEADINGS, Block, Element, parse_page

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "li", "dd", "dt", "figcaption"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dl", "ol", "ul", "table", "figure"}
_COMMENT_TAGS = frozenset("article blockquote div li section".split())
_LEGAL_NOTICE = re.compile(
    r"©|\ball rights reserved\b|\buses? cookies\b", re.IGNORECASE
)
_COMMAS = ",，、،"
# Weight of a paragraph's score for its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Shorter paragraphs get a fractional length score and contribute only to their own container.
_MIN_PARAGRAPH_CHARS = 25
_BYLINE_CHARS = 60
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_LINK_DENSITY = 0.5


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def container(self) -> Element:
        return (
            self.element.parent if self.element.tag in _PARAGRAPH_TAGS else self.element
        )


def extract_main_text(pages: DataFrame, html: ColumnOrName = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, without menus, ads, comments or boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Pages that are null, empty or have no article produce an
    empty string. Each page is parsed independently and in full, so duplicate rows get the same
    text. Ties between containers go to the first one. An existing ``text`` column is replaced and
    all others are preserved. Empty input returns an empty result.
    """

    def extract_batch(html_batch: list[str]) -> pa.Array:
        return pa.array(map(main_text, html_batch), pa.string())

    return pages.withColumn("text", map_chunks(html, extract_batch, "string"))


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    paragraphs = list(_extract_paragraphs(blocks, find_boilerplate(elements, blocks)))
    link_density = _compute_text_ratios(
        elements, paragraphs, lambda paragraph: paragraph.link_chars
    )
    comments = _find_comments(elements, paragraphs)
    scores = _score_containers(paragraphs, link_density, comments)
    if not any(scores.values()):
        return ""
    top_candidate = _expand_to_article(max(scores, key=scores.get), paragraphs)
    prose_elements = _count_branches(
        p for p in link_density if p.tag == "p" and link_density[p] <= _MAX_LINK_DENSITY
    )
    siblings = _find_article_siblings(
        top_candidate, elements, paragraphs, scores, comments
    )
    selected = {
        top_candidate,
        *(
            sibling
            for sibling in siblings
            if link_density[sibling] <= _MAX_LINK_DENSITY
        ),
    }
    for element in filter(link_density.__contains__, elements):
        is_text = element.tag in _PARAGRAPH_TAGS or element in prose_elements
        if element.parent in selected and (
            is_text or link_density[element] <= _MAX_LINK_DENSITY
        ):
            selected.add(element)
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_branches(leaves: Iterable[Element]) -> Counter[Element]:
    """Count the branches that lead to ``leaves``, for each leaf and each of its ancestors."""
    branch_counts: Counter[Element] = Counter()
    for leaf in leaves:
        for element in _iter_self_and_ancestors(leaf):
            branch_counts[element] += 1
            if branch_counts[element] > 1:
                break
    return branch_counts


def _extract_paragraphs(
    blocks: list[Block], excluded: set[Element]
) -> Iterator[_Paragraph]:
    for block in blocks:
        parts = [
            (element, data) for element, data in block.parts if element not in excluded
        ]
        text = " ".join("".join(data for _, data in parts).split())
        link_text = " ".join(
            "".join(data for element, data in parts if element.in_link).split()
        )
        if text:
            yield _Paragraph(block.element, text, len(link_text))


def _compute_text_ratios(
    elements: list[Element],
    paragraphs: list[_Paragraph],
    count_chars: Callable[[_Paragraph], int],
) -> dict[Element, float]:
    """Return the ratio of ``count_chars`` to text length for each element with a paragraph."""
    total_chars, matched_chars = Counter(), Counter()
    for paragraph in paragraphs:
        total_chars[paragraph.element] += len(paragraph.text)
        matched_chars[paragraph.element] += count_chars(paragraph)
    for element in filter(total_chars.__contains__, reversed(elements[1:])):
        total_chars[element.parent] += total_chars[element]
        matched_chars[element.parent] += matched_chars[element]
    return {
        element: matched_chars[element] / total
        for element, total in total_chars.items()
    }


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _find_comments(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> set[Element]:
    """Return the elements that belong to comment threads.

    A thread is a group of siblings with the same tag and class, each with a byline followed by more
    text. A group that directly follows a headline is treated as the article itself.
    """
    first_paragraphs: dict[Element, _Paragraph] = {}
    for paragraph in paragraphs:
        for element in takewhile(
            lambda node: node not in first_paragraphs,
            _iter_self_and_ancestors(paragraph.element),
        ):
            first_paragraphs[element] = paragraph
    paragraph_counts = Counter(paragraph.element for paragraph in paragraphs)
    sibling_groups = defaultdict(list)
    for element in filter(first_paragraphs.__contains__, reversed(elements)):
        paragraph_counts[element.parent] += paragraph_counts[element]
        if element.tag in _COMMENT_TAGS:
            sibling_groups[element.parent, _get_tag_and_class(element)].append(element)

    lead_paragraphs = {
        current
        for previous, current in pairwise(paragraphs)
        if previous.element.tag == "h1"
    }

    def has_byline_and_body(element: Element) -> bool:
        first = first_paragraphs[element]
        is_prose = first.element.tag in HEADINGS or _get_tag_and_class(
            first.element
        ) == ("p", None)
        is_byline = (
            len(first.text) <= _BYLINE_CHARS
            and not is_prose
            and first not in lead_paragraphs
        )
        return is_byline and paragraph_counts[element] > 1

    threads = (
        group
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(has_byline_and_body, group))
    )
    comments = set().union(*threads) - _find_headline_ancestors(paragraphs).keys()
    for element in elements if comments else ():
        if element.parent in comments:
            comments.add(element)
    return comments


def _find_headline_ancestors(paragraphs: list[_Paragraph]) -> Counter[Element]:
    """Return the ``h1`` elements and their ancestors."""
    return _count_branches(
        paragraph.element for paragraph in paragraphs if paragraph.element.tag == "h1"
    )


def _score_containers(
    paragraphs: list[_Paragraph],
    link_density: dict[Element, float],
    comments: set[Element],
) -> dict[Element, float]:
    """Score each container.

    Comment scores are not propagated to ancestors, as a long thread would outscore its article.
    """
    raw_scores: Counter[Element] = Counter()
    headline_containers = set()
    for paragraph in paragraphs:
        element, text, container = (
            paragraph.element,
            paragraph.text,
            paragraph.container,
        )
        length_score = min(len(text) / _MIN_PARAGRAPH_CHARS, 1) + min(
            len(text) // 100, 3
        )
        paragraph_score = length_score + sum(map(text.count, _COMMAS))
        should_propagate = len(text) >= _MIN_PARAGRAPH_CHARS and element not in comments
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS if should_propagate else _ANCESTOR_WEIGHTS[:1],
            _iter_self_and_ancestors(container),
        ):
            raw_scores[ancestor] += weight * paragraph_score
        if element.tag == "h1":
            headline_containers.add(container)
        elif container in headline_containers:
            headline_containers.remove(container)
            raw_scores[container] += _ARTICLE_BONUS

    def score(element: Element) -> float:
        bonus = has_article_hint(element) * _ARTICLE_BONUS
        return (raw_scores[element] + bonus) * (1 - link_density[element])

    return {element: score(element) for element in raw_scores}


def _find_fragmented_elements(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> set[Element]:
    """Return elements where no single container holds most of the text, such as comment threads."""
    total_chars: Counter[Element] = Counter()
    for paragraph in paragraphs:
        total_chars[paragraph.container] += len(paragraph.text)
    max_chars = total_chars.copy()
    for element in filter(total_chars.__contains__, reversed(elements[1:])):
        total_chars[element.parent] += total_chars[element]
        max_chars[element.parent] = max(max_chars[element.parent], max_chars[element])
    return {
        element
        for element, total in total_chars.items()
        if 2 * max_chars[element] <= total
    }


def _expand_to_article(candidate: Element, paragraphs: list[_Paragraph]) -> Element:
    """Expand a candidate to its enclosing list or article, including wrappers that add no text."""
    candidate = candidate.parent if candidate.tag in ("li", "dd") else candidate
    candidate = next(
        (
            element
            for element in _iter_self_and_ancestors(candidate)
            if element.tag == "article"
        ),
        candidate,
    )
    branch_counts = _count_branches(paragraph.element for paragraph in paragraphs)
    while (
        candidate.tag != "article"
        and candidate.parent
        and branch_counts[candidate.parent] == 1
    ):
        candidate = candidate.parent
    return candidate


def _find_article_siblings(
    top_candidate: Element,
    elements: list[Element],
    paragraphs: list[_Paragraph],
    scores: dict[Element, float],
    comments: set[Element],
) -> Iterator[Element]:
    """Yield the siblings of the top candidate that belong to the same article."""

    def count_boilerplate_chars(paragraph: _Paragraph) -> int:
        is_comment = paragraph.element in comments and top_candidate not in comments
        is_notice = (
            paragraph.element.parent is top_candidate.parent
            and _LEGAL_NOTICE.search(paragraph.text)
        )
        return len(paragraph.text) if is_comment or is_notice else 0

    boilerplate_ratios = _compute_text_ratios(
        elements, paragraphs, count_boilerplate_chars
    )
    headline_ancestors = _find_headline_ancestors(paragraphs)
    fragmented = _find_fragmented_elements(elements, paragraphs)
    min_score = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * max(scores.values()))
    is_full_article = top_candidate.tag in ("article", "main")
    # Table cells and divs without a class match in any layout, so their tag alone is not a signal.
    is_section = not is_full_article and (
        top_candidate.tag == "section" or bool(top_candidate.attributes.get("class"))
    )
    precedes_candidate = True
    for sibling in (
        element for element in elements if element.parent is top_candidate.parent
    ):
        precedes_candidate &= sibling is not top_candidate
        if sibling is top_candidate or boilerplate_ratios.get(sibling, 1) > 1 / 2:
            continue
        if is_section and _get_tag_and_class(sibling) == _get_tag_and_class(
            top_candidate
        ):
            yield sibling
        elif precedes_candidate and top_candidate in headline_ancestors:
            continue
        elif sibling.tag == "h1" or (
            precedes_candidate
            and sibling in headline_ancestors
            and has_title_hint(sibling)
        ):
            yield sibling
        elif not is_full_article:
            has_high_score = (
                scores.get(sibling, 0) >= min_score and sibling not in fragmented
            )
            if has_high_score or sibling.tag in _PROSE_TAGS:
                yield sibling
