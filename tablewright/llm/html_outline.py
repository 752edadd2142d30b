"""Locate a page's article using page-level heuristics, and list subtrees for host-level boilerplate detection."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import nlargest
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tablewright.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    BoilerplateLevel,
    Page,
)

# Number of longest body blocks to consider; the top two outside a subtree fingerprint the rest of the article.
LONGEST_BLOCKS = 8
UNLINKED_TITLE_SCORE = 2


class Subtree(NamedTuple):
    """An element spanning blocks ``first`` to ``last`` inclusive, and whether any of them is body text.

    ``article`` is a fingerprint of the body text outside the subtree, and is stable across near-duplicates.
    """

    hash: int
    first: int
    last: int
    has_prose: bool
    article: int


class Outline(NamedTuple):
    """A page's ordered blocks (None for those outside the article), body text mask (``running``) and subtrees."""

    blocks: list[str | None]
    running: list[bool]
    subtrees: list[Subtree]


class _ContentScore(NamedTuple):
    """``title`` is ``UNLINKED_TITLE_SCORE`` for a non-link ``h1``, 1 for any other ``h1`` or an ``h2``, else 0."""

    title: int
    n_chars: int


def _covered_block_mask(page: Page, elements: Iterable[Element]) -> bytearray:
    mask = bytearray(len(page.blocks))
    for element in elements:
        mask[element.first : element.end] = b"\x01" * (element.end - element.first)
    return mask


def _cumulative_char_counts(page: Page, exclusions: Iterable[Element]) -> list[int]:
    """Return prefix sums of block lengths, starting at 0 and ignoring link blocks and blocks in ``exclusions``."""
    excluded_mask = _covered_block_mask(page, exclusions)
    sizes = (
        0 if excluded or block.is_link else len(block.text)
        for block, excluded in zip(page.blocks, excluded_mask)
    )
    return list(accumulate(sizes, initial=0))


def _has_article_content(page: Page, exclusions: Iterable[Element]) -> bool:
    """Return whether text with a heading, or text in an ``article`` element, exists outside ``exclusions``."""
    in_article = _covered_block_mask(
        page, (element for element in page.elements if element.tag == "article")
    )
    retained = [
        i
        for i, excluded in enumerate(_covered_block_mask(page, exclusions))
        if not (excluded or page.blocks[i].is_link)
    ]
    non_headings = [i for i in retained if page.blocks[i].tag not in HEADING_TAGS]
    return 0 < len(non_headings) < len(retained) or any(
        in_article[i] for i in non_headings
    )


def _find_boilerplate_elements(page: Page) -> list[Element]:
    """Return the CLEAR and FIRM boilerplate elements, excluding article wrappers.

    A wrapper either contains the article, or has most of the page's text and is a form or contains the title.
    A FIRM element qualifies only if no article content is outside it, and an untitled one only if no text is.
    """
    boilerplate, wrappers, secondary = [], [], []
    for element in (
        element for element in page.elements if element.mark >= BoilerplateLevel.CLEAR
    ):
        is_titled = element.holds_title or element.holds_article
        if element.mark == BoilerplateLevel.FIRM:
            (secondary if is_titled else boilerplate).append(element)
        else:
            (wrappers if is_titled or element.tag == "form" else boilerplate).append(
                element
            )
    (
        boilerplate
        if secondary and _has_article_content(page, boilerplate + secondary)
        else wrappers
    ).extend(secondary)
    offsets = _cumulative_char_counts(page, boilerplate)
    if not offsets[-1]:
        boilerplate = [
            element
            for element in boilerplate
            if element.mark == BoilerplateLevel.FIRM or not element.may_wrap
        ]
    ambiguous = (element for element in wrappers if not element.holds_article)
    return boilerplate + [
        element
        for element in ambiguous
        if 2 * (offsets[element.end] - offsets[element.first]) <= offsets[-1]
    ]


def _score_blocks(blocks: list[Block]) -> _ContentScore:
    has_title = any(block.tag == "h1" and not block.is_link for block in blocks)
    has_heading = any(block.tag in ("h1", "h2") for block in blocks)
    return _ContentScore(
        has_title + has_heading,
        sum(len(block.text) for block in blocks if not block.is_link),
    )


def _find_main_article(
    page: Page, boilerplate: list[Element], articles: list[Element]
) -> Element | None:
    """Return the top article by title score, then own text length, or None if the rest of the page outscores it.

    An article nested in one with an equal or higher title score is treated as a comment on it.
    """
    owners: list[int | None] = [None] * len(page.blocks)
    for i, article in reversed(list(enumerate(articles))):
        owners[article.first : article.end] = [i] * (article.end - article.first)
    blocks_by_article = defaultdict(list)
    for block, owner, excluded in zip(
        page.blocks, owners, _covered_block_mask(page, boilerplate)
    ):
        if not excluded:
            blocks_by_article[owner].append(block)
    rest_score = _score_blocks(blocks_by_article.pop(None, []))
    scores = {
        i: score
        for i in sorted(blocks_by_article)
        if (score := _score_blocks(blocks_by_article[i])).n_chars
    }
    if not scores:
        return None
    best = max(scores, key=scores.get)
    for i, score in scores.items():
        if (
            i > best
            and articles[i].first <= articles[best].first
            and score.title >= scores[best].title > 0
        ):
            best = i
    main = articles[best]
    n_chars = scores[best].n_chars
    is_main = (
        main.holds_title and rest_score.title < UNLINKED_TITLE_SCORE
    ) or n_chars * (1 + main.holds_title) >= rest_score.n_chars
    return main if is_main else None


def _find_main_blocks(page: Page) -> tuple[list[bool], Element | None]:
    """Return a mask of candidate article blocks, and the element marked up as the article's container, if any.

    Other articles are treated as teasers or comments, unless nested in a main article that itself has only headings.
    """
    boilerplate = _find_boilerplate_elements(page)
    articles = [element for element in page.elements if element.tag == "article"]
    main = _find_main_article(page, boilerplate, articles)
    other_articles = [
        article
        for article in articles
        if not main or article.first > main.first or article.end < main.end
    ]
    excluded_mask = _covered_block_mask(page, boilerplate + other_articles)
    if main and all(
        excluded_mask[i] or page.blocks[i].tag in HEADING_TAGS
        for i in range(main.first, main.end)
    ):
        excluded_mask = _covered_block_mask(page, boilerplate)
    main = main or next(
        (
            elem
            for elem in page.elements
            if elem.is_main and not all(excluded_mask[elem.first : elem.end])
        ),
        None,
    )
    if main is None:
        return [
            not (excluded or (block.is_link and block.tag not in HEADING_TAGS))
            for block, excluded in zip(page.blocks, excluded_mask)
        ], None
    main_mask = [
        main.first <= i < main.end and not excluded
        for i, excluded in enumerate(excluded_mask)
    ]
    title_indices = [
        i
        for i in range(main.first)
        if page.blocks[i].tag == "h1" and not excluded_mask[i]
    ]
    if title_indices and not main.holds_title:
        main_mask[title_indices[-1]] = True
    return main_mask, main


def _body_text_mask(
    page: Page, main_mask: list[bool], has_main_element: bool
) -> list[bool]:
    """Flag body text: blocks on the path with the most text, lists and tables between them, and main-element prose.

    Headings count if body text follows. Suspected boilerplate with no block on the body path is excluded.
    """
    chars_by_path: Counter[int] = Counter()
    for block, is_main in zip(page.blocks, main_mask):
        chars_by_path[block.path] += is_main * len(block.text)
    body_path = max(chars_by_path, key=chars_by_path.get, default=None)
    body_indices = [i for i, block in enumerate(page.blocks) if block.path == body_path]
    on_body_path = bytes(block.path == body_path for block in page.blocks)
    suspected_boilerplate = (
        elem
        for elem in page.elements
        if elem.mark and on_body_path.find(1, elem.first, elem.end) < 0
    )
    body_mask = [False] * len(page.blocks)
    text_follows = False
    for i, excluded in reversed(
        list(enumerate(_covered_block_mask(page, suspected_boilerplate)))
    ):
        if main_mask[i] and not excluded:
            tag = page.blocks[i].tag
            in_body_range = has_main_element or body_indices[0] < i < body_indices[-1]
            body_mask[i] = bool(
                on_body_path[i]
                or (
                    text_follows
                    if tag in HEADING_TAGS
                    else tag in PROSE_TAGS and in_body_range
                )
            )
            text_follows |= body_mask[i]
    return body_mask


def outline(html: str) -> Outline:
    """Parse a page into an outline. Subtrees containing the main element's title are page-specific and are omitted."""
    page = Page(html)
    main_mask, main = _find_main_blocks(page)
    body_mask = _body_text_mask(page, main_mask, main is not None)
    main_indices = range(main.first, main.end) if main else ()
    title_index = next(
        (i for i in main_indices if main_mask[i] and page.blocks[i].tag == "h1"), -1
    )

    texts = [block.text for block in page.blocks]
    body_mask_bytes = bytes(body_mask)
    longest_indices = nlargest(
        LONGEST_BLOCKS,
        (i for i, is_body in enumerate(body_mask) if is_body),
        key=lambda i: len(texts[i]),
    )
    digests = [(i, xxh3_64_intdigest(texts[i].encode()) >> 2) for i in longest_indices]

    def build_subtree(element: Element) -> Subtree:
        outside_digests = [
            digest for i, digest in digests if not element.first <= i < element.end
        ]
        has_prose = body_mask_bytes.find(1, element.first, element.end) >= 0
        return Subtree(
            element.hash,
            element.first,
            element.end - 1,
            has_prose,
            sum(outside_digests[:2]),
        )

    subtrees = [
        build_subtree(element)
        for element in page.elements
        if not element.first <= title_index < element.end
    ]
    return Outline(
        [text if is_main else None for text, is_main in zip(texts, main_mask)],
        body_mask,
        subtrees,
    )
