"""Parse an HTML page into text blocks and hashed element subtrees, annotated with hints from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ROOT_TAGS = frozenset("article body html main".split())
CONTAINER_TAGS = frozenset(
    "address center details div dl fieldset figure ol section summary table tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | ROOT_TAGS | CONTAINER_TAGS
# Open elements, besides paragraphs, that each start tag implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Words that only describe position, layout or audience, and so are ignored when classifying boilerplate.
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form global inner item items left link
    links list main outer page panel posts primary reader readers respond right secondary section site slot thread top
    unit user widget wrap wrapper""".split()
)
# Tags and words for boilerplate that can contain its own titles and articles.
SECONDARY_CONTENT_WORDS = frozenset(
    "aside comment commentlist comments complementary footer nav related".split()
)
# Words that identify an article container, and class names that themes use for its wrappers.
ARTICLE_WORDS = frozenset("article entry post story".split())
WRAPPER_NAMES = ARTICLE_WORDS | frozenset("content main page wrap wrapper".split())
# Inside these elements, a header is a section header rather than the site header.
SECTION_TAGS = frozenset("article main section".split())
LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References this long are not valid characters and can exceed Python's digit limit for integer conversion.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
MAX_LINK_DENSITY = 0.8
SENTENCE_ENDS = tuple(".!?。")


class BoilerplateLevel(IntEnum):
    """How strongly a tag, role, class or id indicates boilerplate. ``top-ad`` is CLEAR, ``has-sidebar`` is DOUBTFUL.

    ``comments`` is FIRM: even a title or an article inside it is unlikely to be main content.
    """

    NONE = 0
    DOUBTFUL = 1
    CLEAR = 2
    FIRM = 3


class Block(NamedTuple):
    """A run of text, with its parent element's tag and hashed path, and whether it is mostly links."""

    text: str
    tag: str
    path: int
    is_link: bool


@dataclass
class Element:
    """A block-level element spanning the block indices ``[first, end)``.

    ``holds_article`` is set if it contains the main element or a titled article. ``may_wrap`` marks a
    possible article wrapper: an element with an article as a child or with a wrapper class name.
    """

    tag: str
    label: str = ""
    path: int = 0
    first: int = 0
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    is_main: bool = False
    holds_title: bool = False
    holds_article: bool = False
    may_wrap: bool = False
    in_story: bool = False
    end: int = 0
    hash: int = 0
    content: list[str] = field(default_factory=list)


def _label_words(tag: str, attr_map: dict[str, str]) -> list[set[str]]:
    """Tokenize each class name, role and id. Page-level tags are skipped, as their labels describe no specific part."""
    if not attr_map or (tag in ROOT_TAGS and tag != "article"):
        return []
    # The id of a heading or paragraph is an anchor, often derived from its text.
    attributes = ("class", "role") if tag in PROSE_TAGS else ("class", "role", "id")
    names = " ".join(attr_map.get(attribute, "") for attribute in attributes).split()
    return [set(map(str.lower, LABEL_WORD_PATTERN.findall(name))) for name in names]


def _classify_boilerplate(
    tag: str, labels: list[set[str]], heads_text: bool
) -> BoilerplateLevel:
    exempt_words = {"header"} if heads_text else set()
    level = BoilerplateLevel.NONE
    matches = {tag} - exempt_words if tag in BOILERPLATE_TAGS else set()
    for words in (label - LAYOUT_WORDS - exempt_words for label in labels):
        if words <= BOILERPLATE_WORDS:
            matches |= words
        elif words & BOILERPLATE_WORDS:
            level = BoilerplateLevel.DOUBTFUL
    return (
        BoilerplateLevel.FIRM
        if matches & SECONDARY_CONTENT_WORDS
        else BoilerplateLevel.CLEAR if matches else level
    )


def _visible_text(fragments: list[tuple[str, bool]]) -> str:
    """Join a block's text fragments, dropping inline boilerplate unless it is part of a surrounding sentence."""
    retained = []
    for (text, is_boilerplate), (next_text, _) in zip(
        fragments, [*fragments[1:], ("", False)]
    ):
        if is_boilerplate:
            prev_text = retained[-1] if retained else ""
            is_mid_sentence = (
                prev_text[-1:].isspace()
                and prev_text.strip()
                and not prev_text.rstrip().endswith(SENTENCE_ENDS)
            )
            if not is_mid_sentence and (
                not next_text.strip() or next_text.lstrip()[0].isupper()
            ):
                continue
        retained.append(text)
    return " ".join("".join(retained).split())


class Page(HTMLParser):
    """Parses a page into text ``blocks`` and the ``elements`` that contain them, listed children first.

    Parsing takes one pass and no recursion, even for deeply nested or malformed markup. Blocks end
    at block-level tags and line breaks; scripts, styles and hidden elements are skipped.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, bool, bool, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._elements = [Element("")]
        self._unseen_depth = self._furniture_depth = 0
        self._pending: list[tuple[str, bool]] = []
        self._link_chars = 0
        self.feed(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen_depth:
                self._end_block()
            return
        while tag in BLOCK_TAGS and (
            (open_tag := self._elements[-1].tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attr_map
            or bool(HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        labels = _label_words(tag, attr_map)
        in_article = self._elements[-1].in_story or any(
            words & ARTICLE_WORDS for words in labels
        )
        level = _classify_boilerplate(
            tag,
            labels,
            heads_text=in_article
            or tag in HEADING_TAGS
            or tag in ("th", "thead", "tr"),
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            label = f"{tag}.{attr_map.get('class', '')}"
            path = xxh3_64_intdigest(label.encode(), self._elements[-1].path)
            is_main = tag == "main" or attr_map.get("role") == "main"
            level = (
                max(level, BoilerplateLevel.CLEAR) if self._furniture_depth else level
            )
            element = Element(
                tag, label, path, len(self.blocks), level, is_main, tag == "h1"
            )
            element.may_wrap = not WRAPPER_NAMES.isdisjoint(
                attr_map.get("class", "").split()
            )
            element.in_story = in_article or is_main or tag in SECTION_TAGS
            self._elements.append(element)
        is_code = self._open_count["pre"] or self._open_count["code"]
        is_inline_boilerplate = (
            level >= BoilerplateLevel.CLEAR and tag not in BLOCK_TAGS and not is_code
        )
        self._open.append((tag, tag in BLOCK_TAGS, is_hidden, is_inline_boilerplate))
        self._open_count[tag] += 1
        self._unseen_depth += is_hidden
        self._furniture_depth += is_inline_boilerplate

    def handle_endtag(self, tag: str) -> None:
        if self._open_count[tag]:
            # An inline end tag never closes elements outside its enclosing block.
            while (
                tag in BLOCK_TAGS
                or tag in NON_TEXT_TAGS
                or tag == "a"
                or not self._open[-1][1]
            ) and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._pending.append((data, self._furniture_depth > 0))
            if self._open_count["a"]:
                self._link_chars += sum(map(str.isalnum, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of raising an error like the base class."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()
        self._end_block()

    def _end_block(self) -> None:
        if self._pending and (text := _visible_text(self._pending)):
            parent = self._elements[-1]
            is_link = (
                self._link_chars > 0
                and self._link_chars > MAX_LINK_DENSITY * sum(map(str.isalnum, text))
            )
            self.blocks.append(Block(text, parent.tag, parent.path, is_link))
            parent.content.append(text)
        self._pending, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, is_block, is_hidden, is_inline_boilerplate = self._open.pop()
        self._open_count[tag] -= 1
        self._unseen_depth -= is_hidden
        self._furniture_depth -= is_inline_boilerplate
        if is_block:
            self._end_block()
            self._record(self._elements.pop(), self._elements[-1])
        return tag

    def _record(self, element: Element, parent: Element) -> None:
        if not element.content:
            return
        element.end = len(self.blocks)
        element.hash = (
            xxh3_64_intdigest("\n".join([element.label, *element.content]).encode())
            - 2**63
        )
        self.elements.append(element)
        parent.content.append(f"\t{element.hash}")
        parent.holds_title |= element.holds_title
        is_article = element.is_main or (
            element.tag == "article" and element.holds_title
        )
        parent.holds_article |= element.holds_article or is_article
        parent.may_wrap |= element.tag == "article"
