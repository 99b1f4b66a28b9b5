"""Segment an HTML page into a flat list of text blocks and compute shallow features for each.

Parsing takes a single pass and runs in linear time, even on malformed markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from operator import attrgetter
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote td th caption figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "html body main article section div center address details summary fieldset figure hgroup hr "
        "ul ol dl table thead tbody tfoot tr".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes iframe".split()
)
INVISIBLE_TAGS = frozenset(
    "template svg canvas select button object audio video".split()
)

# Keywords in a class, id or role that indicate adverts, boilerplate, articles and generic containers.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus feedback foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor subscribe subscription "
    "tags toolbar topbar trending widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTAINER_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons container content form inner item left links list main page "
    "panel posts right section site slot text thread top unit wrap wrapper".split()
)

# Modifier and taxonomy classes, which describe an element's contents or category rather than its role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]*+")

# Headings that start a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*+(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|advertisement|sponsored)[\d\W]*+",
    re.I,
)

# Text above this mean word length is assumed to be in a script without spaces; its word count is estimated from bytes.
_LONGEST_MEAN_WORD, _BYTES_PER_WORD = 12, 6

# A candidate for the content root (the "core") meets two of three criteria: it is an <article>, it has a headline,
# and it is a <main> or has at least _MARKED_CORE_SHARE of the words outside links and boilerplate. The innermost
# candidate with the most words is selected. The fallback is the smallest element with at least _CORE_SHARE of the
# words, unless that is the whole page.
_ROOT_TAGS = ("", "html", "body")
_CORE_SHARE, _MARKED_CORE_SHARE = 0.6, 0.2

# Every alternative can also terminate at the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = tuple(".!?。！？")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Maps an unclosed element to the start tags that implicitly close it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})


class BlockFeatures(NamedTuple):
    """Word counts and link densities, following Kohlschütter et al. (2010), plus markup features.

    ``furniture`` is a boilerplate score: 1 inside an element whose tag or name identifies it as boilerplate, and
    0.5 if a name only contains a boilerplate keyword, as in "side-effects".
    """

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    is_alone: bool
    ends_sentence: bool
    is_prose: bool
    is_heading: bool
    is_headline: bool
    furniture: float
    in_article_header: bool
    in_core: bool
    in_core_article: bool
    beside_core: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block_tag: str = ""
    is_link: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    is_doubtful: bool = False
    is_header: bool = False
    is_article: bool = False
    is_main: bool = False
    is_core: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    first_block: int = 0
    words: float = 0
    blocks: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


@dataclass
class _BlockParser:
    """HTML parser that tracks open elements and ends a text block at each block-level start or end tag."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("")])
    blocks: list[_Block] = field(default_factory=list)

    def read(self, html: str) -> None:
        self._current, self._open = self.elements[0], Counter()
        self._runs, self._linked = [], 0
        self._story_has_begun = False
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(html, position).end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            # Truncate decimal references: eight digits already exceed the Unicode range, and Python rejects
            # integers with thousands of digits.
            text = (
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._runs.append(text)
            self._linked += sum(map(len, text.split())) if self._current.is_link else 0

    def _end_block(self) -> None:
        if words := "".join(self._runs).split():
            text = " ".join(words)
            char_count = len(text) - len(words) + 1
            is_space_delimited = char_count <= _LONGEST_MEAN_WORD * len(words)
            word_count = (
                len(words)
                if is_space_delimited
                else len(text.encode()) // _BYTES_PER_WORD
            )
            self.blocks.append(
                _Block(text, word_count, self._linked / char_count, self._current)
            )
        self._runs, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._close("a")
        elif tag in BLOCK_TAGS:
            self._close("p")
            while tag in _IMPLIED_END_TAGS.get(self._current.block_tag, ()):
                self._close(self._current.block_tag)
        if tag not in VOID_TAGS and not (
            tag in INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._current = _new_element(tag, attributes, self._current)
            self._current.first_block = len(self.blocks)
            self.elements.append(self._current)
            self._follow_story(tag)
            self._open[tag] += 1

    def _follow_story(self, tag: str) -> None:
        """Mark a nested <article> as boilerplate (a comment) if it follows a paragraph of the outer article."""
        if not self._open["article"]:
            self._story_has_begun = False
        elif tag == "article":
            self._current.is_furniture |= self._story_has_begun
        elif tag == "p" and self._open["article"] == 1 and not self._open["header"]:
            self._story_has_begun = True

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            closed_tag = self._current.tag
            if closed_tag in BLOCK_TAGS and closed_tag != tag:
                self._end_block()
            self._open[closed_tag] -= 1
            self._current = self._current.parent
            if closed_tag == tag:
                break


def _new_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
        is_link=parent.is_link or (tag == "a" and "href" in attributes.lower()),
        is_hidden=parent.is_hidden or tag in INVISIBLE_TAGS,
        is_furniture=tag in BOILERPLATE_TAGS,
        is_header=tag == "header",
        is_article=tag == "article",
        is_main=tag == "main",
    )
    if attributes:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        element.is_hidden |= "hidden" in values or bool(
            _HIDING_STYLE.search(values.get("style", ""))
        )
        element.is_main |= values.get("role") == "main"
        if element.block_tag in HEADING_TAGS:
            # Ignore heading ids and fragment links: the id is a slug of the text, and the link points back to it.
            values.pop("id", None)
            element.is_link &= parent.is_link or not re.match(
                "#.", values.get("href", "")
            )
        if tag not in _ROOT_TAGS:
            _classify_by_names(
                element,
                " ".join(
                    values.get(name, "") for name in ("class", "id", "role", "itemprop")
                ),
            )
    return element


def _classify_by_names(element: _Element, names: str) -> None:
    """Classify an element by its class, id, role and itemprop names.

    A name marks it as boilerplate only if all its keywords are boilerplate words and no other name marks it as an
    article. Inline adverts don't form a block that could be classified, so they are treated as hidden text.
    """
    has_boilerplate_name = has_article_name = False
    for name in _MODIFIER.sub("", names).split():
        words = {
            word
            for word in map(str.lower, _NAME_WORD.findall(name))
            if len(word) > 2 or word in ADVERT_WORDS
        }
        keywords = words - CONTAINER_WORDS
        if element.tag not in BLOCK_TAGS:
            element.is_hidden |= bool(keywords) and keywords <= ADVERT_WORDS
        elif keywords.isdisjoint(BOILERPLATE_WORDS):
            has_article_name |= not words.isdisjoint(ARTICLE_WORDS)
        else:
            element.is_doubtful = True
            element.is_header |= keywords == {"header"}
            has_boilerplate_name |= keywords <= BOILERPLATE_WORDS
    element.is_article |= has_article_name
    element.is_furniture |= has_boilerplate_name and not has_article_name


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return each visible block's text and features, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html)
    blocks = parser.blocks
    _mark_regions(parser.elements, blocks)
    has_core = any(block.element.is_core for block in blocks)
    headline = _find_headline(blocks)
    text_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    results = []
    for block, previous, current, following in zip(
        blocks, text_stats, text_stats[1:], text_stats[2:]
    ):
        element = block.element
        text = len(blocks) == 1, block.text.endswith(_SENTENCE_ENDS)
        kind = (
            element.block_tag in PROSE_TAGS,
            element.block_tag in HEADING_TAGS,
            block is headline,
        )
        hints = element.is_furniture or 0.5 * element.is_doubtful, element.is_header
        region = (
            element.is_core,
            element.is_core and element.is_article,
            has_core and not element.is_core,
        )
        results.append(
            (
                block.text,
                BlockFeatures(
                    *current, *previous, *following, *text, *kind, *hints, *region
                ),
            )
        )
    return results


def _find_headline(blocks: list[_Block]) -> _Block | None:
    """Return the content root's longest <h1>, falling back to its opening heading, then the page's longest <h1>."""
    core_blocks = [block for block in blocks if block.element.is_core]
    for candidates, tags in (
        (core_blocks, {"h1"}),
        (core_blocks[:1], HEADING_TAGS),
        (blocks, {"h1"}),
    ):
        if headings := [
            block for block in candidates if block.element.block_tag in tags
        ]:
            return max(headings, key=attrgetter("words"))
    return None


def _mark_regions(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate boilerplate, article and content root flags to descendants. Parents must precede their children."""
    page, *descendants = elements
    _aggregate_text_stats(elements, blocks)
    for i, block in enumerate(blocks):
        container = block.element.parent
        if (
            block.element.tag in HEADING_TAGS
            and container.first_block == i
            and container.tag not in _ROOT_TAGS
        ):
            container.is_furniture |= bool(_BOILERPLATE_HEADING.fullmatch(block.text))
    for element in descendants:
        parent = element.parent
        is_article_header = element.is_header and parent.is_article
        is_article_part = is_article_header or _is_article_wrapper(element, page)
        element.is_furniture = parent.is_furniture or (
            element.is_furniture and not is_article_part
        )
        element.is_doubtful = parent.is_doubtful or (
            element.is_doubtful and not is_article_part
        )
        element.is_header = parent.is_header or is_article_header
        element.is_article = parent.is_article or (
            element.is_article and not element.is_furniture
        )

    _aggregate_text_stats(
        elements, [block for block in blocks if not block.element.is_furniture]
    )
    for core in _find_content_roots(page, descendants):
        core.is_core = True
    for element in descendants:
        element.is_core |= element.parent.is_core


def _is_article_wrapper(element: _Element, page: _Element) -> bool:
    """Return whether the element wraps the whole article, even if it is a form or has a name like "sidebar-left"."""
    if element.tag == "form" and element.blocks > 2 and element.words == page.words:
        return True
    is_large = element.tag == "article" or (
        element.blocks > 2 and 4 * element.words > page.words
    )
    contains_article = element.holds_main or (element.holds_headline and is_large)
    return contains_article and element.tag not in ("nav", "header", "footer", "aside")


def _find_content_roots(page: _Element, descendants: list[_Element]) -> list[_Element]:
    """Return the content root, if any, expanded to the whole article.

    If it has no headline, also return a preceding container that has one.
    """
    containers = [
        element
        for element in descendants
        if element.blocks > 1 or (element.blocks and element.is_article)
    ]
    innermost = []
    candidate_ancestors = set()
    container_set = set(containers)
    for element in reversed(descendants):
        is_large = element.is_main or element.words >= _MARKED_CORE_SHARE * page.words
        is_candidate = (
            element in container_set
            and (element.tag == "article") + element.holds_headline + is_large >= 2
        )
        if is_candidate and element not in candidate_ancestors:
            innermost.append(element)
        if is_candidate or element in candidate_ancestors:
            candidate_ancestors.add(element.parent)
    *_, fallback = [
        page,
        *(node for node in containers if node.words >= _CORE_SHARE * page.words),
    ]
    core = max(reversed(innermost), key=attrgetter("words"), default=fallback)
    while (
        core.is_article
        and not (core.tag == "article" and core.holds_headline)
        and core.parent.is_article
    ):
        core = core.parent
    if core.tag in _ROOT_TAGS:
        return []
    preceding = [
        node
        for node in innermost
        if node.first_block < core.first_block and not node.is_article
    ]
    return [core] if core.holds_headline else [core, *preceding[:1]]


def _aggregate_text_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate statistics for the non-link text in ``blocks`` over each element's subtree."""
    for element in elements:
        element.words, element.blocks, element.holds_headline, element.holds_main = (
            0,
            0,
            False,
            element.is_main,
        )
    for block in blocks:
        if block.link_density < 1:
            block.element.words += block.words * (1 - block.link_density)
            block.element.blocks += 1
            block.element.holds_headline |= block.element.block_tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.blocks += element.blocks
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_main |= element.holds_main
