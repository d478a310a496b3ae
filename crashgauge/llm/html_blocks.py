"""Split an HTML page into flat text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from itertools import chain
from typing import NamedTuple

# In order: tags that do not end a block, have no content, may omit the closing tag, and whose content is ignored.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
IGNORED_TAGS = frozenset("audio button canvas object select svg template video".split())

# Tags and class, id or role keywords that identify site boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Keywords that remain reliable signals as substrings of compound names, such as 'topnav' or 'commentlist'.
_KEYWORD_SUBSTRING = re.compile(
    r"advert|breadcrumb|comment(?!a)|cookie|footer|newsletter|sidebar|(?:content|menu|nav)\b"
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as 'has-sidebar' and 'tag-social' describe an element's surroundings or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block with its word count, fractions of link, article and boilerplate characters, and an h1 flag."""

    text: str
    words: int
    link_density: float
    article_share: float
    furniture_share: float
    headline: bool


class _ElementContext(NamedTuple):
    """Parser state for an open element.

    ``around`` holds the boilerplate markers outside the innermost article element, and ``furniture`` holds the rest.
    """

    tag: str = ""
    link: bool = False
    article: bool = False
    around: frozenset[str] = frozenset()
    furniture: frozenset[str] = frozenset()
    headline: bool = False
    unread: bool = False


def _parse_attribute_hints(attributes: str) -> tuple[bool, frozenset[str]]:
    """Return whether an element's attributes indicate article content, along with any boilerplate markers."""
    if not attributes:
        return False, frozenset()
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    normalized = " ".join(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))).lower()
    words = {*normalized.split(), *_KEYWORD_SUBSTRING.findall(normalized)}
    markers = BOILERPLATE_KEYWORDS & words
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return not words.isdisjoint(ARTICLE_KEYWORDS), markers


@lru_cache(maxsize=4096)
def _build_child_context(
    outer: _ElementContext, tag: str, article: bool, marks: frozenset[str]
) -> _ElementContext:
    if tag in ("html", "body"):
        return outer._replace(tag=tag)
    article = article or tag in ("article", "main")
    marks = marks | (BOILERPLATE_TAGS & {tag})
    if tag == "main":
        enclosing_markers = inner_markers = frozenset()
    elif article:
        enclosing_markers = outer.around | outer.furniture
        inner_markers = marks
    else:
        enclosing_markers = outer.around
        inner_markers = outer.furniture | marks
    return _ElementContext(
        tag,
        outer.link or tag == "a",
        outer.article or article,
        enclosing_markers,
        inner_markers,
        outer.headline or tag == "h1",
        outer.unread or tag in IGNORED_TAGS,
    )


def _iter_text_runs(page: str) -> Iterator[list[tuple[str, _ElementContext]]]:
    """Yield the text fragments between consecutive block boundaries, each paired with its element context."""
    context_stack = [_ElementContext()]
    open_tags = Counter()
    fragments = []
    cursor = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = context_stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for markup in _MARKUP.finditer(page):
        start, end = markup.span()
        if start > cursor:
            fragments.append((page[cursor:start], context_stack[-1]))
        cursor = end
        _, closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append((" ", context_stack[-1]))
        elif (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and not context_stack[-1].unread
        ):
            if fragments:
                yield fragments
                fragments = []
            close_tag("p")
        if closing or (tag in IMPLICITLY_CLOSED_TAGS and context_stack[-1].tag == tag):
            close_tag(tag)
        if not (
            closing
            or tag in VOID_TAGS
            or (tag in IGNORED_TAGS and attributes.endswith("/"))
        ):
            context_stack.append(
                _build_child_context(
                    context_stack[-1], tag, *_parse_attribute_hints(attributes)
                )
            )
            open_tags[tag] += 1
    yield [*fragments, (page[cursor:], context_stack[-1])]


def _find_wrapper_markers(
    fragments: Iterable[tuple[str, _ElementContext]],
) -> frozenset[str]:
    """Find boilerplate markers that only wrap the article, such as a page-wide form or an unclosed header.

    Return an empty set if the page has article text outside all boilerplate. Otherwise, the markers must enclose a
    headline and more text than lies outside them.
    """
    text_lengths, headline_markers = Counter({frozenset(): 0}), set()
    for text, context in fragments:
        if context.headline:
            headline_markers |= context.around
        if not (context.furniture or context.link) and (length := len(text.strip())):
            if context.article and not context.around:
                return frozenset()
            text_lengths[context.around] += length
    return max(
        (markers for markers in text_lengths if markers <= headline_markers),
        key=text_lengths.get,
    )


def page_blocks(page: str | None) -> list[Block]:
    """Return non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    runs = [
        [(unescape(text), context) for text, context in run if not context.unread]
        for run in _iter_text_runs(
            _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", page or "")
        )
    ]
    blocks = []
    wrapper_markers = _find_wrapper_markers(chain.from_iterable(runs))
    for fragments in runs:
        words = "".join(text for text, _ in fragments).split()
        if not words:
            continue
        total_chars = link_chars = article_chars = boilerplate_chars = (
            headline_chars
        ) = 0
        for text, context in fragments:
            length = len(text.strip())
            total_chars += length
            link_chars += length * context.link
            article_chars += length * context.article
            boilerplate_chars += length * bool(
                context.furniture or context.around - wrapper_markers
            )
            headline_chars += length * context.headline
        ratios = (
            link_chars / total_chars,
            article_chars / total_chars,
            boilerplate_chars / total_chars,
        )
        blocks.append(Block(" ".join(words), len(words), *ratios, headline_chars > 0))
    return blocks
