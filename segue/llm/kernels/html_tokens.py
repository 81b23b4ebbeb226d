"""Tokenize an HTML page into block-level tags and the text blocks between them."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that start a new text block. Only containers can hold a page's main content.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup li menu ol p pre "
        "summary tfoot th thead ul".split()
    )
)

# Maps a start tag to the open elements it implicitly closes. Any block also closes an open paragraph.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements whose content is never body text.
IGNORED_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)

# Tags and class, id or role keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social subscribe toolbar".split()
)

# Generic words that only qualify a boilerplate keyword, as in comment-list or top-ad-slot.
LAYOUT_WORDS = frozenset(
    "area article articles author bar block blog body bottom box btn button buttons card column container "
    "content entry form global icons inline inner item items js left link links list main media message meta "
    "mobile module news outer page panel post posts primary reader right secondary section side signup site "
    "slot sticky stories story sub tag tags text thread title tools top unit user widget wrap wrapper".split()
)

# ARIA roles that mark an element as boilerplate, even if it is inline.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)

# Elements that belong to the surrounding text even if their class contains "header" or "comment".
NON_BOILERPLATE_TAGS = HEADING_TAGS | frozenset("caption pre th thead".split())

# Class keywords that distinguish an article header from a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({IGNORED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_LONG_CHAR_REF_PATTERN = re.compile("(?<=&#)[0-9]{9,}")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar, or tag-social after another class, do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:(?<![\w-])(?:has|no|with|without)|(?<=\s)(?:category|tag))[-_][\w-]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level HTML element.

    :param path: hash of the tag names and classes of this element and its ancestors
    :param suspect_names: the words of each class or id that mixes a boilerplate keyword with other words
    :param container: this element or its nearest ancestor in ``CONTAINER_TAGS``, falling back to the page root
    :param heading: the element's text if it is a heading, otherwise the text of its first child heading
    """

    name: str
    parent: Element | None
    path: int
    furniture: bool = False
    suspect_names: Sequence[list[str]] = ()
    heads_article: bool = False
    container: Element | None = None
    heading: str | None = None
    suspect: bool = False
    in_article: bool = False
    in_main: bool = False
    prose: int = 0
    n_links: int = 0
    children: list[Element] = field(default_factory=list)


class Page(NamedTuple):
    """A parsed page: ``elements`` in document order (root first) and ``tokens`` as ``(hash, text, element)``."""

    title: str
    elements: list[Element]
    tokens: list[tuple[int, str | None, Element]]


def parse(html: str) -> Page:
    """Parse HTML in linear time, tolerating malformed markup and arbitrarily deep nesting."""
    root = Element("", None, 0)
    root.container = root
    elements, stack, tokens, open_tag_counts = [root], [root], [], Counter()
    first_text, *parts = _MARKUP_PATTERN.split(html)
    text_buffer, link_chars, in_link = [first_text], 0, False
    ignored_tags: list[str] = []

    def flush_text_block() -> None:
        nonlocal link_chars
        if text := _to_plain_text(text_buffer):
            current = stack[-1]
            tokens.append((xxh3_64_intdigest(text, current.path) >> 1, text, current))
            current.prose += max(len(text) - link_chars, 0)
            if current.name in HEADING_TAGS:
                current.heading, current.parent.heading = (
                    current.heading or text,
                    current.parent.heading or text,
                )
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        tokens.append((~stack[-1].path, None, stack[-1]))
        open_tag_counts[stack[-1].name] -= 1
        return stack.pop().name

    for tag, attributes, text in zip(parts[2::5], parts[3::5], parts[4::5]):
        tag = (tag or "").lower()
        name = tag.removeprefix("/")
        if text_buffer and (name in BLOCK_TAGS or name in ("br", "hr")):
            flush_text_block()
        if ignored_tags or attributes:
            _track_ignored_inline_tags(ignored_tags, tag, attributes)
        if name == "a":
            in_link = tag == name
            stack[-1].n_links += in_link
        elif tag in BLOCK_TAGS:
            while stack[-1].name == "p" or stack[-1].name in IMPLICIT_END_TAGS.get(
                name, ()
            ):
                close_element()
            element = Element(
                name, stack[-1], *_classify_element(stack[-1], name, attributes)
            )
            element.container = (
                element if name in CONTAINER_TAGS else stack[-1].container
            )
            stack[-1].children.append(element)
            stack.append(element)
            open_tag_counts[name] += 1
            elements.append(element)
            tokens.append((element.path, None, element))
        elif name in BLOCK_TAGS and open_tag_counts[name]:
            while close_element() != name:
                pass
        if text and not ignored_tags:
            text_buffer.append(text)
            link_chars += in_link * len(text)
    flush_text_block()
    while stack:
        close_element()
    titles = (
        content
        for name, content in zip(parts[::5], parts[1::5])
        if name and name.lower() == "title"
    )
    return Page(_to_plain_text([next(titles, "")]), elements, tokens)


def name_words(name: str) -> list[str]:
    """Split a class or id into lowercase words, including at camelCase boundaries."""
    # Skip generated identifiers such as 3ad4f1, where the letters between digits are meaningless.
    alphabetic_parts = (
        part
        for part in re.findall(r"[^\W_]+", name)
        if part.rstrip(string.digits).isalpha()
    )
    return [
        word.lower()
        for part in alphabetic_parts
        for word in _NAME_WORD_PATTERN.findall(part)
    ]


def _to_plain_text(fragments: list[str]) -> str:
    return " ".join("".join(map(_unescape_html, fragments)).split())


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


def _track_ignored_inline_tags(
    ignored_tags: list[str], tag: str, attributes: str
) -> None:
    """Update the ``ignored_tags`` stack with the open non-content inline element and nested tags of the same name.

    Any block tag clears the stack, so a missing end tag cannot cause the rest of the page to be dropped.
    """
    name = tag.removeprefix("/")
    if name in BLOCK_TAGS:
        ignored_tags.clear()
    elif ignored_tags:
        if tag == ignored_tags[0]:
            ignored_tags.append(tag)
        elif name == ignored_tags[0]:
            ignored_tags.pop()
    elif (
        tag == name
        and name not in VOID_TAGS
        and name not in ("html", "body")
        and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        word_lists, is_excluded = _parse_attributes(attributes)
        advert_word_lists = (
            words for words in word_lists if not ADVERT_WORDS.isdisjoint(words)
        )
        if is_excluded or any(map(_is_only_boilerplate, advert_word_lists)):
            ignored_tags.append(tag)


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words of each class and id, and whether the element is hidden or has a boilerplate role."""
    values = {
        key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = (
        name
        for key in ("class", "id")
        for name in _MODIFIER_CLASS_PATTERN.sub("", values.get(key, "")).split()
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    has_boilerplate_role = not BOILERPLATE_ROLES.isdisjoint(
        name_words(values.get("role", ""))
    )
    return list(map(name_words, names)), is_hidden or has_boilerplate_role


def _find_boilerplate_words(words: list[str]) -> set[str]:
    """Return the words that form a boilerplate keyword, alone or as an adjacent pair such as side-bar."""
    pairs = (pair for pair in pairwise(words) if "".join(pair) in BOILERPLATE_WORDS)
    return set(BOILERPLATE_WORDS.intersection(words)).union(*pairs)


def _is_only_boilerplate(words: list[str]) -> bool:
    return LAYOUT_WORDS.issuperset(set(words) - _find_boilerplate_words(words))


def _classify_element(
    parent: Element, name: str, attributes: str
) -> tuple[int, bool, Sequence[list[str]], bool]:
    """Compute an element's ``path``, ``furniture`` (boilerplate), ``suspect_names`` and ``heads_article`` fields."""
    is_article_header = name == "header" and parent.name in ("article", "main")
    if not attributes:
        return (
            xxh3_64_intdigest(name, parent.path) >> 1,
            name in BOILERPLATE_TAGS,
            (),
            is_article_header,
        )
    word_lists, is_excluded = _parse_attributes(attributes)
    all_words = [word for words in word_lists for word in words]
    is_exempt = name in NON_BOILERPLATE_TAGS or parent.name == "thead"
    if "header" in (name, *all_words) and not is_exempt:
        is_article_header |= parent.name == "article" or not ARTICLE_WORDS.isdisjoint(
            all_words
        )
    suspect_names = (
        [] if is_exempt else list(filter(_find_boilerplate_words, word_lists))
    )
    is_boilerplate = (
        is_excluded
        or is_article_header
        or name in BOILERPLATE_TAGS
        or any(map(_is_only_boilerplate, suspect_names))
    )
    path = xxh3_64_intdigest(" ".join([name, *all_words[:2]]), parent.path) >> 1
    return (
        path,
        is_boilerplate,
        () if is_boilerplate else suspect_names,
        is_article_header,
    )
