"""Single-page heuristics for main content detection, applied before any host-level template analysis."""

from __future__ import annotations

from collections import defaultdict
from itertools import takewhile

from segue.llm.kernels.html_tokens import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    name_words,
    parse,
)

# Bit flags describing a token.
FLAG_TEXT = 1
FLAG_GUESSED_MAIN = 2  # In the region where the page's prose is concentrated.
FLAG_TITLED = 4  # Prose in the same container as the headline.
FLAG_HEADLINE = 8  # The heading that also appears in the page title.
FLAG_LABEL = 16  # Text of an element in LABEL_TAGS.
FLAG_SUSPECT = (
    32  # An enclosing element has a boilerplate keyword within a longer class or id.
)
FLAG_INSET = 64  # In a separate container within the predicted main content.
FLAG_FRAME = 128  # Start or end tag of the predicted main container.

# Elements whose text labels the content that follows, and may be identical across a host's articles.
LABEL_TAGS = HEADING_TAGS | frozenset("caption dt summary td th".split())

# Menu thresholds: minimum number of links, and maximum non-link characters per link.
MENU_LINKS, SEPARATOR_CHARS = 3, 3

# Minimum non-link characters per link for text to count as prose.
PROSE_PER_LINK = 40


def tokenize(html: str) -> list[tuple[int, str | None, int]]:
    """Return ``(hash, text, flags)`` for each token. The text is None for tags.

    The hash includes the element path, so the same tag or text under a different path is a different token.
    """
    page = parse(html)
    _mark_boilerplate(page.elements)
    _accumulate_prose(page.elements)
    headline = _find_headline(page)
    main = _mark_main_content(page.elements, headline)
    headline_container = (
        headline.container if headline and headline.container.parent else None
    )

    def compute_text_flags(element: Element) -> int:
        if element.furniture:
            return FLAG_TEXT
        is_titled = (
            element.container is headline_container
            and element.in_main == headline_container.in_main
            and element.prose > 0
        )
        return (
            FLAG_TEXT
            | FLAG_GUESSED_MAIN * element.in_main
            | FLAG_TITLED * is_titled
            | FLAG_HEADLINE * (element is headline)
            | FLAG_LABEL * (element.name in LABEL_TAGS)
            | FLAG_SUSPECT * element.suspect
            | FLAG_INSET * (element.container is not main)
        )

    return [
        (
            token,
            text,
            compute_text_flags(element) if text else FLAG_FRAME * (element is main),
        )
        for token, text, element in page.tokens
    ]


def _find_headline(page: Page) -> Element | None:
    """Return the longest non-boilerplate heading whose text appears in the page title."""
    headings = (
        e
        for e in page.elements
        if e.name in HEADING_TAGS and e.heading and not e.furniture
    )
    return max(
        (e for e in headings if e.heading in page.title),
        key=lambda e: len(e.heading),
        default=None,
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    _unmark_wrappers(elements)
    _mark_replies(elements)
    for element in elements[1:]:
        parent = element.parent
        element.furniture |= parent.furniture and not _is_headline(element)
        element.in_article = parent.in_article or parent.name == "article"
        # A class or id that just repeats the element's heading is an anchor, even if it has boilerplate keywords.
        element.suspect = bool(element.suspect_names) and any(
            words != name_words(element.heading or "")
            for words in element.suspect_names
        )


def _accumulate_prose(elements: list[Element]) -> None:
    """Add each element's prose length and link count to its ancestors, excluding boilerplate.

    Suspected boilerplate is also excluded, unless it is inside an ``article`` element or contains both an
    ``h1`` and most of the page's prose.
    """
    total_prose = sum(element.prose for element in elements if not element.furniture)
    h1_ancestors = set()
    for element in reversed(elements[1:]):
        if element in h1_ancestors or (element.name == "h1" and not element.furniture):
            h1_ancestors.add(element.parent)
            element.suspect &= 2 * element.prose <= total_prose
        if element.furniture:
            element.prose = element.n_links = 0
        if element.in_article or not element.suspect:
            element.parent.prose += element.prose
            element.parent.n_links += element.n_links


def _mark_main_content(elements: list[Element], headline: Element | None) -> Element:
    """Mark the predicted main content and return the container where the page's prose is concentrated."""
    main = _find_main_container(elements)
    is_inferred = main.name != "article"
    menus = _find_outer_menus(main) if is_inferred else set()
    for container in (
        main,
        *(_find_continuation_containers(main, headline) if is_inferred else ()),
    ):
        container.in_main = True
    for element in elements[1:]:
        parent = element.parent
        is_adjacent_headline = (
            is_inferred and _is_headline(element) and parent.parent is main.parent
        )
        element.in_main |= is_adjacent_headline or (
            parent.in_main and element not in menus
        )
        # Inside a main container, one keyword in a longer class or id is inconclusive, so use link density.
        is_content = (
            main.parent
            and element.in_main
            and element.prose >= PROSE_PER_LINK * element.n_links
        )
        element.furniture |= (element.suspect and not is_content) or (
            parent.suspect and parent.furniture
        )
        element.suspect |= parent.suspect and (parent.in_main or not element.in_main)
    return main


def _find_main_container(elements: list[Element]) -> Element:
    """Return the explicit ``article`` element, falling back to the innermost container with most of the prose."""
    main, excluded = elements[0], set()
    for element in elements[1:]:
        if element.suspect or element.parent in excluded:
            excluded.add(element)
    for name in ("main", "article"):
        candidates = (
            e
            for e in elements
            if e.name == name and e not in excluded and 10 * e.prose > main.prose
        )
        main = max(candidates, key=lambda element: element.prose, default=main)
    while main.name != "article" and (
        children := [child for child in main.children if not child.suspect]
    ):
        largest_child = max(children, key=lambda child: child.prose)
        has_direct_prose = main.parent and _sum_direct_prose(main)
        if (
            has_direct_prose
            or largest_child.name not in CONTAINER_TAGS
            or 5 * largest_child.prose < 3 * main.prose
        ):
            break
        main = largest_child
    return main


def _find_continuation_containers(
    main: Element, headline: Element | None
) -> list[Element]:
    """Return the adjacent siblings of ``main`` in which its text starts or continues.

    A preceding sibling qualifies if it contains the headline and a paragraph. A sibling on either side
    qualifies if it has the same path as ``main`` and its direct prose is at least 10% of the prose in ``main``.
    """
    if not main.parent:
        return []
    siblings = [
        e for e in main.parent.children if e is main or (e.prose and not e.suspect)
    ]
    main_index = siblings.index(main)

    def is_continuation(sibling: Element) -> bool:
        return (
            sibling.path == main.path and 10 * _sum_direct_prose(sibling) >= main.prose
        )

    def is_intro(sibling: Element) -> bool:
        has_headline = (
            headline.container is sibling
            if headline
            else "h1" in _get_prose_child_tags(sibling) - _get_prose_child_tags(main)
        )
        return is_continuation(sibling) or (
            has_headline and "p" in _get_prose_child_tags(sibling)
        )

    return [
        *takewhile(is_intro, reversed(siblings[:main_index])),
        *takewhile(is_continuation, siblings[main_index + 1 :]),
    ]


def _sum_direct_prose(container: Element) -> int:
    return sum(
        e.prose
        for e in container.children
        if e.name not in CONTAINER_TAGS and not e.suspect
    )


def _get_prose_child_tags(container: Element) -> set[str]:
    return {child.name for child in container.children if child.prose}


def _find_outer_menus(main: Element) -> set[Element]:
    """Return link-only blocks before and after the prose in ``main``. Those between paragraphs are content."""
    return {
        child
        for ordered_children in (main.children, reversed(main.children))
        for child in takewhile(
            lambda child: child.prose <= SEPARATOR_CHARS * child.n_links,
            ordered_children,
        )
        if child.n_links >= MENU_LINKS
    }


def _mark_replies(elements: list[Element]) -> None:
    """Mark nested articles as boilerplate if the enclosing article has its own headline and paragraphs.

    Such articles are reader comments or teasers.
    """
    articles = [element for element in elements if element.name == "article"]
    if len(articles) < 2:
        return
    nearest_article = {elements[0]: None}
    prose_tags_by_article = defaultdict(set)
    for element in elements[1:]:
        nearest_article[element] = (
            element if element.name == "article" else nearest_article[element.parent]
        )
        if element.prose and nearest_article[element]:
            prose_tags_by_article[nearest_article[element]].add(element.name)
    for article in articles:
        article.furniture |= {"h1", "p"} <= prose_tags_by_article[
            nearest_article[article.parent]
        ]


def _unmark_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate markers on the content wrapper and its ancestors, regardless of class or id.

    The wrapper is the ``main`` element, or an element with a headline, paragraphs and most of the prose.
    """
    candidates = (
        e
        for e in elements
        if e.name == "main" or e.children and {"h1", "p"} <= _get_prose_child_tags(e)
    )
    wrapper = next(candidates, None)
    if wrapper and wrapper.name != "main":
        has_most_prose = 2 * sum(child.prose for child in wrapper.children) > sum(
            e.prose for e in elements
        )
        wrapper = wrapper if has_most_prose else None
    while wrapper:
        wrapper.furniture, wrapper.suspect_names, wrapper = False, (), wrapper.parent


def _is_headline(element: Element) -> bool:
    """Check for an ``h1`` in an article's header, which counts as content unlike the rest of the header."""
    header = element.parent
    return element.name == "h1" and header.heads_article and not header.parent.furniture
