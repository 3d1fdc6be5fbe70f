"""Single-pass HTML tokenizer that splits a page into tags and text, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML elements: void elements have no content, and inline elements do not break a line.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr""".split()
)
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "option", "td", "th", "tr"}

# An element is classified as boilerplate by its tag name, or by a keyword in its class, id or role
# attribute.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_ADVERT_WORDS = set(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer foot footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup related replies reply share sharing side sidebar
    social subscribe teaser topbar widget""".split()
)

# Decay factor applied to a paragraph's prose score for each container between it and an ancestor.
_NESTED_SHARE = 0.35

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Numeric references this long are not valid characters and can exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its inherited properties and counts aggregated over its subtree.

    ``zone`` is ``inside`` or ``outside`` relative to the page's declared article, or empty if there
    is none. ``density`` is ``dense`` within the element with the highest depth-weighted ``prose``
    score and within similar siblings, and ``sparse`` elsewhere. ``is_furniture`` flags boilerplate.
    """

    name: str
    parent: "Element | None" = None
    block: str = ""
    style_class: str = ""
    in_link: bool = False
    is_furniture: bool = False
    words: int = 0
    has_title: bool = False
    has_blocks: bool = False
    prose: float = 0
    zone: str = ""
    density: str = "sparse"


class Token(NamedTuple):
    """A ``tag`` such as ``p`` or ``/p``, or a span of ``text`` with its word count in ``words``."""

    element: Element
    tag: str = ""
    text: str = ""
    words: int = 0

    @property
    def is_shown(self) -> bool:
        """Whether the token is potential content or the opening tag of a boilerplate subtree."""
        element = self.element
        if not element.is_furniture:
            return True
        return self.tag == element.name and not element.parent.is_furniture

    @property
    def breaks_line(self) -> bool:
        """Whether this token ends a text block."""
        return bool(self.tag) and self.tag.lstrip("/") not in INLINE_TAGS


def tokenize(html: str) -> list[Token]:
    """Split HTML into tag and text tokens, skipping scripts, styles and comments."""
    elements = [Element("")]
    tokens = list(_parse(html.removeprefix("\ufeff"), elements))
    for mark in (_mark_boilerplate, _mark_zones, _mark_density):
        mark(elements[0], elements[1:])
    return tokens


def iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, text) for each non-blank span of tokens between line breaks."""
    breaks = [position for position, token in enumerate(tokens) if token.breaks_line]
    for prev_break, end in zip([-1, *breaks], [*breaks, len(tokens)]):
        if words := "".join(
            token.text for token in tokens[prev_break + 1 : end]
        ).split():
            yield prev_break + 1, end, " ".join(words)


def _parse(html: str, elements: list[Element]) -> Iterator[Token]:
    """Yield all tokens. End tags also close open descendants; unmatched end tags close nothing."""
    current, open_counts, position = elements[0], Counter(), 0

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            yield _make_text_token(html[position : markup.start()], current)
        position, name = markup.end(), (markup["name"] or "").lower()
        if markup["closing"]:
            yield Token(
                close_element(name) if open_counts[name] else current, f"/{name}"
            )
        elif name:
            ends_paragraph = (
                current.block == "p"
                and name not in INLINE_TAGS
                and name not in _VOID_TAGS
            )
            if ends_paragraph or (name == current.block and name in _CLOSED_BY_SIBLING):
                close_element(current.block)
            elements.append(
                element := _make_element(name, markup["attributes"], current)
            )
            yield Token(element, name)
            if name not in _VOID_TAGS and not (
                name == "svg" and markup["attributes"].endswith("/")
            ):
                current = element
                open_counts[name] += 1
    yield _make_text_token(html[position:], current)


def _make_text_token(raw: str, element: Element) -> Token:
    text = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
    n_words = len(text.split())
    element.words += n_words
    element.prose += n_words
    return Token(element, text=text, words=n_words)


def _make_element(name: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        key.lower(): value for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    identifiers = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    keywords = [word.lower() for word in _NAME_WORD.findall(identifiers)]
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    # On inline elements, a class such as "comment" usually indicates syntax highlighting.
    has_boilerplate_keyword = bool(
        (_ADVERT_WORDS if name in INLINE_TAGS else _BOILERPLATE_WORDS) & set(keywords)
    )
    return Element(
        name,
        parent,
        block=parent.block if name in INLINE_TAGS else name,
        style_class=keywords[0][:40] if keywords else parent.style_class,
        in_link=parent.in_link or name == "a",
        is_furniture=is_hidden or has_boilerplate_keyword or name in _BOILERPLATE_TAGS,
        has_title=name in ("h1", "main"),
    )


def _mark_boilerplate(root: Element, inner: list[Element]) -> None:
    for element in reversed(inner):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
    for element in inner:
        # Exempt main content wrappers, such as a page-wide form or a "has-sidebar" container.
        is_main_container = 2 * element.words > root.words or element.name in (
            "article",
            "main",
        )
        if (element.has_title and is_main_container) or element.name in (
            "html",
            "body",
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture and not _is_headline(
            element
        )


def _mark_zones(root: Element, inner: list[Element]) -> None:
    # Require a title or enough text, so short teasers are not mistaken for the main article.
    visible = [
        element for element in inner if not element.is_furniture and element.words
    ]
    n_boilerplate_words = sum(
        e.words for e in inner if e.is_furniture and not e.parent.is_furniture
    )
    eligible = [
        e
        for e in visible
        if e.has_title or 4 * e.words >= root.words - n_boilerplate_words
    ]
    for name in ("article", "main"):
        if candidates := [element for element in eligible if element.name == name]:
            article = max(
                candidates, key=lambda element: (element.has_title, element.words)
            )
            root.zone = "outside"
            for element in inner:
                element.zone = "inside" if element is article else element.parent.zone
            return


def _mark_density(root: Element, inner: list[Element]) -> None:
    for element in reversed(inner):
        if element.is_furniture or element.in_link:
            element.prose = 0
        element.parent.has_blocks |= (
            element.has_blocks or element.name not in INLINE_TAGS
        )
        is_nested = element.has_blocks and element.block != "p"
        element.parent.prose += element.prose * (_NESTED_SHARE if is_nested else 1)
    densest = max([*reversed(inner), root], key=lambda element: element.prose)
    densest.density = "dense"
    for element in inner:
        is_similar_sibling = (
            element.parent is densest.parent
            and element.style_class == densest.style_class
        )
        if element.parent.density == "dense" or (
            is_similar_sibling and 4 * element.prose >= 3 * densest.prose
        ):
            element.density = "dense"


def _is_headline(element: Element) -> bool:
    """Return whether this is the ``h1`` in an article's own header, which counts as content."""
    grandparent = element.parent.parent
    return (
        element.name == "h1"
        and grandparent.name in ("article", "main")
        and not grandparent.is_furniture
    )
