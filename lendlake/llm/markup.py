"""A lenient HTML parser that produces block elements, text blocks and their tokens.

A token identifies an opening tag, a closing tag or a text block. Identical tags or text are
distinguished by host and by DOM path.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from string import digits

from xxhash import xxh64_intdigest

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
FRAME_TAGS = frozenset("html head body".split())
WRAPPER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# An element is marked as boilerplate by its tag, a keyword in its class, id or role, or if hidden.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice notices pagination popup
    promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Inside an element with one of these tags or keywords, a header is article content, not boilerplate.
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*>?
    )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `token` identifies its opening tag and `token + 1` its closing tag."""

    tag: str
    token: int
    parent: Element | None
    furniture: bool = False
    in_article: bool = False
    unnamed_children: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A text block with normalised whitespace. `linked` counts the characters inside links."""

    element: Element
    token: int
    text: str
    linked: int


@dataclass
class Page:
    """A page's elements, blocks and tokens in document order, excluding marked boilerplate."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_page(html: str, host: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at EOF."""
    parser = _PageParser(host)
    parts = _MARKUP.split(html)
    parser.add_text(parts[0].lstrip("\N{BYTE ORDER MARK}"))
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return _remove_boilerplate(parser.finish())


def subtree_sums(
    elements: list[Element], values: dict[Element, float]
) -> dict[Element, float]:
    """Return each element's value plus the values of all its descendants."""
    sums = dict.fromkeys(elements, 0.0) | values
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element]
    return sums


def self_and_ancestors(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integers, so decimal references are truncated to eight significant
    digits, which is still outside the Unicode range.
    """
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _hash_token(parent_token: int, label: str) -> int:
    return xxh64_intdigest(label, parent_token) >> 2 << 1


class _PageParser:
    def __init__(self, host: str) -> None:
        self._current = Element("", _hash_token(0, host), None)
        self._page = Page([self._current], tokens=[self._current.token])
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, text: str) -> None:
        self._texts.append(_decode_entities(text))
        if self._in_link:
            self._linked += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        is_self_closing = attributes == "/" or attributes.endswith(('"/', "'/", " /"))
        if is_self_closing or tag in VOID_TAGS or tag in FRAME_TAGS:
            if tag in ("br", "hr") or tag in BLOCK_TAGS:
                self._texts.append(" ")
            return
        if tag == "a":
            self._in_link = True
        name, is_boilerplate, in_article = self._describe(tag, attributes)
        # Track an inline element only if it is boilerplate or its end tag could be mistaken for
        # that of a boilerplate element.
        if tag not in BLOCK_TAGS and not is_boilerplate and not self._open_tags[tag]:
            return
        self._end_block()
        if tag in BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_element()
        parent = self._current
        if not name and tag in ("div", "td"):
            parent.unnamed_children += 1
            name = str(parent.unnamed_children)
        token = _hash_token(parent.token, f"<{tag} {name} {is_boilerplate}")
        self._current = Element(tag, token, parent, is_boilerplate, in_article)
        self._open_tags[tag] += 1
        self._page.elements.append(self._current)
        self._page.tokens.append(self._current.token)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            self._end_block()
            while self._end_element() != tag:
                pass
        elif tag in ("p", "br"):
            self._texts.append(" ")

    def finish(self) -> Page:
        self._end_block()
        while self._current:
            self._end_element()
        return self._page

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Return an element's (name, is_boilerplate, in_article).

        The name is its first class, id or role, with digits removed.
        """
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            [attrs[key] for key in ("class", "id", "role") if key in attrs]
        )
        name_parts = () if self._open_tags["pre"] else _NAME_WORD.findall(names)
        words = {word.lower().rstrip(digits) for word in name_parts}
        boilerplate_markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        in_article = (
            self._current.in_article
            or tag in ARTICLE_TAGS
            or bool(words & ARTICLE_WORDS)
        )
        if in_article:
            boilerplate_markers.discard("header")
        is_hidden = (
            "hidden" in attrs or "style" in attrs and _HIDDEN.search(attrs["style"])
        )
        # By HTML convention, a nested <article> is a user comment.
        is_nested_article = tag == "article" and self._open_tags[tag]
        name = re.sub(r"\d+|\s.*", "", names.strip()) if names else ""
        return (
            name,
            bool(boilerplate_markers or is_hidden or is_nested_article),
            in_article,
        )

    def _end_element(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        self._page.tokens.append(closed.token + 1)
        self._in_link = False
        return closed.tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            token = _hash_token(self._current.token, f">{text}")
            self._page.blocks.append(
                Block(self._current, token, text, min(self._linked, len(text)))
            )
            self._page.tokens.append(token)
        self._texts, self._linked = [], 0


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    A wrapper with a name like "with-sidebar" is exempt if it contains the start of the article and
    most of the body text that remains after other boilerplate is removed.
    """

    def collect_boilerplate(exempt: set[Element]) -> set[Element]:
        boilerplate: set[Element] = set()
        for element in page.elements:
            if element.parent in boilerplate or (
                element.furniture and element not in exempt
            ):
                boilerplate.add(element)
        return boilerplate

    ambiguous_wrappers = {
        ancestor
        for start in _find_article_starts(page)
        for ancestor in self_and_ancestors(start)
        if ancestor.furniture and ancestor.tag in WRAPPER_TAGS
    }
    confirmed_boilerplate = collect_boilerplate(ambiguous_wrappers)
    if not ambiguous_wrappers:
        return confirmed_boilerplate
    content_chars: Counter[Element] = Counter()
    for block in page.blocks:
        if block.element not in confirmed_boilerplate and block.element.tag != "h1":
            content_chars[block.element] += len(block.text) - block.linked
    subtree_chars = subtree_sums(page.elements, content_chars)
    total_chars = subtree_chars[page.elements[0]]
    return collect_boilerplate(
        {
            element
            for element in ambiguous_wrappers
            if 2 * subtree_chars[element] > total_chars
        }
    )


def _find_article_starts(page: Page) -> list[Element]:
    """Return the first `<main>`, `<article>` and `<h1>` elements, where present.

    The `<article>` is skipped if a paragraph separates it from a preceding non-boilerplate `<h1>`.
    """
    first_by_tag = {element.tag: element for element in reversed(page.elements)}
    if "h1" in first_by_tag and "article" in first_by_tag:
        headline_index, article_index = (
            page.elements.index(first_by_tag[tag]) for tag in ("h1", "article")
        )
        in_boilerplate = any(
            ancestor.furniture for ancestor in self_and_ancestors(first_by_tag["h1"])
        )
        if not in_boilerplate and any(
            e.tag == "p" for e in page.elements[headline_index:article_index]
        ):
            del first_by_tag["article"]
    return [
        first_by_tag[tag] for tag in ("main", "article", "h1") if tag in first_by_tag
    ]


def _remove_boilerplate(page: Page) -> Page:
    boilerplate = _find_boilerplate(page)
    elements = [element for element in page.elements if element not in boilerplate]
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    content_tokens = {block.token for block in blocks}.union(
        *((element.token, element.token + 1) for element in elements)
    )
    return Page(
        elements, blocks, [token for token in page.tokens if token in content_tokens]
    )
