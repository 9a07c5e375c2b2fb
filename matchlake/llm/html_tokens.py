"""Tokenize HTML into block-level tags and text blocks for template detection.

Each token is a hash that includes its DOM path (the enclosing block elements), so the same tag or text under
different paths produces different tokens. The lowest three bits encode the token kind.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

N_TOKEN_KINDS = 8
TEXT, CLOSE, BLOCK, HEADLINE, FURNITURE, LIST, CONTAINER, ARTICLE = range(N_TOKEN_KINDS)

# Block-level elements mapped to the kind of their opening token. All other elements are treated as inline.
_ELEMENTS = {
    **dict.fromkeys(
        "address blockquote caption dd details dt figcaption figure h2 h3 h4 h5 h6 hgroup".split(),
        BLOCK,
    ),
    **dict.fromkeys("li p pre summary tbody tfoot th thead tr".split(), BLOCK),
    **dict.fromkeys(
        "aside dialog fieldset footer form header menu nav".split(), FURNITURE
    ),
    **dict.fromkeys("dl ol table ul".split(), LIST),
    **dict.fromkeys("center div main section td".split(), CONTAINER),
    "h1": HEADLINE,
    "article": ARTICLE,
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe
""".split())
# Prefixes of modifier classes such as "has-sidebar", which describe an element rather than identify it.
_MODIFIER_WORDS = frozenset("category has is no tag with".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object|audio|video"
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class _Element:
    name: str
    role: int
    place: int
    n_unnamed_children: int = 0


@dataclass(slots=True)
class Page:
    """Parallel lists of tokens, their text and their link character counts. Tag tokens have no text."""

    tokens: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(
        self, path_hash: int, kind: int, text: str = "", link_chars: int = 0
    ) -> None:
        self.tokens.append((path_hash >> 4) * N_TOKEN_KINDS + kind)
        self.texts.append(text)
        self.linked.append(link_chars)


def tokenise(markup: str | None) -> Page:
    """Tokenize possibly malformed HTML. Unclosed elements are closed and unmatched end tags are ignored."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(markup or "")
    for text, closing_slash, name, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.read_text(text)
        if name:
            parser.read_tag(name.lower(), bool(closing_slash), attributes)
    parser.read_text(parts[-1])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._page = Page()
        self._open = [_Element("", 0, 0)]
        self._n_open = Counter()
        self._runs = []
        self._in_link = False
        self._linked = 0
        self._furniture: list[_Element] = []
        self._page.add(0, CONTAINER)

    def read_text(self, text: str) -> None:
        self._runs.append(html.unescape(text) if "&" in text else text)
        if self._in_link:
            self._linked += len(self._runs[-1])

    def read_tag(self, name: str, is_closing: bool, attributes: str) -> None:
        if name == "a":
            self._in_link = not is_closing
        elif name in ("br", "hr"):
            self._end_block()
        elif not is_closing and name in _ELEMENTS:
            self._open_element(name, attributes)
        elif is_closing and self._n_open.get(name):
            while self._close_element() != name:
                pass

    def finish(self) -> Page:
        while self._open:
            self._close_element()
        return self._page

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                path_hash = xxhash.xxh3_64_intdigest(text.encode(), self._open[-1].role)
                self._page.add(path_hash, TEXT, text, min(self._linked, len(text)))
            self._runs, self._linked = [], 0

    def _close_element(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if self._furniture and self._furniture[-1] is element:
            self._furniture.pop()
        self._page.add(element.role, CLOSE)
        return element.name

    def _open_element(self, name: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].name == "p" or self._open[
            -1
        ].name in _IMPLICITLY_CLOSED_BY.get(name, ()):
            self._close_element()
        parent, kind = self._open[-1], _ELEMENTS[name]
        label, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if name in ("div", "td") and not label:
            parent.n_unnamed_children += 1
            label = str(parent.n_unnamed_children)
        if is_boilerplate:
            kind = FURNITURE
        elif name == "header" and self._n_open["article"]:
            kind = BLOCK
        elif name in ("main", "article", "h1"):
            self._release_wrappers(name)
        path_hash = xxhash.xxh3_64_intdigest(f"<{name} {label}".encode(), parent.role)
        self._open.append(_Element(name, path_hash, len(self._page.tokens)))
        self._n_open[name] += 1
        self._page.add(path_hash, kind)
        if kind == FURNITURE:
            self._furniture.append(self._open[-1])

    def _release_wrappers(self, name: str) -> None:
        """Reclassify boilerplate ancestors as containers: any around ``main``, and forms around the article."""
        while self._furniture and (
            name == "main" or self._furniture[-1].name == "form"
        ):
            self._page.tokens[self._furniture.pop().place] += CONTAINER - FURNITURE


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role without digits, and whether the element is boilerplate or hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    names = [
        parts
        for name in names
        if (parts := [part.lower() for part in _WORD_RE.findall(name)])
    ]
    is_boilerplate = any(
        parts[0] not in _MODIFIER_WORDS and not _BOILERPLATE_WORDS.isdisjoint(parts)
        for parts in names
    )
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return "-".join(names[0]) if names else "", is_boilerplate or is_hidden
