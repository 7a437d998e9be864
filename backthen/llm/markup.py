"""Tokenize HTML into a flat sequence of tags and text runs, in one linear pass over any input."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, IntEnum, auto
from functools import lru_cache


class TokenKind(IntEnum):
    """The type of a token. Each kind has one weight; kinds up to `ASIDE_WORD` are text tokens."""

    WORD = 0
    LINK_WORD = auto()
    ARTICLE_WORD = auto()
    ASIDE_WORD = auto()
    INLINE_TAG = auto()
    BREAK_TAG = auto()
    PARAGRAPH_TAG = auto()
    LIST_TAG = auto()
    BOX_TAG = auto()
    CONTAINER_TAG = auto()
    ARTICLE_TAG = auto()
    ASIDE_TAG = auto()


class ElementRole(Enum):
    """An element's role, inferred from its tag name or attributes. `FURNITURE` is boilerplate."""

    FURNITURE = auto()
    LIKELY_FURNITURE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


# HTML elements grouped by parsing and layout behavior.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|noembed|noframes|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = set("b big code em font i s small strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TAG_KINDS = {
    name: kind
    for kind, names in {
        TokenKind.BREAK_TAG: "br",
        TokenKind.PARAGRAPH_TAG: "address blockquote caption figcaption h1 h2 h3 h4 h5 h6 hr p pre "
        "summary",
        TokenKind.LIST_TAG: "dd dl dt figure hgroup li ol table tbody td tfoot th thead tr ul",
        TokenKind.BOX_TAG: "article aside body center details dialog div fieldset footer form header "
        "html main menu nav section",
    }.items()
    for name in names.split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav select svg template".split()
)
# Keywords commonly found in class names, ids and ARIA roles.
_BOILERPLATE_WORDS = set("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_WORDS = {"article", "articlebody", "entry", "hentry", "post", "story"}
_MAIN_WORDS = {"content", "main", "maincontent"}
# Class names such as `has-sidebar` or `tag-social` describe the page, not the element.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    r"""|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_ROLE_HINT = re.compile(r"class|id\s*=|role|itemprop|hidden|display", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references beyond any code point; Python refuses to convert very long digit strings.
_OVERSIZED_REFERENCE = re.compile(r"&#\d{64,};?")


@dataclass(slots=True)
class Element:
    """An HTML element and the token range `[start, end)` that it spans."""

    name: str
    start: int
    role: ElementRole | None
    end: int = 0


@dataclass
class Page:
    """A page's tokens in document order: the kind of each, and the decoded text of text tokens."""

    kinds: list[TokenKind] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    marked: list[Element] = field(default_factory=list)

    @classmethod
    def parse(cls, source: str) -> "Page":
        """Tokenize possibly malformed HTML, skipping comments, scripts, styles and other raw text."""
        builder, pos = _PageBuilder(cls()), 0
        for match in _MARKUP.finditer(source):
            if match.start() > pos:
                builder.add_text(source[pos : match.start()])
            pos = match.end()
            _, closing, name, attributes = match.groups()
            if closing:
                builder.close(name.lower())
            elif name:
                builder.open(name.lower(), attributes)
        builder.add_text(source[pos:])
        return builder.finish()


class _PageBuilder:
    """Builds a `Page`, tracking the stack of open elements and applying HTML's implied end tags."""

    def __init__(self, page: Page):
        self._page = page
        self._open: list[Element] = []
        self._blocks: list[Element] = []
        self._depths: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_REFERENCE.sub("�", text))
        self._add(
            TokenKind.LINK_WORD if self._depths.get("a") else TokenKind.WORD, text
        )

    def open(self, name: str, attributes: str) -> None:
        kinds = self._page.kinds
        kind = _TAG_KINDS.get(name, TokenKind.INLINE_TAG)
        if kind >= TokenKind.PARAGRAPH_TAG:
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while self._blocks and (
                (parent := self._blocks[-1].name) == "p" or parent in tags_to_close
            ):
                self.close(parent)
            if self._blocks and kinds[self._blocks[-1].start] == TokenKind.BOX_TAG:
                kinds[self._blocks[-1].start] = TokenKind.CONTAINER_TAG
        elif name == "a" and self._open and self._open[-1].name == "a":
            self.close("a")
        self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        # Formatting tags are often unclosed or misnested, so they are left out of the element tree.
        if not (self_closing or name in _VOID_TAGS or name in _FORMATTING_TAGS):
            role_attributes = (
                attributes if attributes and _ROLE_HINT.search(attributes) else ""
            )
            element = Element(name, len(kinds), _infer_role(name, role_attributes))
            self._open.append(element)
            self._depths[name] += 1
            if kind >= TokenKind.PARAGRAPH_TAG:
                self._blocks.append(element)
            if element.role or name == "h1":
                self._page.marked.append(element)
        self._add(kind, "")

    def close(self, name: str) -> None:
        if not self._depths.get(name):
            self._add(_TAG_KINDS.get(name, TokenKind.INLINE_TAG), "")
        else:
            while self._close_innermost() != name:
                pass

    def finish(self) -> Page:
        while self._open:
            self._close_innermost()
        return self._page

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._depths[element.name] -= 1
        if self._blocks and self._blocks[-1] is element:
            self._blocks.pop()
        self._add(self._page.kinds[element.start], "")
        element.end = len(self._page.kinds)
        return element.name

    def _add(self, kind: TokenKind, text: str) -> None:
        self._page.kinds.append(kind)
        self._page.texts.append(text)


@lru_cache(maxsize=4096)
def _infer_role(name: str, attributes: str) -> ElementRole | None:
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    if name in ("html", "body"):
        return None
    if (
        name in _BOILERPLATE_TAGS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        return ElementRole.FURNITURE
    # Ignore a heading's id, which is usually an anchor generated from its text.
    hint_keys = ("class", "role", "itemprop") + (
        () if name in _HEADING_TAGS else ("id",)
    )
    hint_text = _MODIFIER.sub(
        "", " ".join(values.get(hint_key, "") for hint_key in hint_keys)
    )
    words = {word.lower() for word in _NAME_PART.findall(hint_text)}
    if name == "form" or words & _BOILERPLATE_WORDS:
        return ElementRole.LIKELY_FURNITURE
    if _TAG_KINDS.get(name) not in (TokenKind.BOX_TAG, TokenKind.LIST_TAG):
        return None
    if name == "header" or "header" in words:
        return ElementRole.HEADER
    if name == "article" or words & _ARTICLE_WORDS:
        return ElementRole.ARTICLE
    return ElementRole.MAIN if name == "main" or words & _MAIN_WORDS else None
