"""Parse HTML into a tree of block elements and their text runs, with browser-like recovery from malformed markup."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd address caption figcaption legend summary".split()
)
GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure details hgroup header table thead tbody tfoot tr th".split()
)
_SECTION_TAGS = frozenset(
    "div section article main aside nav footer form fieldset center dialog menu search td".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | _SECTION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_PROSE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
}
# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the input, so no text is rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "title", "textarea")
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A numeric character reference with thousands of digits would make `unescape` fail.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `names` holds its class, id and itemprop values, plus the tag name for a custom element."""

    tag: str
    parent: "Element | None"
    names: str = ""
    role: str = ""


class Block(NamedTuple):
    """A text run directly inside an element, with its link density (the fraction that is link text)."""

    element: Element
    text: str
    link_share: float


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so parents precede children. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(
    html: str, hides_inline: Callable[[str], bool] = lambda names: False
) -> Page:
    """Parse the visible text of a page, decoding character references and collapsing whitespace.

    Inline elements are not stored in the tree, so `hides_inline` receives their names and decides whether to drop
    their text.
    """
    builder = _PageBuilder(hides_inline)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag in _NON_PROSE_TAGS and markup["attributes"].endswith("/"):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state that applies to text directly inside it."""

    kind: str
    block: Element
    is_block: bool
    is_hidden: bool
    is_link: bool


def _normalize_tag(tag: str) -> str:
    """Map all heading tags to `h1`, since any heading end tag closes any open heading."""
    return "h1" if tag in HEADING_TAGS else tag


class _PageBuilder:
    def __init__(self, hides_inline: Callable[[str], bool]) -> None:
        root = Element("body", None)
        self._hides_inline = hides_inline
        self.page = Page([root], [])
        self._stack = [_OpenElement("body", root, True, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_size = 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].is_hidden:
                self.end_block()
            return
        if tag in _IMPLIED_END_TAGS:
            close_index, boundary_index = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_index > boundary_index:
                self._close_from(close_index)
        if is_block := tag in _BLOCK_TAGS or (
            "-" in tag and not self._is_in_sentence()
        ):
            if (
                not self._stack[-1].is_hidden
                or self._stack[self._innermost("p")].is_hidden
            ):
                self._close_from(self._innermost("p"))
            if tag in PARAGRAPH_TAGS and self._stack[-1].kind == "h1":
                self._close_from(len(self._stack) - 1)

        parent = self._stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = _names(tag, attributes)
        is_hidden = parent.is_hidden or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        is_hidden = is_hidden or (not is_block and self._hides_inline(names))
        block = parent.block
        if is_block and not is_hidden:
            self.end_block()
            block = Element(
                tag, parent.block, names, attributes.get("role", "").lower()
            )
            self.page.elements.append(block)
        self._places[_normalize_tag(tag)].append(len(self._stack))
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenElement(_normalize_tag(tag), block, is_block, is_hidden, is_link)
        )

    def end(self, tag: str) -> None:
        index = self._innermost(_normalize_tag(tag))
        open_element = self._stack[index]
        if not index:
            if tag in ("p", "br") and not self._stack[-1].is_hidden:
                self.end_block()
        elif (
            open_element.is_block
            or open_element.is_link
            or open_element.block is self._stack[-1].block
        ):
            self._close_from(index)

    def add_text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if raw_text and not current.is_hidden and (self._run or not raw_text.isspace()):
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", raw_text))
            self._run.append(text)
            if current.is_link:
                self._link_size += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.page.blocks.append(
                Block(self._stack[-1].block, text, self._link_size / len(text))
            )
        self._run, self._link_size = [], 0

    def _is_in_sentence(self) -> bool:
        return bool(self._run) or self._stack[-1].block.tag in PARAGRAPH_TAGS

    def _innermost(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this normalized tag, or 0 if none is open."""
        indices = self._places[tag]
        return indices[-1] if indices else 0

    def _close_from(self, index: int) -> None:
        if not index:
            return
        if self._stack[index - 1].block is not self._stack[-1].block:
            self.end_block()
        while len(self._stack) > index:
            self._places[self._stack.pop().kind].pop()


def _names(tag: str, attributes: dict[str, str]) -> str:
    """Build an element's `names` string. Heading ids are excluded because they only repeat the heading text."""
    name_attributes = (
        ("class", "itemprop") if tag in HEADING_TAGS else ("class", "id", "itemprop")
    )
    names = [attributes[name] for name in name_attributes if name in attributes]
    return " ".join([tag, *names] if "-" in tag else names)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
        )
    )
