"""Parse an HTML page into nested block elements and the text blocks between their tags.

An element's *role* is a hash of its path from the root, including class names and ids. Generic
containers are also distinguished by the type of their first child. Elements at the same position
in a site's template therefore have the same role on all of its pages.
"""

import re
from dataclasses import dataclass
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
CONTAINERS = (
    frozenset("article center div main section table tbody td tr".split())
    | BOILERPLATE_TAGS
)
BLOCK_TAGS = CONTAINERS.union(
    HEADINGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre"
    " summary tfoot th thead ul".split(),
)
GENERIC_TAGS = frozenset(["div", "section", "td"])
LINE_BREAKS = frozenset(["br", "hr"])

# Elements excluded from the page text: raw text elements, then those that can contain markup.
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Inline elements are also excluded if they have a name in HIDDEN_NAMES.
INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
HIDDEN_NAMES = frozenset("ad ads adsbygoogle advert advertisement hidden".split())
HIDDEN_HINT_PATTERN = re.compile(r"\bad|hidden|none", re.IGNORECASE)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Browsers apply a similar nesting limit.
MAX_DEPTH = 512

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+")


@dataclass
class Element:
    """A block element. ``parent`` indexes an earlier one; ``names`` holds classes, id and roles."""

    tag: str
    names: str
    parent: int
    begins_with: str = ""
    role: int = 0


@dataclass(eq=False)
class Block:
    """Whitespace-normalized text in ``element``. ``n_before`` counts elements opened before it."""

    text: str
    link_chars: int
    element: int
    n_before: int


class Page:
    """Elements and text blocks parsed from any string, in document order. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1)]
        self.blocks = []
        self._open = [0]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        while markup := MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                position = self._begin(tag.lower(), attributes, html, position)
        self._add_text(html[position:])
        self._finish_block()
        for element in self.elements[1:]:
            first_child = element.begins_with if element.tag in GENERIC_TAGS else ""
            path_segment = f"<{element.tag} {element.names}>{first_child}"
            element.role = _token(self.elements[element.parent].role, path_segment)

    def token_of(self, block: Block) -> int:
        """Return a hash of the block's text and its element's role."""
        return _token(self.elements[block.element].role, f'"{block.text}')

    def _add_text(self, text: str) -> None:
        self._pieces.append(text := unescape(text))
        if self._in_link:
            self._link_chars += len(text.strip())

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._note_content("<text")
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(text, link_chars, self._open[-1], len(self.elements))
            )
        self._pieces, self._link_chars = [], 0

    def _note_content(self, kind: str) -> None:
        element = self.elements[self._open[-1]]
        element.begins_with = element.begins_with or kind

    def _begin(self, tag: str, attributes: str, html: str, position: int) -> int:
        """Handle a start tag and return the position where visible content resumes."""
        if tag in RAW_TAGS:
            is_self_closing = attributes.endswith("/")
            return (
                position
                if is_self_closing
                else RAW_END_TAG_PATTERNS[tag].search(html, position).end()
            )
        if _is_hidden(tag, attributes) and not attributes.endswith("/"):
            return _find_element_end(html, position, tag)
        if tag in BLOCK_TAGS:
            self._finish_block()
            while self.elements[self._open[-1]].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._open.pop()
            if len(self._open) < MAX_DEPTH:
                self._note_content(f"<{tag}")
                names = _extract_element_names(tag, attributes) if attributes else ""
                self.elements.append(Element(tag, names, self._open[-1]))
                self._open.append(len(self.elements) - 1)
        elif tag in LINE_BREAKS:
            self._finish_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        return position

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._finish_block()
            self._in_link = False
            for depth in range(len(self._open) - 1, 0, -1):
                if self.elements[self._open[depth]].tag == tag:
                    del self._open[depth:]
                    break


def _token(parent_role: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), parent_role) >> 1


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in INLINE_TAGS and HIDDEN_HINT_PATTERN.search(attributes):
        return not HIDDEN_NAMES.isdisjoint(
            _extract_element_names(tag, attributes).lower().split()
        )
    return tag in HIDDEN_TAGS


def _extract_element_names(tag: str, attributes: str) -> str:
    """Return classes, id and roles without serial numbers, plus ``hidden`` for hidden elements."""
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if tag in HEADINGS:
        # A heading's id is an anchor slug generated from its text, such as ``related-work``.
        values.pop("id", None)
    names = [values.get(name, "") for name in ("class", "id", "role", "itemprop")]
    if "hidden" in values or HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names.append("hidden")
    return " ".join(SERIAL_NUMBER.sub("", " ".join(names)).split())


def _find_element_end(html: str, position: int, tag: str) -> int:
    """Return the position after an element's end tag or, if unclosed, before an enclosing block's."""
    depth, inner_blocks = 1, set()
    for markup in MARKUP.finditer(html, position):
        is_end_tag = markup[1]
        name = (markup[2] or "").lower()
        if name == tag:
            depth += -1 if is_end_tag else 1
            if not depth:
                return markup.end()
        elif name in BLOCK_TAGS and not is_end_tag:
            inner_blocks.add(name)
        elif name in BLOCK_TAGS and name not in inner_blocks:
            return markup.start()
    return len(html)
