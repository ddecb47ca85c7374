"""Lenient parsing of possibly malformed HTML into a flat list of block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? |
    <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Character references far outside the Unicode range, possibly too long for ``int`` to parse.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML element categories: inline, void (no content), raw text (content is not markup), and
# document structure (not rendered).
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = set("area base br col embed hr input link meta param source track".split())
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
DOCUMENT_TAGS = {"html", "head", "body"}
# The open elements that each start tag implicitly closes.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(["p", *HEADING_TAGS], {"p", *HEADING_TAGS}),
    **dict.fromkeys("button label select svg".split(), set()),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe widget""".split()
)


@dataclass(slots=True)
class Node:
    """An HTML element, or a block of ``text`` if ``tag`` is empty.

    ``token`` is a hash of the path from the root, so the same tag or text gets a different token
    under a different path.
    """

    parent: int
    token: int
    tag: str = ""
    marked: bool = False
    text: str = ""
    link_chars: int = 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a name distinguishing the element from its siblings, and its boilerplate flag."""
    if not attributes:
        return "", tag in BOILERPLATE_TAGS
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    words = WORD_PATTERN.findall(f"{classes} {element_id} {attrs.get('role', '')}")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_keyword = any(word.lower() in BOILERPLATE_KEYWORDS for word in words)
    is_boilerplate = is_hidden or has_keyword or tag in BOILERPLATE_TAGS
    return (
        "".join(classes.split()[:1]) or element_id.rstrip("0123456789"),
        is_boilerplate,
    )


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(parent=0, token=0, tag="body")]
        self._open = [0]
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._parts = []
        self._link_chars = 0
        self.in_link = False

    def _add(self, name: str, **fields) -> None:
        parent = self._open[-1]
        token = (
            xxh3_64_intdigest(name.encode(errors="replace"), self.nodes[parent].token)
            >> 1
        )
        self.nodes.append(Node(parent, token, **fields))

    def add_text(self, text: str) -> None:
        self._parts.append(
            unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        self._link_chars += len(text) * self.in_link

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add(
                    f" {text}", text=text, link_chars=min(self._link_chars, len(text))
                )
            self._parts, self._link_chars = [], 0

    def _close_last(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._n_open[tag] -= 1
        self.in_link = False
        return tag

    def open(self, tag: str, attributes: str) -> None:
        while self.nodes[self._open[-1]].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_last()
        name, is_boilerplate = _classify_element(tag, attributes)
        if not name and tag in ("div", "tr", "td"):
            # Distinguish unnamed containers by their position among siblings.
            self._n_siblings[self._open[-1], tag] += 1
            name = str(self._n_siblings[self._open[-1], tag])
        self._add(f"{tag}.{name}", tag=tag, marked=is_boilerplate)
        self._open.append(len(self.nodes) - 1)
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        while self._n_open[tag] and self._close_last() != tag:
            pass


def parse_html(html: str) -> list[Node]:
    """Return nodes in document order, root first, with text unescaped and whitespace collapsed."""
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag == "a":
            builder.in_link = not closing
        elif tag in RAW_TEXT_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        elif tag and tag not in INLINE_TAGS:
            builder.end_block()
            if closing:
                builder.close(tag)
            elif not (
                tag in VOID_TAGS or tag in DOCUMENT_TAGS or attributes.endswith("/")
            ):
                builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes
