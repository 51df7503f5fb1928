"""Parse possibly malformed HTML into elements and visible text, in linear time and without recursion."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tags grouped by layout role, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Each start tag implicitly closes the listed elements when one is the innermost open block. Any block tag closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    """Parsed HTML tree. Elements are indexed in document order, so parents precede children; index 0 is the root.

    ``pieces`` holds text nodes as ``(element, block, text)``. Nodes with the same block id form one text block.
    """

    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML, skipping comments, scripts, styles and unmatched end tags, and inferring missing end tags.

    ``br`` ends a block, and any heading end tag closes the open heading. Unclosed links that wrap block elements
    are converted to ``span`` elements.
    """
    page, open_elements = Page(), _OpenElementStack()
    position = block_id = 0
    while True:
        match = _MARKUP.search(markup, position)
        if text := markup[position : match.start() if match else None]:
            page.pieces.append(
                (open_elements.innermost(), block_id, _decode_entities(text))
            )
        if not match:
            for link in open_elements.links_left_open:
                page.tags[link], page.attributes[link] = "span", ""
            return page
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        block_id += tag in BLOCK_TAGS or tag == "br"
        if is_end_tag:
            open_elements.end_as_written(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        elif tag:
            open_elements.end_implied_by(tag)
            if tag not in _VOID_TAGS and (
                tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
            ):
                page.parents.append(open_elements.innermost())
                open_elements.start(tag, len(page.tags))
                page.tags.append(tag)
                page.attributes.append(attributes)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Eight digits are already outside the Unicode range, and thousands would exceed Python's integer parsing limit.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


class _OpenElementStack:
    """Stack of open elements, stored as (tag, element index, innermost block tag) tuples."""

    def __init__(self):
        self._stack = [("", 0, "")]
        self._n_open = Counter()
        self.links_left_open: set[int] = set()

    def innermost(self) -> int:
        return self._stack[-1][1]

    def start(self, tag: str, element: int) -> None:
        if tag in BLOCK_TAGS and self._stack[-1][0] == "a":
            self.links_left_open.add(self.innermost())
        self._stack.append(
            (tag, element, tag if tag in BLOCK_TAGS else self._stack[-1][2])
        )
        self._n_open[tag] += 1

    def end_as_written(self, tag: str) -> None:
        block_tag = self._stack[-1][2]
        self.links_left_open.discard(
            self._end(
                block_tag if tag in HEADING_TAGS and block_tag in HEADING_TAGS else tag
            )
        )

    def end_implied_by(self, tag: str) -> None:
        if tag == "a" and self._stack[-1][0] == "a":
            self._end(tag)
        while tag in BLOCK_TAGS and self._stack[-1][2] in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._end(self._stack[-1][2])

    def _end(self, tag: str) -> int | None:
        """Close the innermost open ``tag`` element and its descendants. Return its index, or None if none is open."""
        remaining, element = self._n_open[tag] - 1, None
        while 0 <= remaining < self._n_open[tag]:
            closed_tag, element, _ = self._stack.pop()
            self._n_open[closed_tag] -= 1
        return element
