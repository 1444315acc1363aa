"""Parse HTML into a tree of blocks and links, tolerating unclosed and unmatched tags."""

import re
from collections import Counter
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that start and end a block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# HTML elements whose content is not body text.
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Maps a start tag to the open tags it implicitly closes and the container tags that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Used to truncate numeric character references to eight digits, which already exceeds every code
# point. Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A block, link or non-text element. Its `children` are elements and text strings."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        return [child for child in self.children if isinstance(child, Element)]


def parse_page(html: str) -> list[Element]:
    """Parse `html` and return all elements in document order, starting with the body.

    Character references are decoded. Inline formatting tags such as `b` and `span` do not create
    elements.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.found


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("body", {}, None)
        self._n_open = Counter()
        self._after_line_break = False
        self.found = [self._current]

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "hr" or (tag == "br" and self._after_line_break):
            self._open("div", {})
            self.handle_endtag("div")
        elif tag == "br":
            self._current.children.append(" ")
            self._after_line_break = True
        elif tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or tag == "a":
            if tag in BLOCK_TAGS and self._current.tag not in NON_TEXT_TAGS:
                self.handle_endtag("p")
            if tag in _IMPLIED_END_TAGS:
                self._close_sibling(*_IMPLIED_END_TAGS[tag])
            self._open(tag, dict(attributes))

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > n_remaining >= 0:
            self._n_open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)
        self._after_line_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse '<![' as a comment, as browsers do. The base method fails on most such sections."""
        return self.parse_bogus_comment(start, report)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        element = Element(tag, attributes, self._current)
        self._current.children.append(element)
        self._current = element
        self._n_open[tag] += 1
        self.found.append(element)

    def _close_sibling(self, sibling_tags: set[str], container_tags: set[str]) -> None:
        if not any(self._n_open[tag] for tag in sibling_tags):
            return
        element = self._current
        while element.tag not in sibling_tags and element.tag not in container_tags:
            element = element.parent
        if element.tag in sibling_tags:
            self.handle_endtag(element.tag)
