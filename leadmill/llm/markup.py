"""Parse HTML into flat lists of elements and text runs, with a hash for each subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64

# Void elements have no content. Block elements are rendered on their own lines.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead title tr ul".split()
)
# Optional end tags: start tag -> (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, BLOCK_TAGS),
}
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Python rejects integer strings with thousands of digits. Truncating to eight significant digits
# is safe because that already exceeds the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{99})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning ``Page.runs[start:stop]``. Equal subtrees share a ``fingerprint``."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)
    start: int
    stop: int = 0
    fingerprint: int = 0
    has_text: bool = False
    has_blocks: bool = False


@dataclass
class Page:
    """A parsed HTML page.

    ``elements`` are in document order, root first. A None in ``runs`` marks a block boundary.
    """

    elements: list[Element]
    runs: list[str | None]
    linked_runs: list[int]


def parse_page(html: str | None) -> Page:
    """Parse HTML, including malformed or deeply nested markup, and decode character references."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([], [], [])
        self._open: list[tuple[Element, xxh3_64]] = []
        self._open_tags: Counter[str] = Counter()
        self._push("", {})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._open_tags["head"]
            and tag not in _HEAD_TAGS
            and not self._open_tags["noscript"]
        ):
            self._pop_through("head")
        if tag in _IMPLIED_END_TAG_RULES:
            self._end_item(*_IMPLIED_END_TAG_RULES[tag])
        if tag in BLOCK_TAGS:
            if tag != "br" and self._open_tags["p"]:
                self._pop_through("p")
            self.page.runs.append(None)
            self._open[-1][0].has_blocks = True
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and tag not in ("body", "html"):
            self._pop_through(tag)
        elif tag in ("p", "br"):
            self.page.runs.append(None)

    def handle_data(self, data: str) -> None:
        if self._open_tags["a"]:
            self.page.linked_runs.append(len(self.page.runs))
        self.page.runs.append(data)
        if trimmed := data.strip():
            element, hasher = self._open[-1]
            if element.tag not in self.CDATA_CONTENT_ELEMENTS:
                element.has_text = True
                hasher.update(trimmed.encode(errors="replace"))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on unknown marked sections. Treat them as comments, as browsers do.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._pop_through("")

    def _end_item(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            for element, _ in reversed(self._open):
                if element.tag in tags_to_close:
                    self._pop_through(element.tag)
                if element.tag in tags_to_close or element.tag in boundary_tags:
                    return

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1][0] if self._open else None
        element = Element(tag, attributes, parent, len(self.page.runs))
        self.page.elements.append(element)
        # Exclude attributes from the hash because they vary by page, e.g. for the active menu item.
        self._open.append((element, xxh3_64(f"<{tag}>".encode(errors="replace"))))
        self._open_tags[tag] += 1

    def _pop_through(self, tag: str) -> None:
        while True:
            element, hasher = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.stop = len(self.page.runs)
            element.fingerprint = hasher.intdigest() >> 1
            if element.tag in BLOCK_TAGS:
                self.page.runs.append(None)
            if element.has_text and self._open:
                element.parent.has_text = True
                element.parent.has_blocks |= element.has_blocks
                self._open[-1][1].update(hasher.digest())
            if element.tag == tag:
                return
