"""Extract a page's article text, given the DOM subtrees that recur across its host.

Recurring subtrees are treated as the site template and removed. Boilerplate that varies between
pages, such as ads and comments, can't be detected by frequency. It is identified by its markup or
label, or excluded because it falls outside the article's content container.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby

from leadmill.llm.markup import BLOCK_TAGS, HEADING_TAGS, Element, Page

# Tags with hidden content, then the tags, roles, class/id tokens and labels that mark boilerplate.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist head iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)
_BOILERPLATE_LABEL = re.compile(
    r"[\W\d]*(advertisement|sponsored|(reader )?comments|replies|related( \w+)?|share this)[\W\d]*",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" describe an element's layout, not its purpose.
_LAYOUT_CLASS = re.compile(r"(?<![a-z])(has|with|no|tag|category)[-_]\S*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Block-level tags that hold body text.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - _PROSE_TAGS - {"html", "body"}


def extract_article_text(page: Page, recurring: Mapping[int, bool]) -> str:
    """Return the article text, one block per line.

    ``recurring`` maps each recurring subtree's fingerprint to whether it is sitewide (on nearly
    every page). Authors reuse text and pages get duplicated, so two kinds of recurring content are
    preserved: article body text that isn't sitewide, and articles that are duplicated in full.
    """
    return _PageContent(page, recurring).article()


class _PageContent:
    """A page's ``text`` with boilerplate removed; ``varying`` also excludes sitewide content."""

    def __init__(self, page: Page, recurring: Mapping[int, bool]) -> None:
        self.page, self.recurring = page, recurring
        self.template = [
            elem for elem in page.elements if elem.fingerprint in recurring
        ]
        self.sitewide = [elem for elem in self.template if recurring[elem.fingerprint]]
        is_root_sitewide = recurring.get(page.elements[0].fingerprint, False)
        visible = _Text(page).without(filter(_is_hidden, page.elements))
        self.text = visible.without(
            _find_boilerplate(page, visible, visible.without(self.sitewide))
        )
        self.varying = (
            self.text if is_root_sitewide else self.text.without(self.sitewide)
        )
        headlines = (elem for elem in page.elements if elem.tag == "h1")
        self.headline = next(filter(self.varying.prose, headlines), None)

    def article(self) -> str:
        if not (body := self._body()):
            return ""
        start, headline = body.start, self.headline
        if (
            headline
            and headline.stop <= start
            and not self.varying.between(headline, body)
        ):
            start = headline.start
        leading_sitewide = (
            elem
            for elem in self.sitewide
            if start <= elem.start and elem.stop <= body.start
        )
        return self.text.without([*leading_sitewide, *self._intruders(body)]).blocks(
            start, body.stop
        )

    def _body(self) -> Element | None:
        """Find the article body: an ``<article>``, the content container or the main element."""
        semantic = _find_semantic_article(self.page, self.text)
        if semantic and semantic.tag == "article":
            return semantic
        candidate_text = (
            self.varying if self.headline else self.text.without(self.template)
        )
        container = _find_content_container(
            self.page, candidate_text, self.headline
        ) or _find_content_container(self.page, self.varying, None)
        return (
            container
            if not semantic
            or (_contains(semantic, container) and _contains(container, self.headline))
            else semantic
        )

    def _intruders(self, body: Element) -> Iterator[Element]:
        """Yield the template elements and link lists to remove from the article body."""
        text = self.text
        varying = self.varying
        elements = self.page.elements
        following = elements[elements.index(body) + 1 :]
        body_blocks = [
            elem
            for elem in following
            if elem.start < body.stop and elem.tag in BLOCK_TAGS
        ]
        dominant_style = _find_dominant_paragraph_style(body_blocks, text)
        is_duplicate = body.fingerprint in self.recurring
        paragraphs = (
            elem
            for elem in body_blocks
            if elem.tag in _PROSE_TAGS and elem is not self.headline
        )
        prose_parents = {elem.parent for elem in paragraphs if varying.prose(elem)}

        for element in body_blocks:
            is_container = element.tag in _CONTAINER_TAGS
            is_minor = 2 * text.prose(element) <= text.prose(body)
            is_prose = _get_tag_and_class(element) == dominant_style or (
                not is_container and not _get_tag_and_class(element)[1]
            )
            is_list = is_container or element.tag in ("ul", "ol") or not is_prose
            is_sitewide = text.size(element) > 0 and varying.size(element) == 0
            is_template = element.fingerprint in self.recurring and not (
                is_prose or is_duplicate
            )
            is_link_list = is_list and 3 * varying.prose(element) < varying.size(
                element
            )
            # Detect wrappers with only a template heading and nested containers, such as comments.
            is_wrapper = (
                is_container and element not in prose_parents and body in prose_parents
            )
            if (is_minor and (is_sitewide or is_template or is_link_list)) or (
                is_wrapper and text.opening(element) != varying.opening(element)
            ):
                yield element


class _Text:
    """A filtered view of a page's text, with character counts for each element."""

    def __init__(self, page: Page, runs: list[str | None] | None = None) -> None:
        self._page = page
        self._runs = page.runs if runs is None else runs
        lengths = [len(run.strip()) if run else 0 for run in self._runs]
        self._sizes = [0, *accumulate(lengths)]
        for run in page.linked_runs:
            lengths[run] = 0
        self._prose = [0, *accumulate(lengths)]

    def without(self, elements: Iterable[Element]) -> "_Text":
        """Exclude the text of ``elements``, keeping block boundaries. Requires document order."""
        runs, last_stop = list(self._runs), 0
        for element in elements:
            if element.stop > last_stop:
                span, last_stop = slice(element.start, element.stop), element.stop
                runs[span] = [run and "" for run in runs[span]]
        return _Text(self._page, runs) if last_stop else self

    def size(self, element: Element) -> int:
        return self._sizes[element.stop] - self._sizes[element.start]

    def prose(self, element: Element) -> int:
        """Count the element's characters, excluding link text."""
        return self._prose[element.stop] - self._prose[element.start]

    def between(self, earlier: Element, later: Element) -> int:
        return self._sizes[later.start] - self._sizes[earlier.stop]

    def opening(self, element: Element) -> str:
        """Return the first non-blank text in the element's first four runs, or an empty string."""
        runs = self._runs[element.start : min(element.start + 4, element.stop)]
        return next((run for run in runs if run and not run.isspace()), "")

    def blocks(self, start: int, stop: int) -> str:
        groups = groupby(self._runs[start:stop], lambda run: run is None)
        blocks = (
            " ".join("".join(runs).split())
            for is_boundary, runs in groups
            if not is_boundary
        )
        return "\n".join(filter(None, blocks))


def _is_hidden(element: Element) -> bool:
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    return (
        element.tag in _HIDDEN_TAGS
        or "hidden" in element.attributes
        or "display:none" in style
    )


def _is_main_content(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _looks_like_boilerplate(element: Element, text: _Text) -> bool:
    attrs = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES:
        return True
    if element.tag in _CONTAINER_TAGS and _BOILERPLATE_LABEL.fullmatch(
        text.opening(element)
    ):
        return True
    class_and_id = _LAYOUT_CLASS.sub(
        "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    )
    return any(
        token.lower() in _BOILERPLATE_NAMES
        for token in _NAME_PARTS.findall(class_and_id)
    )


def _find_boilerplate(page: Page, visible: _Text, varying: _Text) -> list[Element]:
    """Find likely boilerplate elements, excluding those that wrap the article or its headline."""
    protected = set()
    in_article = set()
    total_prose_length = varying.prose(page.elements[0])
    for element in page.elements:
        if element.tag in ("", "html", "body"):
            protected.add(element)
        if _is_main_content(element) or element.parent in in_article:
            in_article.add(element)
        is_headline = element.tag == "h1" and varying.prose(element) > 0
        if is_headline or (_is_main_content(element) and element.tag != "article"):
            ancestor = element
            while ancestor not in protected:
                if (
                    element in in_article
                    or 2 * varying.prose(ancestor) > total_prose_length
                ):
                    protected.add(ancestor)
                ancestor = ancestor.parent
    candidates = (
        elem for elem in page.elements if visible.size(elem) and elem not in protected
    )
    return [
        element for element in candidates if _looks_like_boilerplate(element, visible)
    ]


def _find_semantic_article(page: Page, text: _Text) -> Element | None:
    """Find the ``<article>`` with most of the main content, or else the largest main element."""
    candidates = [
        element
        for element in page.elements
        if _is_main_content(element) and text.size(element)
    ]
    max_length = max(map(text.prose, candidates), default=0)
    articles = [
        elem
        for elem in candidates
        if elem.tag == "article" and 2 * text.prose(elem) > max_length
    ]
    return max(articles or candidates, key=text.prose, default=None)


def _find_content_container(
    page: Page, text: _Text, headline: Element | None
) -> Element | None:
    """Find the container with the most non-link text, excluding text in nested containers.

    Given a headline, prefer the first sizeable container at or after it. Siblings with the same tag
    and class are treated as sections of one article, in which case their parent is returned.
    """
    root = page.elements[0]
    containers = {root: root}
    scores = {root: text.prose(root)}
    for element in page.elements[1:]:
        containers[element] = containers[element.parent]
        if (
            element.tag in _CONTAINER_TAGS or element.tag == "td"
        ) and element.has_blocks:
            scores[containers[element]] -= text.prose(element)
            containers[element], scores[element] = element, text.prose(element)
    best = max(scores, key=scores.get)
    if not scores[best]:
        return None
    if headline:
        scores[containers[headline]] -= text.prose(headline)
        candidates = [
            containers[headline],
            *(elem for elem in scores if elem.start >= headline.stop),
        ]
        best = next(
            (elem for elem in candidates if 5 * scores[elem] >= max(scores[best], 1)),
            best,
        )
    if best.tag == "section" or _get_tag_and_class(best)[1]:
        siblings = [
            elem
            for elem in scores
            if elem.parent is best.parent
            and _get_tag_and_class(elem) == _get_tag_and_class(best)
        ]
        return (
            best.parent if sum(text.prose(elem) > 0 for elem in siblings) > 1 else best
        )
    return best


def _contains(outer: Element, inner: Element | None) -> bool:
    return inner is not None and outer.start <= inner.start and inner.stop <= outer.stop


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _find_dominant_paragraph_style(
    elements: list[Element], text: _Text
) -> tuple[str, str | None] | None:
    """Return the tag and class with the most non-link text across paragraphs and leaf blocks."""
    length_by_style = Counter()
    for element in elements:
        if element.tag in BLOCK_TAGS and (element.tag == "p" or not element.has_blocks):
            length_by_style[_get_tag_and_class(element)] += text.prose(element)
    return max(length_by_style, key=length_by_style.get, default=None)
