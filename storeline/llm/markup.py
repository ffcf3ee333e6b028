"""Strip HTML markup from a page, producing text lines and blank lines at container boundaries.

Pages are often minified, so lines are split on block-level tags rather than source line breaks.
Malformed markup is parsed roughly as a browser would parse it, and always in linear time.
"""

import html
import re
from collections import Counter
from enum import IntEnum
from itertools import count
from typing import NamedTuple

# HTML tag names, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section table td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_WRAPPER_TAGS = {"form", "header", "nav"}
_IMPLICITLY_CLOSED_TAGS = {"p", "li", "dd", "dt", "td", "th", "tr"}

# Keywords in class, id and role attributes that commonly indicate boilerplate or article content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|adsense|advert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|(?:alert)?dialog|disqus|footer|gdpr|masthead|menu(?:bar)?|modal"
    r"|nav(?:bar|igation)?|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)"
    r"|share|sidebar|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_PAGE_EDGE_NAME_PATTERN = re.compile(r"(?<![a-z])(?:head(?:er)?|foot|side)(?![a-z])")
_ARTICLE_NAME_PATTERN = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
_MAIN_NAME_PATTERN = re.compile(r"(?<![a-z])(?:content|main)(?![a-z])")
_LAYOUT_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_][\w-]+"
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT_TAGS})(?=[\s>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)
       (?P<attributes>(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^<>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ContentZone(IntEnum):
    """How strongly the markup identifies a region as article content."""

    UNMARKED, MAIN, ARTICLE = range(3)


class BoilerplateNameScope(IntEnum):
    """Where class, id and role keywords are used to detect boilerplate."""

    EVERYWHERE, IN_ARTICLES, NOWHERE = range(3)


class TextLine(NamedTuple):
    """A text block with its link character count and the number of blank lines before it.

    ``box`` is the id of the enclosing marked article, or otherwise of the nearest container.
    """

    text: str
    linked: int
    blank_before: int
    zone: ContentZone
    box: int
    is_headline: bool


class _Element(NamedTuple):
    """An open element and its inherited state. ``nesting`` is the container depth of its text."""

    name: str = ""
    hidden: bool = False
    link: bool = False
    zone: ContentZone = ContentZone.UNMARKED
    box: int = 0
    nesting: int = 0


def extract_text_lines(
    page: str, name_scope: BoilerplateNameScope = BoilerplateNameScope.EVERYWHERE
) -> list[TextLine]:
    """Return the visible text blocks in document order, excluding those marked as boilerplate."""
    extractor, offset = _LineExtractor(name_scope), 0
    for tag in _MARKUP_PATTERN.finditer(page):
        if tag.start() > offset:
            extractor.text(page[offset : tag.start()])
        offset = tag.end()
        if tag["end"]:
            extractor.close(tag["name"].lower())
        elif tag["name"]:
            extractor.open(tag["name"].lower(), tag["attributes"])
    extractor.text(page[offset:])
    extractor.end_line()
    return extractor.lines


def extract_declared_language(page: str) -> str | None:
    """Return the lowercase primary language subtag declared in an html, meta or body tag."""
    for tag in _MARKUP_PATTERN.finditer(page):
        name = (tag["name"] or "").lower()
        attributes = _parse_attributes(tag["attributes"] or "")
        declared = None
        if name in ("html", "body"):
            declared = attributes.get("lang") or attributes.get("xml:lang")
        elif name == "meta" and {"content-language", "language", "og:locale"} & {
            *attributes.values()
        }:
            declared = attributes.get("content")
        if subtag := re.match(r"\s*([a-z]{2,3})(?![a-z])", declared or ""):
            return subtag[1]
        if name in _BLOCK_TAGS:
            break
    return None


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source.lower())
    }


class _LineExtractor:
    """Build text lines from a stream of tag and text events.

    Each container exited or entered between two lines adds a blank line, and adjacent paragraph
    tags add one more. Containers without text, such as image wrappers, are not counted.
    """

    def __init__(self, name_scope: BoilerplateNameScope):
        self._names = name_scope
        self.lines: list[TextLine] = []
        self._open = [_Element()]
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._boxes = count(1)
        self._linked = self._last_nesting = self._least_nesting = 0
        self._paragraph = self._after_break = False

    def text(self, source: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(_unescape_html(source))
            self._linked += len(self._parts[-1].strip()) if self._open[-1].link else 0
            self._after_break &= source.isspace()

    def open(self, name: str, raw_attributes: str) -> None:
        if name == "br":
            self._break()
        elif name in _BLOCK_TAGS:
            self.close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
                self.close(name)
        element = self._element(name, raw_attributes)
        if name in _BLOCK_TAGS:
            self._boundary(element)
        if (
            name not in _VOID_TAGS
            and not raw_attributes.endswith((" /", '"/', "'/"))
            and raw_attributes != "/"
        ):
            self._open.append(element)
            self._depth[name] += 1

    def close(self, name: str) -> None:
        depth = self._depth[name]
        if name == "p" and not depth and not self._open[-1].hidden:
            self.end_line()
        while depth and self._depth[name] == depth:
            if self._open[-1].name in _BLOCK_TAGS:
                self._boundary(self._open[-1])
            self._depth[self._open.pop().name] -= 1
            self._least_nesting = min(self._least_nesting, self._open[-1].nesting)

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            n_boundaries = (
                self._last_nesting + element.nesting - 2 * self._least_nesting
            )
            blank_before = n_boundaries and n_boundaries + self._paragraph
            is_headline = self._depth["h1"] > 0
            self.lines.append(
                TextLine(
                    text,
                    self._linked,
                    blank_before,
                    element.zone,
                    element.box,
                    is_headline,
                )
            )
            self._last_nesting = self._least_nesting = element.nesting
            self._paragraph = False
        self._parts, self._linked = [], 0

    def _break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on two in a row."""
        if self._after_break:
            self.end_line()
        self.text(" ")
        self._after_break = not self._open[-1].hidden

    def _boundary(self, element: _Element) -> None:
        if not self._open[-1].hidden:
            self.end_line()
        self._paragraph |= element.name in _PARAGRAPH_TAGS and not element.hidden

    def _element(self, name: str, raw_attributes: str) -> _Element:
        parent = self._open[-1]
        zone = {"article": ContentZone.ARTICLE, "main": ContentZone.MAIN}.get(
            name, ContentZone.UNMARKED
        )
        # Some pages wrap all their content in a form, and some never close their header or nav.
        resets_hidden = name == "main" or (
            name == "article" and parent.name in _WRAPPER_TAGS
        )
        hidden = parent.hidden and not resets_hidden
        hidden |= name in _BOILERPLATE_TAGS and not (
            name == "header" and parent.zone is ContentZone.ARTICLE
        )
        if raw_attributes and not hidden and name not in ("html", "body"):
            scope = (
                BoilerplateNameScope.IN_ARTICLES
                if parent.zone is ContentZone.ARTICLE
                else BoilerplateNameScope.EVERYWHERE
            )
            attribute_zone, hidden = _classify_attributes(
                _parse_attributes(raw_attributes), by_name=self._names <= scope
            )
            zone = max(zone, attribute_zone) if name in _CONTAINER_TAGS else zone
        is_container = name in _CONTAINER_TAGS
        container_id = (
            next(self._boxes)
            if is_container and parent.zone is not ContentZone.ARTICLE
            else parent.box
        )
        in_link = (name == "a" and "href" in raw_attributes.lower()) or (
            parent.link and not is_container
        )
        return _Element(
            name,
            hidden,
            in_link,
            max(zone, parent.zone),
            container_id,
            parent.nesting + is_container,
        )


def _classify_attributes(
    attributes: dict[str, str], by_name: bool
) -> tuple[ContentZone, bool]:
    """Infer an element's content zone and whether it is boilerplate or hidden."""
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    names = _LAYOUT_NAME_PATTERN.sub("", names)
    zone = (
        ContentZone.MAIN if _MAIN_NAME_PATTERN.search(names) else ContentZone.UNMARKED
    )
    zone = ContentZone.ARTICLE if _ARTICLE_NAME_PATTERN.search(names) else zone
    is_excluded = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        or (by_name and _BOILERPLATE_NAME_PATTERN.search(names))
        or (
            by_name
            and zone is not ContentZone.ARTICLE
            and _PAGE_EDGE_NAME_PATTERN.search(names)
        )
    )
    return zone, bool(is_excluded)


def _unescape_html(source: str) -> str:
    try:
        return html.unescape(source)
    except ValueError:
        # Python rejects integer strings with thousands of digits. A code point has at most seven.
        return html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", source))
