"""Parse an HTML page into text blocks, each with its link density and page region.

Crawled pages contain unclosed tags and duplicate end tags, so the parser accepts any input and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum
from html import unescape
from itertools import count
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by how they affect text extraction.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr html legend li main menu nav ol p pre section summary table td th tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_IGNORED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _name_set("li"),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _name_set("td th tr")),
    "tr": _name_set("tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate or main content.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget"
)
_MAIN_CONTENT_KEYWORDS = _name_set("article articlebody content entry main post story")
# Classes such as 'has-sidebar' or 'tag-cookies' are modifiers and don't identify the element's role.
_QUALIFIERS = _name_set("category has layout no tag with without")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?:\s[^<>]*+(?<=/)>|(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(Enum):
    """The type of a page region, inferred from markup. ``FURNITURE`` is boilerplate; ``UNSEEN`` is hidden content."""

    UNMARKED = "unmarked"
    MAIN = "main"
    ARTICLE = "article"
    FORM = "form"
    FURNITURE = "furniture"
    UNSEEN = "unseen"


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with its link density (fraction of characters in links) and location.

    Blocks share a ``path`` if their elements and all ancestors match in tag and class. Siblings share a ``parent``,
    which is 0 for direct children of the page body.
    """

    text: str
    link_density: float
    region: Region
    is_heading: bool
    path: int
    parent: int


class _Element(NamedTuple):
    """An open element. The last three fields describe the nearest block element, either itself or an ancestor."""

    tag: str = ""
    region: Region = Region.UNMARKED
    is_link: bool = False
    is_heading: bool = False
    path: int = 0
    parent: int = 0
    number: int = 0


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region
) -> Region:
    if parent_region is Region.UNSEEN or tag in _IGNORED_TAGS or "hidden" in attributes:
        return Region.UNSEEN
    if tag in ("html", "body"):
        return parent_region
    if _HIDDEN_STYLE.search(attributes.get("style", "")):
        return Region.UNSEEN
    if tag == "main":
        return parent_region if parent_region is Region.ARTICLE else Region.MAIN

    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(parts):
            words.update(parts)
    is_page_header = parent_region not in (Region.MAIN, Region.ARTICLE) and (
        tag == "header" or "header" in words
    )
    if (
        parent_region is Region.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or words & _BOILERPLATE_KEYWORDS
    ):
        return Region.FURNITURE
    # Some sites wrap the whole page in a form, so an article element within one is still an article.
    if tag == "form" or parent_region is Region.FORM and tag != "article":
        return Region.FORM
    if tag == "article":
        return Region.ARTICLE
    return (
        Region.MAIN
        if parent_region is Region.UNMARKED and words & _MAIN_CONTENT_KEYWORDS
        else parent_region
    )


class _ElementStack:
    """The stack of open elements at the current parse position."""

    def __init__(self) -> None:
        self._stack = [_Element()]
        self._counts = Counter()
        self._numbers = count(1)
        self._paths = {}

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "a" or tag in _IMPLICITLY_CLOSED_BY["p"]:
            self.close("a" if tag == "a" else "p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self.innermost.tag, ()):
            self.close(self.innermost.tag)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith((" /", '"/', "'/"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, region, is_link, is_heading, path, parent, number = self.innermost
        if tag in _BLOCK_TAGS and tag not in ("html", "body"):
            path = self._paths.setdefault(
                (path, tag, attributes.get("class")), len(self._paths) + 1
            )
            parent, number = number, next(self._numbers)
        is_link |= tag == "a" and "href" in attributes
        is_heading |= tag in _HEADING_TAGS
        self._stack.append(
            _Element(
                tag,
                _classify_region(tag, attributes, region),
                is_link,
                is_heading,
                path,
                parent,
                number,
            )
        )
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        while self._counts[tag]:
            closed_tag = self._stack.pop().tag
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def _runs_by_block(html: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's visible text runs with their elements. A block element or two line breaks end a block."""
    stack = _ElementStack()
    runs = []
    position = 0
    after_break = False
    for markup in _MARKUP.finditer(html):
        text = html[position : markup.start()]
        position = markup.end()
        if text and stack.innermost.region is not Region.UNSEEN:
            runs.append((text, stack.innermost))
            after_break &= text.isspace()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if tag in _BLOCK_TAGS or tag == "br" and after_break:
            yield runs
            runs = []
        elif tag == "br":
            runs.append((" ", stack.innermost))
            after_break = True
        if markup["closing"]:
            stack.close(tag)
        else:
            stack.open(tag, markup["attributes"])
    yield (
        runs
        if stack.innermost.region is Region.UNSEEN
        else [*runs, (html[position:], stack.innermost)]
    )


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight, which already exceeds the maximum code point.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def extract_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, skipping scripts, styles, comments and hidden elements."""
    blocks = []
    for runs in filter(None, _runs_by_block(html)):
        runs = [(_decode_entities(text), element) for text, element in runs]
        chars_by_region, link_chars = Counter(), 0
        for text, element in runs:
            chars_by_region[element.region] += (n_chars := len(text.strip()))
            link_chars += n_chars * element.is_link
        if total := chars_by_region.total():
            text = " ".join("".join(text for text, _ in runs).split())
            region, (_, element) = (
                max(chars_by_region, key=chars_by_region.get),
                runs[0],
            )
            blocks.append(
                Block(
                    text,
                    link_chars / total,
                    region,
                    element.is_heading,
                    element.path,
                    element.parent,
                )
            )
    return blocks
