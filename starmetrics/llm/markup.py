"""Parse an HTML page into blocks of visible text, annotated with their markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones inferred from a block's ancestors, from least to most likely to be main content. FURNITURE is boilerplate.
INVISIBLE, FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)

# HTML tags and common class names and roles, grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = set(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
        "summary table th tr ul".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th".split())
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Classes like "has-sidebar" or "tag-social" describe the layout or topic rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|no|with|category|tag)[-_]\S+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text block. ``container`` is the nearest enclosing container's id; ``linked`` marks mostly link text."""

    text: str
    tag: str
    zone: int
    container: int
    linked: bool


def read_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    reader = _BlockReader()
    # Older versions of HTMLParser raise an error on unknown marked sections.
    reader.feed(html.replace("<![", "<! ["))
    reader.close()
    reader.end_block()
    return reader.blocks


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: int
    container: int


class _BlockReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [_Element("", "body", UNMARKED, 0)]
        self._writing_in = self._path[0]
        self._open = Counter()
        self._containers = 0
        self._pieces: list[str] = []
        self._linked_size = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._path[-1].zone != INVISIBLE:
            self.end_block()
            self.handle_endtag("p")
        if tag == self._path[-1].tag and (tag in _IMPLICITLY_CLOSED_TAGS or tag == "p"):
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        _, block_tag, parent_zone, container = self._path[-1]
        zone = _classify_zone(tag, dict(attrs), parent_zone)
        if tag in _CONTAINER_TAGS:
            container = self._containers = self._containers + 1
        if tag in _BLOCK_TAGS:
            block_tag = tag
        elif zone != parent_zone:
            # Drop inline boilerplate instead of splitting the enclosing block.
            zone = INVISIBLE if zone < parent_zone else parent_zone
        self._path.append(_Element(tag, block_tag, zone, container))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            if self._path[-1].tag in _BLOCK_TAGS and self._path[-1].zone != INVISIBLE:
                self.end_block()
            self._open[self._path.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._path[-1].zone != INVISIBLE:
            self._writing_in = self._path[-1]
            self._pieces.append(data)
            self._linked_size += len(data.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, tag, zone, container = self._writing_in
            self.blocks.append(
                Block(text, tag, zone, container, 2 * self._linked_size > len(text))
            )
        self._pieces, self._linked_size = [], 0


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if (
        parent_zone == INVISIBLE
        or tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in style
    ):
        return INVISIBLE
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    names = set()
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = {
            part.lower()
            for part in _NAME_PARTS.findall(_DESCRIPTIVE_CLASS.sub("", attribute_text))
        }
    # A header inside an article contains its title, so it is not boilerplate.
    is_page_header = parent_zone != ARTICLE and (tag == "header" or "header" in names)
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or names & _BOILERPLATE_NAMES
    ):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )
