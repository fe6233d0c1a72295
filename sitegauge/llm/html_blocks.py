"""Split an HTML page into text blocks in a single pass that takes linear time on any markup.

No blocks are filtered out here. Boilerplate signals from tags and attributes, such as `<nav>` or
`class="sidebar"`, are recorded for use by the block rules.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

# No alternative can fail once it starts matching, so backtracking never rescans the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])
        (?![^>]*["'\s]/>(?![^<]*</(?P=raw)))
        .*?(?:</(?P=raw)(?=[\s>])[^>]*>?|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Used to truncate numeric character references. Eight digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TITLE_RANKS = {"h1": 2, "main": 2, "h2": 1, "article": 1}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr legend li main menu nav ol p pre section summary table
    td th tr ul""".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = {
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}

# Class and id keywords that indicate user comments, other boilerplate and main content.
_COMMENT_WORDS = {
    "comment",
    "commentlist",
    "comments",
    "disqus",
    "replies",
    "reply",
    "respond",
}
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs consent
    cookie cookies copyright dialog foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

# Keywords that only describe position or layout.
_LAYOUT_WORDS = _CONTENT_WORDS | set(
    """area articles bar block body bottom box buttons col column container form global inner item
    left links list outer page panel posts primary right secondary section site slot stories text
    thread top unit wrap wrapper""".split()
)

# Keywords that mark a name as describing a state or topic, e.g. "has-sidebar" or "tag-cookies".
_STATE_WORDS = set(
    "category closed free has is no not open tag topic with without".split()
)


class BoilerplateLevel(IntEnum):
    """How strongly an element's own markup indicates boilerplate."""

    NONE = 0
    # A boilerplate keyword alongside words that may change its meaning, e.g. "side-effects".
    HINTED = 1
    # A form, or a name that unambiguously indicates boilerplate, e.g. "left-sidebar".
    NAMED = 2
    # A boilerplate tag or role, a hidden element, or a nested article.
    DECLARED = 3


@dataclass(eq=False)
class Element:
    """An HTML element and its boilerplate signals.

    `doubt` is its boilerplate level and `is_furniture` its final boilerplate classification.
    `free_chars` is its text length, excluding links and nested boilerplate. `title_rank` is the
    highest title rank it contains, and `free_rank` is the same excluding nested boilerplate.
    `suspect` is the nearest enclosing element at level `HINTED`.
    """

    tag: str
    parent: Element | None = None
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    is_inner_header: bool = False
    names_content: bool = False
    is_furniture: bool = False
    free_chars: int = 0

    @property
    def holds_title(self) -> bool:
        """Whether the element is or contains an `<h1>` or `<main>`."""
        return self.title_rank == _TITLE_RANKS["h1"]

    def __post_init__(self):
        parent = self.parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and self.tag not in _BLOCK_TAGS else self
        self.in_link = bool(parent) and parent.in_link
        self.article = self if self.tag == "article" else parent and parent.article
        self.content = self if self.names_content else parent and parent.content
        self.in_code = self.tag in ("code", "pre") or bool(parent) and parent.in_code
        self.title_rank = self.free_rank = _TITLE_RANKS.get(self.tag, 0)
        self.suspect: Element | None = None


@dataclass(eq=False)
class Block:
    """The text between two block-level tags.

    `joint` is the depth of the lowest common ancestor of this block and the previous one.
    """

    element: Element
    joint: int
    runs: list[tuple[Element, str]] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    is_furniture: bool = False


def parse_blocks(page_html: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        parser.add_text(page_html[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page_html[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._top = Element("")
        self._elements: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks = [Block(self._top, 0)]
        self._after_line_break = False

    def add_text(self, raw_text: str) -> None:
        block = self._blocks[-1]
        text = (
            html.unescape(_LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        char_count = len(text.strip().strip("\ufeff"))
        if char_count or (text and block.runs):
            block.element = self._top.block
            block.runs.append((self._top, text))
            self._top.free_chars += 0 if self._top.in_link else char_count
            self._after_line_break &= not char_count

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self.add_text(" ")
            self._after_line_break = True
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._top.block.tag, ()):
                self.close(self._top.block.tag)
            self._end_block()
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._top = _build_element(tag, attributes, self._top)
            self._elements.append(self._top)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            closed, self._top = self._top, self._top.parent
            self._open_tags[closed.tag] -= 1
            self._top.title_rank = max(self._top.title_rank, closed.title_rank)
            if closed.doubt < BoilerplateLevel.NAMED:
                self._top.free_chars += closed.free_chars
                self._top.free_rank = max(self._top.free_rank, closed.free_rank)
        if not self._blocks[-1].runs:
            self._blocks[-1].joint = min(self._blocks[-1].joint, self._top.depth)

    def finish(self) -> list[Block]:
        while self._top.parent:
            self.close(self._top.tag)
        for element in self._elements:
            self._weigh(element)
        non_empty_blocks, ancestor_depth = [], 0
        for block in self._blocks:
            runs = [run for run in block.runs if not run[0].is_furniture]
            block.is_furniture = not any(text.strip() for _, text in runs)
            runs = block.runs if block.is_furniture else runs
            block.text = " ".join("".join(text for _, text in runs).split())
            block.link_chars = sum(
                len(text.strip()) for element, text in runs if element.in_link
            )
            ancestor_depth = block.joint = min(ancestor_depth, block.joint)
            if block.text:
                non_empty_blocks.append(block)
                ancestor_depth = block.element.depth
        return non_empty_blocks

    def _weigh(self, element: Element) -> None:
        """Classify `element` as boilerplate or content. Its parent must be classified first."""
        parent, level = element.parent, element.doubt
        if (level or parent.is_furniture) and self._is_layout(element):
            return
        is_boilerplate = level >= BoilerplateLevel.NAMED or (
            element.is_inner_header and not element.holds_title
        )
        element.is_furniture = is_boilerplate or parent.is_furniture
        if not element.holds_title:
            element.suspect = (
                element if level == BoilerplateLevel.HINTED else parent.suspect
            )

    def _is_layout(self, element: Element) -> bool:
        """Check whether `element` is a layout wrapper around the main content.

        It must have more text than the page has outside boilerplate, and a title ranked at least
        as high.
        """
        root = self._top
        is_named = element.doubt == BoilerplateLevel.NAMED
        may_be_wrapper = is_named and not element.parent.is_furniture
        min_title_rank = max(root.free_rank, element.tag != "form")
        has_title = element.holds_title or (
            may_be_wrapper and element.title_rank >= min_title_rank
        )
        return has_title and element.free_chars > root.free_chars

    def _end_block(self) -> None:
        if self._blocks[-1].runs:
            self._blocks.append(Block(self._top, self._top.depth))


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    ignore_names = tag in ("html", "body") or tag in HEADING_TAGS or parent.in_code
    level, matched_words, has_content_name = _classify_names(
        "" if ignore_names else names
    )
    has_content_name = (
        has_content_name or tag in _CONTENT_WORDS
    ) and tag in _BLOCK_TAGS
    if level == BoilerplateLevel.HINTED and tag not in _BLOCK_TAGS:
        level = BoilerplateLevel.NONE
    level = (
        BoilerplateLevel.NAMED
        if tag == "form"
        else BoilerplateLevel.DECLARED if tag in _BOILERPLATE_TAGS else level
    )
    is_inner_header = bool(parent.content) and matched_words | (
        {tag} & _BOILERPLATE_TAGS
    ) == {"header"}
    if is_inner_header:
        level = BoilerplateLevel.NONE
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if (
        is_hidden
        or attrs.get("role") in _BOILERPLATE_ROLES
        or (tag == "article" and parent.article)
    ):
        level = BoilerplateLevel.DECLARED
    element = Element(
        tag, parent, level, is_inner_header and not parent.article, has_content_name
    )
    is_heading_anchor = parent.block.tag in HEADING_TAGS and attrs.get(
        "href", ""
    ).startswith("#")
    element.in_link |= tag == "a" and "href" in attrs and not is_heading_anchor
    return element


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> tuple[BoilerplateLevel, frozenset[str], bool]:
    """Return the boilerplate level, matched boilerplate keywords and content flag for `names`."""
    level = BoilerplateLevel.NONE
    matched_words = frozenset()
    has_content_name = False
    for name in names.split():
        words = set(map(str.lower, _NAME_PART_PATTERN.findall(name)))
        if words & _STATE_WORDS:
            continue
        if words & _BOILERPLATE_WORDS:
            is_unambiguous = (
                words & _COMMENT_WORDS or words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
            )
            level = max(
                level,
                BoilerplateLevel.NAMED if is_unambiguous else BoilerplateLevel.HINTED,
            )
            matched_words |= words & _BOILERPLATE_WORDS
        else:
            has_content_name |= bool(words & _CONTENT_WORDS)
    if has_content_name and not matched_words & _COMMENT_WORDS:
        level = min(level, BoilerplateLevel.HINTED)
    return level, matched_words, has_content_name
