"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies the clear cases by link density, length and stop-word density. In the
second pass each ambiguous block inherits the label of its nearest GOOD or BAD neighbours. Based on
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Both passes also use the markup. Inside the region that a page marks as its content, the length
threshold for body text is lower. An element whose name only suggests boilerplate is kept if it
contains body text; otherwise its blocks cannot inherit a label from outside the element.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator, Set
from enum import Enum
from itertools import accumulate
from operator import attrgetter

from pyspark.sql import DataFrame

from sitegauge.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from sitegauge.llm.texts import with_text_columns

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or
    she that the their they this to was we were which will with you
    als auch auf das dass dem den der des die ein eine er es für im ist mit nicht sich sie und von
    wird zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui sur un une
    al como con del el las lo los más no para por se su una y""".split()
)

MAX_LINK_DENSITY = 0.5
MIN_STOP_WORD_DENSITY = 0.15
SHORT_BLOCK_THRESHOLD = 70
LONG_BLOCK_THRESHOLD = 180

# A marked region counts as the main content if it contains the title or this fraction of the text.
_MIN_CONTENT_SHARE = 0.25
_TEXT_TAGS = HEADING_TAGS | {"blockquote", "dd", "li", "p", "pre"}
_PUNCTUATION = string.punctuation + "«»‘’“”„¡¿…"

# Matches a comment section heading such as "3 Comments". Group 1 is the comment count, if present.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(\d+|no|one) (?:comments?|responses?|repl(?:y|ies)|thoughts?)(?: (?:on|to) .*)?"
    r"|(?:reader )?comments|leave a (?:comment|reply)|(?:\d+ )?[ck]omm?enta(?:re|ires|rios))"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)


class BlockLabel(Enum):
    """First-pass classification of a block. FAIR and UNCLEAR are resolved in the second pass."""

    GOOD = "running text"
    BAD = "boilerplate"
    FAIR = "like running text, but not long enough to be sure"
    UNCLEAR = "too short or too odd to tell"


def extract_main_text(
    pages_df: DataFrame, stop_words: Set[str] = STOP_WORDS, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks, in order and joined by two newlines.

    Markup is stripped, character references are decoded, and whitespace within a block is collapsed
    to one space. Every row is kept and parsed in full, even if the page is long or malformed, so
    duplicate rows get the same result and empty input gives empty output. A null, empty or
    all-boilerplate page yields an empty string. An existing `text` column is overwritten.
    """
    return with_text_columns(
        pages_df,
        html_column,
        "text string",
        lambda html_batch: [(main_text(html, stop_words),) for html in html_batch],
    )


def main_text(page: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Extract the main text from a single HTML page."""
    blocks = parse_blocks(page)
    _mark_comments(blocks)
    content_blocks = find_content_blocks(
        [block for block in blocks if not block.is_furniture], stop_words
    )
    labels = second_pass(
        blocks, first_pass(blocks, content_blocks, stop_words), content_blocks
    )
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def first_pass(
    blocks: list[Block], content_blocks: Set[Block], stop_words: Set[str]
) -> list[BlockLabel]:
    """Label each block from its own features and its membership in `content_blocks`.

    A short article, or one in a language without a stop-word list, may have no GOOD block. In that
    case, fall back to its longest eligible block.
    """
    labels = [_classify_block(block, content_blocks, stop_words) for block in blocks]
    if BlockLabel.GOOD not in labels:
        eligible_indices = [
            i for i, label in enumerate(labels) if label is not BlockLabel.BAD
        ]
        longest_idx = max(
            eligible_indices, key=lambda i: len(blocks[i].text), default=None
        )
        if longest_idx is not None and (
            content_blocks or len(blocks[longest_idx].text) >= SHORT_BLOCK_THRESHOLD
        ):
            labels[longest_idx] = BlockLabel.GOOD
    return labels


def _classify_block(
    block: Block, content_blocks: Set[Block], stop_words: Set[str]
) -> BlockLabel:
    length = len(block.text)
    is_content = block in content_blocks
    if block.is_furniture or (content_blocks and not is_content):
        return BlockLabel.BAD
    if is_content and block.element.tag == "h1":
        return BlockLabel.GOOD
    if _is_mostly_links(block) or _is_copyright_notice(block):
        return BlockLabel.BAD
    if length < SHORT_BLOCK_THRESHOLD:
        return BlockLabel.UNCLEAR
    if _has_stop_words(block, stop_words):
        return (
            BlockLabel.GOOD
            if is_content or length >= LONG_BLOCK_THRESHOLD
            else BlockLabel.FAIR
        )
    return (
        BlockLabel.UNCLEAR
        if is_content or block.element.tag in _TEXT_TAGS
        else BlockLabel.BAD
    )


def _has_stop_words(block: Block, stop_words: Set[str]) -> bool:
    words = block.text.lower().split()
    stop_word_count = sum(word.strip(_PUNCTUATION) in stop_words for word in words)
    return stop_word_count >= MIN_STOP_WORD_DENSITY * len(words)


def second_pass(
    blocks: list[Block], labels: list[BlockLabel], content_blocks: Set[Block]
) -> list[BlockLabel]:
    """Resolve each ambiguous label from the block's nearest GOOD or BAD neighbours.

    Blocks flagged as boilerplate and blocks outside `content_blocks` are skipped, because an advert
    says nothing about the surrounding text. The boundary of the marked content counts as a GOOD
    neighbour, and the page boundary as a BAD one.
    """
    candidates = [
        (block, label)
        for block, label in zip(blocks, labels)
        if (block in content_blocks if content_blocks else not block.is_furniture)
    ]
    candidate_blocks = [block for block, _ in candidates]
    candidate_labels = [label for _, label in candidates]
    resolved_labels = dict(
        zip(
            candidate_blocks,
            _propagate_labels(
                candidate_blocks,
                candidate_labels,
                BlockLabel.GOOD if content_blocks else BlockLabel.BAD,
            ),
        )
    )
    allowed_suspects = {None} | {
        block.element.suspect for block, label in candidates if label is BlockLabel.GOOD
    }
    return [
        (
            resolved_labels.get(block, label)
            if block.element.suspect in allowed_suspects
            else BlockLabel.BAD
        )
        for block, label in zip(blocks, labels)
    ]


def _mark_comments(blocks: list[Block]) -> None:
    """Flag blocks as boilerplate from a heading such as "3 Comments" to the end of its container.

    A heading without a comment count is treated as an article section if another section follows.
    """
    region = []
    depth = 0
    has_count = False
    has_text = False
    for block in [*blocks, None]:
        tag = block.element.tag if block else "h0"
        is_peer_heading = (
            bool(region) and tag in HEADING_TAGS and tag <= region[0].element.tag
        )
        heading_match = (
            tag in HEADING_TAGS
            and has_text
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        )
        depth = block.joint if block and len(region) == 1 else depth
        if not block or is_peer_heading or block.joint < depth:
            is_article_section = (
                is_peer_heading
                and block.joint >= depth
                and not (has_count or heading_match)
            )
            for region_block in region:
                region_block.is_furniture |= not is_article_section
            region = []
        if region or heading_match:
            has_count = has_count if region else bool(heading_match[1])
            region.append(block)
        has_text |= (
            bool(block)
            and not block.is_furniture
            and len(block.text) >= SHORT_BLOCK_THRESHOLD
        )


def find_content_blocks(blocks: list[Block], stop_words: Set[str]) -> set[Block]:
    """Return the blocks that the page structure identifies as main content, or an empty set."""
    total_chars = _count_non_link_chars(blocks)
    article_blocks = [
        b for b in blocks if b.element.article and b.element.article.holds_title
    ]
    if article_blocks:
        # Skip an article that contains little more than its title if enough body text follows it.
        trailing_blocks = blocks[blocks.index(article_blocks[-1]) + 1 :]
        trailing_chars = _count_non_link_chars(
            [block for block in trailing_blocks if _has_stop_words(block, stop_words)]
        )
        if (
            _count_non_link_chars(article_blocks) >= LONG_BLOCK_THRESHOLD
            or trailing_chars < 2 * LONG_BLOCK_THRESHOLD
        ):
            return set(article_blocks)
    for get_marker in (attrgetter("element.article"), attrgetter("element.content")):
        marked_blocks = [block for block in blocks if get_marker(block)]
        if (
            marked_blocks
            and _count_non_link_chars(marked_blocks) >= _MIN_CONTENT_SHARE * total_chars
        ):
            preceding_blocks = blocks[: blocks.index(marked_blocks[0])][-1:]
            has_title = any(block.element.tag == "h1" for block in marked_blocks)
            return {
                b for b in preceding_blocks if b.element.tag == "h1" and not has_title
            }.union(marked_blocks)
    section = _find_title_container_blocks(blocks)
    is_content_section = 1 < len(section) < len(blocks) and not any(
        map(_is_mostly_links, section)
    )
    return set(section) if is_content_section else set()


def _find_title_container_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the smallest element that contains the title and most of the text.

    The title is the last `<h1>`, since an earlier one may be the site name, or else the first `<h2>`.
    """
    indexed_tags = list(enumerate(block.element.tag for block in blocks[:-1]))
    title_indices = [i for i, tag in indexed_tags[::-1] if tag == "h1"] + [
        i for i, tag in indexed_tags if tag == "h2"
    ]
    if not title_indices:
        return []
    ancestor_depths = [block.joint for block in blocks]
    depths_after = list(accumulate(ancestor_depths[title_indices[0] + 1 :], min))
    depths = [
        *list(accumulate(ancestor_depths[title_indices[0] : 0 : -1], min))[::-1],
        depths_after[0],
        *depths_after,
    ]
    chars_needed = _count_non_link_chars(blocks) / 2
    for min_depth, block in sorted(zip(depths, blocks), key=lambda pair: -pair[0]):
        if (chars_needed := chars_needed - _count_non_link_chars([block])) < 0:
            return [block for depth, block in zip(depths, blocks) if depth >= min_depth]
    return []


def _is_mostly_links(block: Block) -> bool:
    return block.link_chars > MAX_LINK_DENSITY * len(block.text)


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(
        len(block.text) - block.link_chars
        for block in blocks
        if not _is_copyright_notice(block)
    )


def _is_copyright_notice(block: Block) -> bool:
    return (
        len(block.text) < LONG_BLOCK_THRESHOLD
        and "©" in block.text
        and not block.element.article
    )


def _propagate_labels(
    blocks: list[Block], labels: list[BlockLabel], boundary_label: BlockLabel
) -> Iterator[BlockLabel]:
    """Yield each block's resolved label, treating both ends as neighbours with `boundary_label`.

    If the nearest GOOD or BAD neighbours disagree, the one with the deeper common ancestor wins.
    On a tie, a heading takes the following neighbour's label, a FAIR block becomes GOOD, and any
    other block gets `boundary_label`.
    """
    ancestor_depths = [block.joint for block in blocks[1:]]
    boundary_depth = (
        min(ancestor_depths, default=0) if boundary_label is BlockLabel.GOOD else -1
    )
    ancestor_depths = [boundary_depth, *ancestor_depths, boundary_depth]
    forward_filled = _forward_fill_labels(labels, ancestor_depths, boundary_label)
    backward_filled = reversed(
        list(_forward_fill_labels(labels[::-1], ancestor_depths[::-1], boundary_label))
    )
    for block, label, neighbours in zip(
        blocks, labels, zip(forward_filled, backward_filled)
    ):
        (left_label, left_depth), (right_label, right_depth) = neighbours
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            yield label
        elif left_label is right_label or left_depth != right_depth:
            yield left_label if left_depth > right_depth else right_label
        elif block.element.tag in HEADING_TAGS:
            yield right_label
        else:
            yield BlockLabel.GOOD if label is BlockLabel.FAIR else boundary_label


def _forward_fill_labels(
    labels: Iterable[BlockLabel],
    ancestor_depths: Iterable[int],
    boundary_label: BlockLabel,
) -> Iterator[tuple[BlockLabel, float]]:
    """For each block, yield the previous GOOD or BAD block's label and their common ancestor depth."""
    last_label, depth = boundary_label, math.inf
    for label, ancestor_depth in zip(labels, ancestor_depths):
        depth = min(depth, ancestor_depth)
        yield last_label, depth
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            last_label, depth = label, math.inf
