"""Expressions for lenient XML parsing.

Real-world sitemaps are often truncated or contain an unescaped "&". Spark's `from_xml` and `xpath`
drop such documents or fail the job, so a single regex tokenizes the text in the JVM instead. Start
and end tags are then paired by nesting depth, which is unlimited. An unmatched tag encloses
nothing. Namespace prefixes are ignored and tag names are case-sensitive.

Repeated groups are possessive, and no search continues past the next tag of the same name, so
matching takes roughly linear time on any input and stack usage does not grow with input size.
Repeated character classes use atomic groups, because Java has an optimized loop for those but not
for the possessive form.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegauge.functions.arrays import let, running

# Predefined XML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# ASCII whitespace, listed explicitly so Java can test a whole character class in one lookup.
_WHITESPACE_CHARS = r" \t\n\x0b\f\r"

_TEXT = r"(?>[^<]*)"
_ANY_NAME = rf"(?>[^{_WHITESPACE_CHARS}<>/!?]+)"
_ATTRIBUTES = r"""(?:[^<>"']+|"(?>[^"<]*)"|'(?>[^'<]*)')*+"""
_START_TAG = rf"<{_ANY_NAME}{_ATTRIBUTES}(?<!/)>"
_END_TAG = rf"</{_ANY_NAME}\s*+>"

# Sections in which angle brackets are not tags: CDATA, comments and processing instructions.
_CDATA_COMMENT_OR_PI = (
    r"<(?>!\[CDATA\[.*?(?:\]\]>|\z)|!--.*?(?:-->|\z)|\?.*?(?:\?>|\z))"
)

# Everything up to the end of the root's start tag. Control characters indicate binary data.
_ROOT_START = rf"\A(?:[^<\x00-\x08\x0e-\x1f]+|{_CDATA_COMMENT_OR_PI}|<!)*+{_START_TAG}"


def _tag_name_pattern(name: str) -> str:
    return rf"(?:(?>[^{_WHITESPACE_CHARS}<>/:!?]+):)??{name}(?=[>{_WHITESPACE_CHARS}/])"


def _innermost_element_pattern(name: str) -> str:
    """Build a regex for a `name` element with no nested `name`, capturing its tag and content."""
    content = rf"{_TEXT}(?:(?:<(?![!?]|/?+{_tag_name_pattern(name)})|{_CDATA_COMMENT_OR_PI}|<!)[^<]*)*+"
    return rf"<(?<tag>{_tag_name_pattern(name)}){_ATTRIBUTES}(?:(?<=/)>|>({content})</\k<tag>\s*+>)"


def _skippable_content_pattern(name: str) -> str:
    """Build a regex for content that does not change the nesting depth.

    It matches text and leaf elements other than `name`, and contains one capture group.
    """
    leaf_element = (
        rf"(?<leaf>{_ANY_NAME}){_ATTRIBUTES}(?:(?<=/)>|>{_TEXT}</\k<leaf>\s*+>)"
    )
    non_tag_bracket = rf"(?!<{_ANY_NAME}{_ATTRIBUTES}>|{_END_TAG})<"
    return rf"(?:[^<]+|(?!<{name}>)(?:{_CDATA_COMMENT_OR_PI}|<(?!{_tag_name_pattern(name)}){leaf_element}|{non_tag_bracket}))*+"


def has_tag(document: Column, name: str) -> Column:
    """Return whether a `name` start tag occurs outside comments and CDATA. False for null input."""
    pattern = (
        rf"(?s)\A(?:[^<]+|{_CDATA_COMMENT_OR_PI}|<(?!{_tag_name_pattern(name)}))*+<"
    )
    return document.isNotNull() & document.contains(name) & document.rlike(pattern)


@cache
def root_children(column: str, name_column: str, names: tuple[str, ...]) -> Column:
    """Extract the root's closed child elements named by `name_column`, including their own tags.

    `names` must list every possible value of `name_column`.
    """

    def select_pattern(build_pattern: Callable[[str], str]) -> Column:
        return F.coalesce(
            *(F.when(F.col(name_column) == name, build_pattern(name)) for name in names)
        )

    return _extract_children(
        column, select_pattern(_next_token_pattern), select_pattern(_start_tag_pattern)
    )


def _next_token_pattern(name: str) -> str:
    """Build a regex for skippable content followed by the next token, captured as group 2.

    A token is either a complete innermost `name` element or any other tag.
    """
    token = rf"({_innermost_element_pattern(name)}|{_START_TAG}|{_END_TAG}|\z)"
    return rf"(?s)(?>{_ROOT_START}|\A.*|){_skippable_content_pattern(name)}{token}"


def _start_tag_pattern(name: str) -> str:
    return rf"\A<{_tag_name_pattern(name)}"


def _extract_children(
    column: str, token_pattern: Column, start_pattern: Column
) -> Column:
    """Tokenize with `token_pattern` and return the outermost elements matching `start_pattern`.

    A typical sitemap produces no standalone start tags, so all entries are direct children of the
    root and tag pairing is skipped.
    """
    tokens = F.array_remove(F.regexp_extract_all(column, token_pattern, 2), "")
    full_matches = F.regexp_extract_all(column, token_pattern, 0)

    def build_children(tokens: Column) -> Column:
        def assemble_elements(matches: Column) -> Column:
            def get_span_text(span: Column) -> Column:
                rest = F.slice(matches, span["first"] + 2, span["last"] - span["first"])
                return F.concat(tokens[span["first"]], F.array_join(rest, ""))

            spans = F.filter(
                _find_outermost_spans(tokens),
                lambda span: F.rlike(tokens[span["first"]], start_pattern),
            )
            return F.transform(spans, get_span_text)

        has_start_tag = F.exists(tokens, lambda token: _depth_change(token) > 0)
        has_end_tag = F.exists(tokens, lambda token: token.startswith("</"))
        complete_elements = F.filter(tokens, lambda token: _depth_change(token) == 0)
        return F.when(
            has_start_tag & has_end_tag, let(full_matches, assemble_elements)
        ).otherwise(complete_elements)

    return let(tokens, build_children)


@cache
def first_child(column: str, name: str) -> Column:
    """Return the raw content of an element's first `name` child, or an empty string if absent."""
    element = F.col(column)
    start_pattern = rf"(?s)\A{_START_TAG}"
    fast_path = F.regexp_extract(
        element,
        start_pattern
        + _skippable_content_pattern(name)
        + _innermost_element_pattern(name),
        3,
    )
    children = _extract_children(
        column, F.lit(_next_token_pattern(name)), F.lit(_start_tag_pattern(name))
    )
    child = F.when(element.contains(name), F.get(children, 0))
    fallback = F.regexp_extract(
        F.coalesce(child, F.lit("")), f"{start_pattern}(.*)</", 1
    )
    return let(
        fast_path, lambda content: F.when(content != "", content).otherwise(fallback)
    )


def _depth_change(token: Column) -> Column:
    is_complete_element = token.contains("</") | token.endswith("/>")
    return F.when(token.startswith("</"), -1).when(is_complete_element, 0).otherwise(1)


def _find_outermost_spans(tokens: Column) -> Column:
    """Return the `first` and `last` token index of each element not nested in another."""

    def parse_token(token: Column, index: Column) -> Column:
        name = F.regexp_extract(token, rf"\A</?({_ANY_NAME})", 1).alias("name")
        return F.struct(
            name, index.alias("place"), _depth_change(token).alias("change")
        )

    def advance_end(current_end: Column, span: Column) -> Column:
        return F.when(span["first"] >= current_end, span["last"] + 1).otherwise(
            current_end
        )

    def filter_outermost(spans: Column) -> Column:
        return let(
            running(spans, advance_end),
            lambda ends: F.filter(
                spans, lambda span, index: ends[index] == span["last"] + 1
            ),
        )

    tags_by_name = F.sort_array(F.transform(tokens, parse_token))
    return let(
        let(let(tags_by_name, _sort_tags_by_depth), _pair_tags), filter_outermost
    )


def _sort_tags_by_depth(tags: Column) -> Column:
    """Sort tags by nesting depth within each name. Input must be sorted by name and position."""

    def with_level(tag: Column, depth_after: Column) -> Column:
        depth = (depth_after - F.least(tag["change"], F.lit(0))).alias("depth")
        level = F.struct(tag["name"], (tag["change"] == 0).alias("is_whole"), depth)
        return F.struct(
            level.alias("level"),
            *(tag[field].alias(field) for field in ("place", "change")),
        )

    depths = running(tags["change"], lambda depth, change: depth + change)
    return F.sort_array(F.zip_with(tags, depths, with_level))


def _pair_tags(tags: Column) -> Column:
    """Pair tags into sorted element spans. Start and end tags alternate within a name and depth."""

    def to_span(tag: Column, index: Column) -> Column:
        end_tag = F.get(tags, index + tag["change"])
        is_closed = (tag["change"] >= 0) & (end_tag["level"] == tag["level"])
        span = F.struct(tag["place"].alias("first"), end_tag["place"].alias("last"))
        return F.when(is_closed, span)

    return F.sort_array(
        F.filter(F.transform(tags, to_span), lambda span: span.isNotNull())
    )


@cache
def decoded_text(column: str) -> Column:
    """Extract the text from raw XML content, decoding CDATA, entities and character references.

    An ampersand that does not start a valid reference is left unchanged.
    """
    content = F.col(column)
    fragments = F.regexp_extract_all(
        content, F.lit(rf"(?s){_CDATA_COMMENT_OR_PI}|<[^<>]*>|&#?\w+;|.[^<&]*"), 0
    )
    return (
        F.when(
            content.contains("<") | content.contains("&#"),
            F.array_join(F.transform(fragments, _decode_fragment), ""),
        )
        .when(content.contains("&"), _unescape_entities(content))
        .otherwise(content)
    )


def _decode_fragment(piece: Column) -> Column:
    return (
        F.when(
            piece.startswith("<![CDATA["),
            F.substr(piece, F.lit(10), F.length(piece) - 12),
        )
        .when(piece.startswith("<") & piece.endswith(">"), "")
        .when(piece.startswith("&#"), F.coalesce(_decode_char_reference(piece), piece))
        .when(piece.startswith("&"), _unescape_entities(piece))
        .otherwise(piece)
    )


def _unescape_entities(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _decode_char_reference(piece: Column) -> Column:
    code_point = F.coalesce(
        F.regexp_extract(piece, r"\A&#0*([0-9]{1,7});", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(piece, r"\A&#x0*([0-9A-Fa-f]{1,6});", 1), 16, 10
        ).try_cast("int"),
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid, code_point)), 8, "0")), "UTF-32"
    )


def is_well_formed(document: Column) -> Column:
    """Return whether a strict parser accepts the document, ignoring a leading BOM and whitespace.

    Spark has no equivalent check that does not fail the job, so this uses a pandas UDF.
    """

    @F.pandas_udf("boolean")
    def well_formed(documents: pd.Series) -> pd.Series:
        from xml.parsers import expat

        def can_parse(text: str) -> bool:
            try:
                expat.ParserCreate().Parse(text.removeprefix("\ufeff").lstrip(), True)
            except expat.ExpatError:
                return False
            return True

        return documents.fillna("").map(can_parse).astype(bool)

    return well_formed(document)
