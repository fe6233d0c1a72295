"""URL expressions that accept any string, whereas Spark's `parse_url` rejects malformed URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegauge.functions.text import WHITESPACE_CHARS, default_if_empty

UNKNOWN_DOMAIN = "unknown-domain"

# File extensions that identify a URL as an asset rather than a page: images, documents, archives,
# installers, audio and video.
ASSET_EXTENSIONS = (
    "jpg jpeg png gif bmp svg webp pdf doc docx xls xlsx ppt pptx zip rar exe dmg "
    "mp3 mp4 avi mov flv wmv mkv ogg ogv webm mpg mpeg"
).split()

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_AUTHORITY_PREFIX_PATTERN = rf"\A[{WHITESPACE_CHARS}]*+(?:{_SCHEME_PATTERN})?//"

# The five URL components (RFC 3986, appendix B): scheme, authority, path, query and fragment.
# Each includes its delimiter, so a missing component can be distinguished from an empty one.
_URL_PARTS_PATTERN = rf"(?s)\A({_SCHEME_PATTERN})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def is_web_url(url: Column) -> Column:
    """Check whether `url` starts with http:// or https://."""
    return url.startswith("http://") | url.startswith("https://")


def strip_web_scheme(url: Column | str) -> Column:
    """Remove one leading http:// or https:// from `url`."""
    return F.regexp_replace(url, r"\Ahttps?://", "")


def is_asset(url: Column) -> Column:
    """Check whether the full `url`, including any query string, ends in an asset extension."""
    return url.contains(".") & F.lower(F.substring_index(url, ".", -1)).isin(
        ASSET_EXTENSIONS
    )


def host(url: Column | str) -> Column:
    """Return the lowercased authority after "scheme://" or "//", port included, or "" if absent."""
    return F.lower(F.regexp_extract(url, f"{_AUTHORITY_PREFIX_PATTERN}([^/?#]*)", 1))


def site(url: Column | str) -> Column:
    """The site that a page belongs to: its host, or "unknown-domain"."""
    return default_if_empty(host(url), UNKNOWN_DOMAIN)


def extract_raw_authority(url: Column | str) -> Column:
    """The authority with its case, user and port, or "unknown-domain". Padding is ignored."""
    return default_if_empty(
        F.regexp_extract(url, f"{_AUTHORITY_PREFIX_PATTERN}([^/?#]*)", 1),
        UNKNOWN_DOMAIN,
    )


def section(url: Column | str) -> Column:
    """Return the first path segment with its leading slash (e.g. "/blog"), or "/" if absent."""
    return default_if_empty(
        F.regexp_extract(url, f"{_AUTHORITY_PREFIX_PATTERN}[^/?#]++(/[^/?#]*)", 1), "/"
    )


def page_key(url: Column | str) -> Column:
    """Normalize `url`: lowercase the host and drop the scheme, fragment and trailing slashes."""
    stripped_url = F.regexp_replace(
        F.substring_index(url, "#", 1), r"(?i)\Ahttps?://", ""
    )
    authority = F.regexp_extract(stripped_url, r"\A[^/?]*", 0)
    path_and_query = F.regexp_replace(stripped_url, r"\A[^/?]+|(?<!/)/++\z", "")
    return F.concat(F.lower(authority), path_and_query)


def file_slug(url: Column | str) -> Column:
    """Return the slug that identifies a page in a report file name. Different URLs may collide."""
    stripped_url = F.replace(F.replace(url, F.lit("https://")), F.lit("http://"))
    return F.regexp_replace(stripped_url, "[/?&:]", "_")


def split_url(url: Column | str) -> tuple[Column, ...]:
    """Return scheme, authority, path, query and fragment, each with its delimiter, or empty."""
    return tuple(
        F.regexp_extract(url, _URL_PARTS_PATTERN, group_index)
        for group_index in range(1, 6)
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve `link` against the absolute `base_url`, following RFC 3986, section 5.2."""
    base_scheme, base_authority, base_path, base_query, _ = split_url(base_url)
    scheme, authority, path, query, fragment = split_url(link)
    has_scheme_or_authority = (scheme != "") | (authority != "")
    is_same_document = ~has_scheme_or_authority & (path == "")
    base_dir = default_if_empty(F.regexp_extract(base_path, r"(?s)\A.*/", 0), "/")
    merged_path = F.when(
        has_scheme_or_authority | path.startswith("/"), path
    ).otherwise(F.concat(base_dir, path))
    resolved_url = F.concat(
        F.when(scheme != "", scheme).otherwise(base_scheme),
        F.when(has_scheme_or_authority, authority).otherwise(base_authority),
        F.when(is_same_document, base_path).otherwise(
            _remove_dot_segments(merged_path)
        ),
        F.when(is_same_document & (query == ""), base_query).otherwise(query),
        fragment,
    )
    return F.when(link == "", base_url).otherwise(resolved_url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_extract(acc, r"(?s)\A(.*)/", 1))
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    normalized_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.regexp_extract_all(normalized_path, F.lit("/?[^/]*"), 0),
        F.lit(""),
        apply_segment,
    )
