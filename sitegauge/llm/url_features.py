"""Column expressions for lexical URL features. A null URL is treated as an empty string."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first "://" up to "/", "?" or "#".

    Returns an empty string if the URL has no "://".
    """
    return ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to "?" or "#". Empty if there is no "://"."""
    return _extract_url_part(url, "://[^/?#]*+([^?#]*)")


def lexical_features(url: Column) -> dict[str, Column]:
    """Return length, depth, digit ratio, entropy, parameter and symbol count features by name."""
    parts = {
        "url": F.coalesce(url, F.lit("")),
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_url_part(url, r"\A[^?#]*+\?([^#]*)"),
    }
    features = {}
    for name, text in parts.items():
        features[f"{name}_length"] = length = F.length(text)
        features[f"{name}_digit_ratio"] = _count_matches(text, "[0-9]") / F.greatest(
            length, F.lit(1)
        )
    return features | {
        "host_depth": _count_matches(parts["host"], "[^.]+"),
        "path_depth": _count_matches(parts["path"], "[^/]+"),
        "host_hyphens": _count_matches(parts["host"], "-"),
        "escapes": _count_matches(parts["url"], "%[0-9A-Fa-f]{2}"),
        "parameters": _count_matches(parts["query"], "[^&;]+"),
        "host_entropy": entropy(parts["host"]),
        "path_entropy": entropy(parts["path"]),
    }


def url_suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain, the domain (last two host labels) and the file extension."""
    hostname = _extract_url_part(url, "://(?:[^/?#@]*+@)?([^/?#:]*)")
    return {
        "top_level": F.lower(F.substring_index(hostname, ".", -1)),
        "domain": F.lower(F.substring_index(hostname, ".", -2)),
        "extension": F.lower(_extract_url_part(url_path(url), r"\.([^./]*+)\z")),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of `text` in bits, or 0 if it is empty."""
    sorted_chars = F.array_join(F.sort_array(F.split(text, "")), "")
    char_counts = F.transform(
        F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0), F.length
    )

    def accumulate(acc: Column, count: Column) -> Column:
        return F.array(acc[0] + count, acc[1] + count * F.log2(count))

    def to_entropy(acc: Column) -> Column:
        return F.when(acc[0] > 0, F.log2(acc[0]) - acc[1] / acc[0]).otherwise(0.0)

    return F.aggregate(
        char_counts, F.array(F.lit(0.0), F.lit(0.0)), accumulate, to_entropy
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
