"""Shared options and helpers for file readers."""

from __future__ import annotations

import re

# Spreadsheet-style CSV: quotes are escaped by doubling, cells may span lines, and leading and
# trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
