"""A fast path for byte-level BPE encoding, used only where it provably yields the same token IDs.

`tokenizers` spends most of its time tracking byte offsets, which `tiktoken` skips. `tiktoken`
merges two adjacent tokens whenever their concatenation is a token, whereas `tokenizers` requires
that exact pair to be in its merge list. If every token encodes to itself, the listed pair is the
only one that can ever form that token, so the two libraries agree.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# The regex that the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to U+0100 on.
_CODE_POINT_TO_BYTE = dict(
    enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)

# Input length limit, since `tiktoken` can take quadratic time on a single very long word.
_MAX_CHARS = 1 << 16


class FastBpeEncoder:
    """A `tiktoken`-backed encoder for texts accepted by `takes`.

    A space that follows a non-whitespace character always starts a new word.
    """

    def __init__(self, ranks: dict[bytes, int], special_tokens: list[str]):
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._special_strings = special_tokens

    def takes(self, text: str) -> bool:
        """Check whether `text` can use the fast path.

        It must be within the length limit and contain no special tokens and no characters whose
        category differs between Unicode versions.
        """
        return (
            len(text) <= _MAX_CHARS
            and not any(token in text for token in self._special_strings)
            and (text.isascii() or not _unstable_char_pattern().search(text))
        )

    def encode(self, text: str) -> list[int]:
        """Return the token IDs for `text`, which must be accepted by `takes`."""
        return self._encoding.encode_ordinary(text)


def build_fast_encoder(config: dict, tokenizer: Tokenizer) -> FastBpeEncoder | None:
    """Build a fast encoder from `tokenizer` and its `config`, or None if their IDs could differ."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            value
            for key, value in model.items()
            if key not in ("type", "vocab", "merges")
        )
        and not any(" " in token["content"] for token in added_tokens)
        and not any(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        return None
    vocab = model["vocab"]
    tokenize = tokenizer.model.tokenize
    byte_tokens = [token for token in vocab if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids_ascending = all(
        vocab[first] < vocab[second]
        for first, second in zip(merged_tokens, merged_tokens[1:])
    )
    if (
        len(byte_tokens) != 256
        or not ids_ascending
        or any(len(tokenize(token)) != 1 for token in merged_tokens)
    ):
        return None
    ranks = {
        token_to_bytes(token): vocab[token] for token in byte_tokens + merged_tokens
    }
    return FastBpeEncoder(ranks, [token["content"] for token in added_tokens])


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to the raw bytes it represents."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


@cache
def _unstable_char_pattern() -> re.Pattern:
    """Match anything but emoji and characters whose major category is stable since Unicode 3.2."""
    stable_chars = (
        char
        for char in map(chr, range(0x10000))
        if (old_category := unicodedata.ucd_3_2_0.category(char)) != "Cn"
        and old_category[0] == unicodedata.category(char)[0]
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}\U0001f300-\U0001faff]")
