"""Batch tokenization that maps each token id to the bytes it decodes to.

Most tokenizers never merge across a space that follows a visible character, which can be verified
from their vocabulary. In that case each distinct word in a batch is encoded only once, and each
text is reassembled from the token ids of its words.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sitegauge.llm.byte_pairs import token_to_bytes
from sitegauge.llm.lists import to_list_array, flat, sizes_to_offsets
from sitegauge.llm.tokens import (
    ID_TYPE,
    JsonVocabulary,
    SentencePieceVocabulary,
    encode_in_chunks,
)

# Words are batched into phrases because one tokenizer call costs as much as encoding several words.
_WORDS_PER_PHRASE = 64


class SpacePrefixedTexts:
    """Texts prefixed with a space (unless empty) and split into `words` that start with a space."""

    def __init__(self, texts: list[str]):
        self.texts = pa.array(
            [text and f" {text}" for text in texts], pa.large_binary()
        )
        content, text_offsets = _get_bytes_and_offsets(self.texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (content[1:] == ord(" ")) & _is_visible_ascii(content[:-1])
        # A trailing space does not start a new word.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        self.words = _split_at_offsets(content, word_offsets).dictionary_encode()
        self.first_words = np.searchsorted(word_offsets, text_offsets)

        content, self.word_starts = _get_bytes_and_offsets(self.words.dictionary)
        is_boundary = np.append(
            True, ~_is_visible_ascii(content[self.word_starts[1:] - 1])
        )
        is_boundary[::_WORDS_PER_PHRASE] = is_boundary[-1] = True
        self.phrases = _split_at_offsets(content, self.word_starts[is_boundary])


class ByteMappedVocabulary:
    """A vocabulary with the bytes of each token id.

    If `adds_space` is set, the tokenizer adds its own leading space, so the input's is stripped.
    """

    def __init__(
        self,
        vocabulary: JsonVocabulary | SentencePieceVocabulary,
        token_bytes: list[bytes],
        adds_space: bool,
    ):
        self._vocabulary = vocabulary
        self._adds_space = adds_space
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.sizes = pc.binary_length(self._spellings).to_numpy()

    def encode(self, batch: SpacePrefixedTexts) -> pa.ListArray:
        """Return the token ids of each text, or null if they do not round-trip to its bytes."""
        phrase_ids = (
            self._encode_each(batch.phrases)
            if self._vocabulary.parts_at_spaces
            else None
        )
        if phrase_ids is None or phrase_ids.null_count:
            return self._encode_each(batch.texts)
        ids = flat(phrase_ids).values
        ids_by_word = to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self.sizes[ids]), batch.word_starts)
        )
        ids, offsets = flat(ids_by_word.take(batch.words.indices))
        return to_list_array(ids, offsets[batch.first_words])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        inputs = (text[self._adds_space :].decode() for text in texts.to_pylist())
        packed_ids = [
            b"".join(encode_in_chunks(self._vocabulary, text)) for text in inputs
        ]
        offsets = sizes_to_offsets(
            [len(packed) // ID_TYPE.itemsize for packed in packed_ids]
        )
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE).astype(np.int32)
        tokens = to_list_array(self._spellings.take(ids), offsets)
        decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(pc.equal(decoded, texts), to_list_array(ids, offsets), None)


def _load_byte_level_vocabulary(content: bytes) -> ByteMappedVocabulary:
    config = json.loads(content) | {"added_tokens": []}
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    token_bytes = [
        token_to_bytes(id_to_token.get(token_id, ""))
        for token_id in range(max(id_to_token) + 1)
    ]
    return ByteMappedVocabulary(
        JsonVocabulary(json.dumps(config).encode()), token_bytes, adds_space=False
    )


def _load_sentencepiece_vocabulary(content: bytes) -> ByteMappedVocabulary:
    model = SentencePieceProcessor(model_proto=content)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.get_piece_size()))
        )
    ]
    return ByteMappedVocabulary(
        SentencePieceVocabulary(content), token_bytes, adds_space=True
    )


VOCABULARY_LOADERS = {
    ".json": _load_byte_level_vocabulary,
    ".model": _load_sentencepiece_vocabulary,
}


@lru_cache(maxsize=2)
def load_speller(suffix: str, content: bytes) -> ByteMappedVocabulary:
    """Load a byte-mapped vocabulary from a file's `content`, cached across tasks in each worker."""
    return VOCABULARY_LOADERS[suffix](content)


def _is_visible_ascii(content: np.ndarray) -> np.ndarray:
    return (content >= ord("!")) & (content <= ord("~"))


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _split_at_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
