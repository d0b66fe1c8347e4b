"""Encode texts to token ids with the ``tokenizers`` library, caching the ids of each distinct word."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodstream.llm.batches import FragmentCache, sizes_to_offsets, raw_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
FRAGMENTS_PER_CALL = 1024
SPACES, STOPS = b" \n", b",."


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE never merges across word boundaries, so for these tokenizers texts are split into
    words and the ids are cached per word, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._cache = FragmentCache(self._encode_words)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids_by_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = np.concatenate(
                [np.array(text_ids, TOKEN_ID_DTYPE) for text_ids in ids_by_text]
            )
            return ids, sizes_to_offsets([len(text_ids) for text_ids in ids_by_text])
        data, offsets = raw_bytes(texts)
        ids, id_byte_offsets = self._cache.apply(data, offsets, _word_ends(data))
        return ids.view(TOKEN_ID_DTYPE), id_byte_offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        results = []
        for start in range(0, len(words), FRAGMENTS_PER_CALL):
            batch = words[start : start + FRAGMENTS_PER_CALL]
            (encoded,) = self._tokenizer.encode_batch_fast(
                [[word.decode(errors="replace") for word in batch]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoded.ids, TOKEN_ID_DTYPE)
            token_offsets = sizes_to_offsets(self._token_bytes[ids])
            word_offsets = sizes_to_offsets([len(word) for word in batch])
            if token_offsets[-1] != word_offsets[-1]:
                results.extend(self._encode_alone(word) for word in batch)
                continue
            id_byte_offsets = (
                np.searchsorted(token_offsets, word_offsets) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            packed_ids = ids.tobytes()
            results.extend(
                packed_ids[low:high]
                for low, high in zip(id_byte_offsets, id_byte_offsets[1:])
            )
        return results

    def _encode_alone(self, word: bytes) -> bytes:
        """Encode a single word. This is the fallback for invalid UTF-8, whose tokens span more bytes than the input."""
        ids = self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@functools.lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> TextEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return TextEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(map(_may_span_a_word_end, definition.get("added_tokens") or []))
    )


def _may_span_a_word_end(token: dict) -> bool:
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        is_context_sensitive
        or not content.isascii()
        or any(byte in SPACES + STOPS for byte in content.encode())
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask: whitespace after a visible character, or a comma or period after an ASCII letter."""
    previous, current = data[:-1], data[1:]
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    follows_visible[1:] |= (data[:-2] > 0xC2) & (
        data[:-2] < 0xE0
    )  # non-whitespace two-byte UTF-8 characters
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_space, is_punctuation = (
        (current == pair[0]) | (current == pair[1]) for pair in (SPACES, STOPS)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (follows_visible & is_space) | (follows_letter & is_punctuation)
    return is_boundary
