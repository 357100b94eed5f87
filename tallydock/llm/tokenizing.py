"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word once instead of at every occurrence."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from tallydock.llm.arrays import (
    split_distinct_chunks,
    from_binary,
    hash_spans,
    is_space,
    to_binary,
)

_REMEMBERED_WORDS = 1_000_000
_SLOT_BITS = 23
_WORDS_PER_CALL = 2048
_WORDS_PER_TEXT = 128

# Match a lowercase ASCII word and a word of any Unicode letters, respectively, including the leading whitespace.
_SIMPLE, _PLAIN = r"^[ \n][a-z]+$", r"^[ \n]\pL+$"

# The standard pre-tokenizer pattern and normalizers for BPE vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_POSSIBLE_WHITESPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81, 0xA0)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same token ids as encoding the full text."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    splits_words = first.get("use_regex") or (
        first.get("pattern") == {"Regex": _WORD_PATTERN} and first["invert"]
    )
    return bool(
        splits_words
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in (first, *rest))
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token["rstrip"]
            or token["single_word"]
            or any(c.isspace() or c in ".," for c in token["content"])
            for token in config["added_tokens"]
        )
    )


def _end_of_word_mask(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if an alphabetic word is not guaranteed to produce one."""
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    suffix = model.get("end_of_word_suffix")
    vocabulary = model["vocab"]
    if not (
        suffix
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["behavior"] == "Removed"
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
        and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet())
        and all(
            re.search(r"[<\[|]", token["content"]) for token in config["added_tokens"]
        )
    ):
        return None
    is_end_of_word = np.zeros(max(vocabulary.values()) + 1, bool)
    is_end_of_word[
        [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_end_of_word


def _punctuation_mask(config: dict) -> np.ndarray:
    """Return a mask of the ASCII punctuation bytes that do not appear in any added token."""
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return np.isin(
        np.arange(256),
        [ord(char) for char in string.punctuation if char not in added_token_chars],
    )


def _is_letter(content: np.ndarray) -> np.ndarray:
    return (content | 32) - np.uint8(97) < 26


def _find_word_boundaries(
    content: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return a mask of byte boundaries no token crosses: before whitespace, and between a letter and punctuation."""
    prev_bytes = content[:-1]
    next_bytes = content[1:]
    is_letter = _is_letter(content)
    is_boundary = is_space(next_bytes) & (prev_bytes > 32)
    non_ascii = np.flatnonzero(is_boundary & (prev_bytes > 127))
    is_boundary[non_ascii] = ~np.isin(
        content[non_ascii - 1], _POSSIBLE_WHITESPACE_BYTES
    )
    last_letters = np.flatnonzero(is_letter[:-1] & ~(is_letter[1:] | is_boundary))
    is_boundary[last_letters] = is_punctuation[next_bytes[last_letters]]
    return is_boundary


class _WordCache:
    """Bounded cache of token ids per word. A word's hash determines its slot, and entries are never evicted."""

    def __init__(self):
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        # Unused slots point to the empty word, which has no token ids.
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def ids_of(
        self, words: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids, calling ``encode_words`` for cache misses."""
        content, offsets = from_binary(words)
        lengths = np.diff(offsets)
        slots = (hash_spans(content, offsets[:-1], lengths) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        encoded = encode_words(words.take(misses))
        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + np.arange(len(misses))
        to_cache = np.flatnonzero((entries[misses] == 0) & (lengths[misses] <= 32))[
            : _REMEMBERED_WORDS - len(self._words)
        ]
        if len(to_cache):
            self._slots[slots[misses[to_cache]]] = len(self._words) + np.arange(
                len(to_cache)
            )
            self._words = pa.concat_arrays([self._words, words.take(misses[to_cache])])
            self._ids = pa.concat_arrays([self._ids, encoded.take(to_cache)])
        return pa.concat_arrays([self._ids.take(entries), encoded]).take(result_indices)


class _WordEncoder:
    """A tokenizer with a bounded word cache. Each Python worker holds one instance."""

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Normalization and pre-tokenization leave lowercase ASCII words unchanged, so they only need the model.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        config = json.loads(definition)
        self._by_word = _supports_wordwise_encoding(config)
        self._is_mark = _punctuation_mask(config)
        self._is_closing = _end_of_word_mask(config) if self._by_word else None
        self._dtype, self._memory = dtype, _WordCache()

    def _one_by_one(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids, offsets = array(self._dtype.char), [0]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary(np.array(ids, self._dtype), np.array(offsets, np.int64))

    def _together(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as concatenated text, which is much faster, then split at end-of-word tokens."""
        content, offsets = from_binary(words)
        texts = to_binary(content, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        ids = from_binary(self._one_by_one(tokenizer, texts), self._dtype)[0]
        ends = np.flatnonzero(self._is_closing[ids]) + 1
        if len(ends) == len(words):
            return to_binary(ids, np.append(0, ends))
        # Normalization split a word, so the boundaries are ambiguous. Fall back to encoding each word separately.
        return self._one_by_one(tokenizer, words)

    def _ask(self, words: pa.Array) -> pa.Array:
        if self._is_closing is None:
            return self._one_by_one(self._tokenizer, words)
        texts = words.cast(pa.large_string())
        is_ascii_lower, is_alpha = (
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in (_SIMPLE, _PLAIN)
        )
        ascii_lower, other_alpha, remaining = map(
            np.flatnonzero, (is_ascii_lower, is_alpha & ~is_ascii_lower, ~is_alpha)
        )
        encoded = [
            self._together(
                tokenizer, words.take(indices[start : start + _WORDS_PER_CALL])
            )
            for tokenizer, indices in (
                (self._model, ascii_lower),
                (self._tokenizer, other_alpha),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        encoded.append(self._one_by_one(self._tokenizer, words.take(remaining)))
        return pa.concat_arrays(encoded).take(
            np.argsort(
                np.concatenate([ascii_lower, other_alpha, remaining]), kind="stable"
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = from_binary(texts)
        words, word_indices, doc_offsets = split_distinct_chunks(
            content,
            offsets,
            self._by_word and _find_word_boundaries(content, self._is_mark),
        )
        ids, id_offsets = from_binary(
            self._memory.ids_of(words, self._ask).take(word_indices), self._dtype
        )
        return ids, id_offsets[doc_offsets]


_word_encoder = lru_cache(maxsize=1)(_WordEncoder)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents as token ids inside Spark tasks. The tokenizer file is only needed on the driver."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentEncoder":
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_token_id < 1 << 16 else "<u4"),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's untruncated token ids plus ``end_id`` as a ragged array. Adds no other special tokens."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = _word_encoder(self.definition.value, self.dtype).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
