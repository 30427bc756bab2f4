"""Encode text as token ids with the ``tokenizers`` library."""

import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from comeback.llm.arrays import Words, from_binary, hash_strings

TOKEN_DTYPE = np.dtype("<u4")

# Each worker caches token ids per word until the cache reaches this size. Entries are never evicted.
CACHE_BYTES = 32 << 20

# Most words are plain: Latin letters with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = '.,;:!?)"#$%&*'
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]*)")

# A fast path is enabled only if it produces the same ids as the full tokenizer on this text.
PROBE_TEXT = f" One,  two's\tthree\r\n\n4 5. {LETTERS}{PUNCTUATION} " + " ".join(
    f"Word{mark}" for mark in PUNCTUATION
)


class WordCache:
    """Caches binary values keyed by 64-bit word hash, using a fifth of the memory of a dict."""

    def __init__(self):
        # Hashes are kept sorted and end with a sentinel that maps to no word.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._slots = np.array([-1], np.int32)
        self._values = pa.array([], pa.binary())

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for ``words``, which must be distinct, calling ``compute`` on the cache misses."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        slots = np.where(
            self._hashes[positions] == hashes[order], self._slots[positions], -1
        )
        hits, misses = order[slots >= 0], order[slots < 0]
        cached_values = self._values.take(slots[slots >= 0])
        new_values = compute(words.take(misses))
        if self._hashes.nbytes + self._slots.nbytes + self._values.nbytes < CACHE_BYTES:
            self._hashes = np.insert(self._hashes, positions[slots < 0], hashes[misses])
            self._slots = np.insert(
                self._slots,
                positions[slots < 0],
                len(self._values) + np.arange(len(misses)),
            )
            self._values = pa.concat_arrays([self._values, new_values])
        return pa.concat_arrays([cached_values, new_values]).take(
            np.argsort(np.append(hits, misses))
        )


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer splits on whitespace and drops it, a text's ids are the concatenation of its words' ids.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memory = WordCache()

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a tokenizer JSON file. Its content is serialized with the encoder, so executors don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text without truncation and return a ragged array as (token ids, offsets)."""
        if not self._drops_white_space:
            return from_binary(_encode_each(texts, self._ids), TOKEN_DTYPE)
        words = Words.split(texts)
        word_ids = self._memory.look_up(
            words.vocabulary, lambda uncached: _encode_each(uncached, self._word_ids)
        )
        ids, word_offsets = from_binary(word_ids.take(words.codes), TOKEN_DTYPE)
        return ids, word_offsets[words.offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._ids(PROBE_TEXT) == [
            token for word in PROBE_TEXT.split() for token in self._ids(word)
        ]

    @cached_property
    def _word_ids(self) -> Callable[[str], list[int]]:
        """A single-word encoder. Plain words are normalized with a lookup table and passed directly to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return self._ids
        tokenize = self._tokenizer.model.tokenize
        translation_table = [
            "".join(
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(chr(code))
                )
            )
            for code in range(256)
        ]

        def encode_word(word: str) -> list[int]:
            match = PLAIN_WORD_PATTERN.fullmatch(word)
            if not match:
                return self._ids(word)
            return [
                token.id
                for part in match.groups()
                if part
                for token in tokenize(part.translate(translation_table))
            ]

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            encode_word
            if all(
                encode_word(word) == self._ids(word)
                for word in PROBE_TEXT.split() + added_tokens
            )
            else self._ids
        )


def _encode_each(strings: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    encoded = map(encode, strings.to_numpy(zero_copy_only=False))
    return pa.array([pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary())
