"""Word splitting and caching, so that each distinct word is processed only once.

Byte-level tokenizers pre-tokenize text with ``SPLIT_PATTERN``. Two kinds of boundary are
independent of context: before a space that is not followed by more whitespace, and between an ASCII
letter and a following non-letter ASCII character. A "word" here is the span between two such
boundaries. Words can be found without decoding the text, and tokenizing them separately gives the
same result as tokenizing the full text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelstats.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_binary_array,
)

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def text_of_each(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> WordBatch:
    """Split UTF-8 texts into words. Every byte belongs to exactly one word."""
    data, text_offsets = flatten_binary_array(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = np.logical_and.reduce(
        [data > 0x20, *(data != lead for lead in _MULTIBYTE_SPACE_LEAD_BYTES)]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    encoded = build_binary_array(data, word_offsets).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


class WordCache:
    """Bounded cache of the bytes that ``compute`` returns for each word."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        cache, words = self._known, words.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in cache]
        if misses:
            cache.update(zip(misses, self._compute(misses), strict=True))
        results = pa.array(list(map(cache.__getitem__, words)), pa.binary())

        for word in misses:
            if len(word) > MAX_CACHED_WORD_LENGTH:
                del cache[word]
        if len(cache) > self._capacity:
            # Frequent words tend to appear early, so evict the newest entries first.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results


def encode_by_word(texts: pa.Array, token_cache: WordCache) -> pa.Array:
    """Encode each text as a list of token ids, using a cache of each word's int32 ids."""
    words = split_words(texts)
    data, offsets = flatten_binary_array(token_cache(words.distinct).take(words.codes))
    return build_list_array(data.view(np.int32), offsets[words.bounds] // 4)
