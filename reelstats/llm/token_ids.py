"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from reelstats.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_list_array,
    cache_per_worker,
)
from reelstats.llm.words import WordCache, encode_by_word

# Maps a batch of UTF-8 texts to one list of token ids per text.
TextEncoder = Callable[[pa.Array], pa.Array]

WORDS_PER_LINE = 64
# The character that represents a space in byte-level vocabularies.
_SPACE_MARKER = "Ġ"


def build_text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None = None
) -> TextEncoder:
    """Build an encoder for Spark tasks that tokenizes each full text and appends ``end_id``, if set.

    No other special tokens are added. Special token strings in the input are treated as plain text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        get_encoder = cache_per_worker(spark, _TokenizerEncoder, file.read())

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        if end_id is None:
            return ids
        flat_ids, offsets = flatten_list_array(ids)
        terminated_ids = np.insert(flat_ids.to_numpy(), offsets[1:], end_id)
        return build_list_array(terminated_ids, offsets + np.arange(len(offsets)))

    return encode


class _TokenizerEncoder:
    """Encodes batches of texts, using a per-word cache when the tokenizer is known to support it."""

    def __init__(self, tokenizer_json: str):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._word_ids = None
        vocabulary = self._tokenizer.get_vocab()
        is_bpe = isinstance(self._tokenizer.model, BPE)
        if (
            is_bpe
            and _SPACE_MARKER in vocabulary
            and _splits_on_word_boundaries(tokenizer_json)
        ):
            self._word_ids = WordCache(self._packed_ids)
            self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)
            self._spaced[list(vocabulary.values())] = [
                _SPACE_MARKER in token for token in vocabulary
            ]

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._word_ids:
            return encode_by_word(texts, self._word_ids)
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        return pa.array(list(self._ids(strings)), pa.list_(pa.int32()))

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids packed as 32-bit integers.

        The tokenizer has high per-string overhead, so alphabetic words with a leading space are
        concatenated into lines, encoded together, and split at the tokens that contain a space.
        """
        strings = [word.decode(errors="replace") for word in words]
        alpha_words = [
            word for word in strings if word[0] == " " and word[1:].isalpha()
        ]
        line_starts = range(0, len(alpha_words), WORDS_PER_LINE)
        lines = [
            "".join(alpha_words[start : start + WORDS_PER_LINE])
            for start in line_starts
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.int32)
        ids_per_word = build_binary_array(
            ids, 4 * np.append(np.flatnonzero(self._spaced[ids]), len(ids))
        )
        packed_by_word = dict(
            zip(alpha_words, ids_per_word.to_numpy(zero_copy_only=False), strict=True)
        )

        remaining_words = [word for word in strings if word not in packed_by_word]
        for word, token_ids in zip(
            remaining_words, self._ids(remaining_words), strict=True
        ):
            packed_by_word[word] = array("i", token_ids).tobytes()
        return [packed_by_word[word] for word in strings]

    def _ids(self, strings: list[str], batch_size: int = 512):
        for start in range(0, len(strings), batch_size):
            batch = strings[start : start + batch_size]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _splits_on_word_boundaries(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
