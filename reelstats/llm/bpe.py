"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. Instead of merging pairs,
the encoder therefore picks the longest token compatible with the previous one, and backtracks when
there is none. Each prefix has only one such sequence, so no position is reached twice.
"""

import hashlib
import math
from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from reelstats.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    limit_batch_size,
    map_batches,
    cache_per_worker,
)
from reelstats.llm.corpus import doc_id, utf8_text
from reelstats.llm.vocabulary import build_token_automaton
from reelstats.llm.words import SPLIT_PATTERN, WordCache, encode_by_word

MAX_CACHED_PAIRS = 400_000
_START = -1


class BacktrackingEncoder:
    """Encodes individual words with a byte-level BPE vocabulary. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()} | {_START: b""}
        self._automaton = build_token_automaton(ranks)
        self._shorter = {
            rank: self._longest_prefix(token[:-1]) for token, rank in ranks.items()
        }
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._compatible = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed int32 ids, handling each split pattern match separately."""
        if len(self._compatible) > MAX_CACHED_PAIRS:
            self._compatible.clear()
        encoded = []
        for word in words:
            ids = array("i")
            for piece in self._split(word.decode(errors="replace")):
                ids.extend(self.encode_piece(piece.encode()))
            encoded.append(ids.tobytes())
        return encoded

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the BPE token ids for a piece. A piece already in the vocabulary is not split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens = self._tokens
        prefix_ids = self._shorter
        pair_cache = self._compatible

        # Matches are ordered by end position, so the longest match at each start is written last.
        longest_match = [None] * (len(piece) + 1)
        for end_index, token_id in self._automaton.iter(piece.decode("latin-1")):
            longest_match[end_index + 1 - len(tokens[token_id])] = token_id

        path = [_START]
        position = 0
        token_id = longest_match[0]
        while position < len(piece):
            if token_id is None:
                position -= len(tokens[path[-1]])
                token_id = prefix_ids[path.pop()]
                continue
            pair_key = path[-1] << 32 | token_id
            if pair_key not in pair_cache:
                pair_cache[pair_key] = self._survive_merging(
                    tokens[path[-1]], tokens[token_id]
                )
            if pair_cache[pair_key]:
                path.append(token_id)
                position += len(tokens[token_id])
                token_id = longest_match[position]
            else:
                token_id = prefix_ids[token_id]
        return path[1:]

    def _longest_prefix(self, data: bytes) -> int | None:
        while data and data not in self._ranks:
            data = data[:-1]
        return self._ranks[data] if data else None

    def _survive_merging(self, left: bytes, right: bytes) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, yields the same tokens."""
        data, get_rank = left + right, self._ranks.get
        offsets = list(range(len(data) + 1))
        # ranks[i] is the rank of the merge that would remove the boundary at offsets[i + 1].
        ranks = [
            get_rank(data[start : start + 2], math.inf)
            for start in range(len(data) - 1)
        ]
        while ranks and (min_rank := min(ranks)) < math.inf:
            merge_index = ranks.index(min_rank)
            if offsets.pop(merge_index + 1) == len(left):
                return False
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(data[offsets[i] : offsets[i + 2]], math.inf)
        return len(ranks) == (1 if left else 0)


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning ``doc_id`` and ``ids``.

    Null or empty text produces no tokens. Invalid UTF-8 bytes are replaced with U+FFFD. No shuffle
    is needed, and runtime is linear in text length even if the text is a single long word.

    With ``round_trip``, the ids are decoded in the same pass. This adds ``ids_sha256`` (digest of
    the ids as little-endian 32-bit integers) and ``decoded_sha256`` (digest of the decoded bytes).
    """
    get_codec = cache_per_worker(documents.sparkSession, _build_codec, ranks)

    def encode_batch(batch: pa.RecordBatch):
        word_cache, token_table = get_codec()
        ids = encode_by_word(batch["text"], word_cache)
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        if round_trip:
            flat_ids, offsets = flatten_list_array(ids)
            columns["ids_sha256"] = _sha256_digests(
                build_binary_array(flat_ids.to_numpy().astype("<u4"), 4 * offsets)
            )
            columns["decoded_sha256"] = _sha256_digests(_decode(ids, token_table))
        yield pa.record_batch(columns)

    digest_fields = ", ids_sha256 string, decoded_sha256 string" if round_trip else ""
    texts = documents.select(doc_id(), utf8_text())
    return map_batches(
        texts, encode_batch, f"doc_id long, ids array<int>{digest_fields}"
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, ranks: dict[bytes, int]
) -> Column:
    """Decode an array of token ids to bytes. Null gives empty bytes; unknown ids raise an error."""
    get_token_table = cache_per_worker(spark, _build_token_table, ranks)
    limit_batch_size(spark)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, get_token_table())

    return decode(ids)


def _build_codec(ranks: dict[bytes, int]) -> tuple[WordCache, pa.Array]:
    return WordCache(BacktrackingEncoder(ranks).encode_words), _build_token_table(ranks)


def _decode(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    flat_ids, offsets = flatten_list_array(id_lists)
    tokens = token_table.take(flat_ids)
    if tokens.null_count:
        raise ValueError("An id is not in the vocabulary")
    data, token_offsets = flatten_binary_array(tokens)
    return build_binary_array(data, token_offsets[offsets])


def _sha256_digests(values: pa.Array) -> list[str]:
    return [hashlib.sha256(value).hexdigest() for value in values.to_pylist()]


def _build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
