"""Distributed suffix sorting with the DC3 difference cover algorithm (Kärkkäinen and Sanders 2003).

1. Sort the triples at the sample positions (1 and 2 modulo 3) and assign them lexicographic names.
2. Recursively rank the suffixes of the reduced string of names, which is two thirds as long.
3. Merge in the remaining suffixes. Any two positions both reach sample positions after a shift of
   at most two, so a comparison needs only two symbols and a rank.

The input is a table of blocks. Each is a separate string, and all their suffixes are sorted
together. Every sort is a range shuffle: blocks send record arrays to buckets, which return ranks.
Suffixes are ordered by their first ``depth`` symbols only, which ends the recursion early. Only
target suffixes (flagged in the ``wanted`` column) and those their order depends on are ranked.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.batches import lengths_to_offsets, map_batches, run_start_mask
from reelstats.llm.range_shuffle import (
    Columns,
    RangeShuffle,
    Route,
    pack_ints,
    unpack_ints,
)
from reelstats.scratch import staging_area

BUCKET_RECORDS = 2**18
# Recursion base case: at or below this depth, suffixes are ranked directly by their prefixes.
DIRECT_DEPTH = 12

_BLOCK_SCHEMA = "block long, symbols binary, wanted binary"
_RANKS_SCHEMA = "block long, ranks binary"


def encode_block(data: bytes, target_mask: np.ndarray) -> dict[str, bytes]:
    """Encode a block's ``symbols`` and ``wanted`` columns. Symbol 0 is the end-of-string sentinel."""
    return {
        "symbols": pack_ints(np.frombuffer(data, np.uint8) + np.int64(1)),
        "wanted": pack_ints(target_mask),
    }


def decode_block(block: dict) -> np.ndarray:
    """Return the original bytes passed to :func:`encode_block`."""
    return (unpack_ints(block["symbols"]) - 1).astype(np.uint8)


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes in buckets of about ``bucket_records``, even when many suffixes are equal."""

    bucket_records: int = BUCKET_RECORDS

    def with_sample_ranks(
        self, blocks: DataFrame, depth: int, stage: Callable
    ) -> DataFrame:
        """Add sample ranks (steps 1 and 2) to materialized byte blocks with unique ``block`` ids."""

        def encode_triples(batch: pa.RecordBatch):
            for block in batch.to_pylist():
                # Three bytes pack into one order-preserving integer, so no sort is needed.
                first, second, third = _extract_triples(block)
                names = (first << 18 | second << 9 | third) + 1
                yield pa.RecordBatch.from_pylist([_build_reduced_block(block, names)])

        return self._recurse(
            blocks, map_batches(blocks, encode_triples, _BLOCK_SCHEMA), depth, stage
        )

    def scan(
        self,
        ranked_blocks: DataFrame,
        get_metadata: Callable[[dict], Columns],
        process_bucket: Callable[[Columns], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``process_bucket`` on each contiguous range of the suffix array (step 3).

        ``get_metadata`` returns columns for a block's target suffixes. ``process_bucket`` receives
        those columns in suffix order.
        """

        def sort_and_process(columns: Columns) -> pa.Table:
            order = np.argsort(_merge(columns))
            return process_bucket([column[order] for column in columns[5:]])

        shuffle = self._suffix_shuffle(
            ranked_blocks, lambda block: _suffix_sort_keys(block) + get_metadata(block)
        )
        return shuffle.visit(sort_and_process, schema)

    def _recurse(
        self, blocks: DataFrame, reduced_blocks: DataFrame, depth: int, stage: Callable
    ) -> DataFrame:
        with staging_area(blocks.sparkSession) as stage_inner:
            ranks = self._ranks(
                stage_inner(reduced_blocks), -(-depth // 3), stage_inner
            )
            # Use a sort-merge join: Spark's broadcast size estimate is unreliable for a few large rows.
            return stage(blocks.join(ranks.hint("merge"), "block"))

    def _ranks(self, blocks: DataFrame, depth: int, stage: Callable) -> DataFrame:
        """Return positive ranks that order the target suffixes by their first ``depth`` symbols."""
        if depth <= DIRECT_DEPTH:
            prefix_shuffle = self._tuple_shuffle(
                blocks, lambda block: _extract_prefixes(block, depth)
            )
            return prefix_shuffle.rank(
                _dense_rank_tuples, _build_rank_row, _RANKS_SCHEMA
            )
        reduced_blocks = self._tuple_shuffle(blocks, _extract_triples).rank(
            _dense_rank_tuples, _build_reduced_block, _BLOCK_SCHEMA
        )
        ranked_blocks = self._recurse(blocks, reduced_blocks, depth, stage)
        return self._suffix_shuffle(ranked_blocks, _suffix_sort_keys).rank(
            _merge, _build_rank_row, _RANKS_SCHEMA
        )

    def _tuple_shuffle(
        self, blocks: DataFrame, extract_records: Callable
    ) -> RangeShuffle:
        return RangeShuffle(
            blocks, extract_records, _argsort_tuples, _route_tuples, self.bucket_records
        )

    def _suffix_shuffle(
        self, blocks: DataFrame, extract_records: Callable
    ) -> RangeShuffle:
        return RangeShuffle(
            blocks,
            extract_records,
            _argsort_sample_suffixes,
            _route_suffixes,
            self.bucket_records,
        )


def _sample_positions(length: int) -> np.ndarray:
    # The first half always ends in a padded triple, so comparisons never cross into the second half.
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])


def _required_sample_mask(target_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the sample positions that are zero to two positions after a target."""
    padded = np.pad(target_mask > 0, (2, 0))
    return np.append(padded[2:] | padded[1:-1] | padded[:-2], False)[
        _sample_positions(len(target_mask))
    ]


def _extract_tuples(symbols: np.ndarray, positions: np.ndarray, width: int) -> Columns:
    padded = np.pad(symbols, (0, width))
    return [padded[offset:][positions] for offset in range(width)]


def _extract_triples(block: dict) -> Columns:
    symbols = unpack_ints(block["symbols"])
    return _extract_tuples(symbols, _sample_positions(len(symbols)), 3)


def _extract_prefixes(block: dict, depth: int) -> Columns:
    return _extract_tuples(
        unpack_ints(block["symbols"]),
        np.flatnonzero(unpack_ints(block["wanted"])),
        depth,
    )


def _build_reduced_block(block: dict, names: np.ndarray) -> dict:
    required_mask = _required_sample_mask(unpack_ints(block["wanted"]))
    return {
        "block": block["block"],
        "symbols": pack_ints(names),
        "wanted": pack_ints(required_mask),
    }


def _build_rank_row(block: dict, ranks: np.ndarray) -> dict:
    return {"block": block["block"], "ranks": pack_ints(ranks)}


def _suffix_sort_keys(block: dict) -> Columns:
    """Return each target suffix's position modulo 3, first two symbols and next two sample ranks."""
    symbols = unpack_ints(block["symbols"])
    target_mask = unpack_ints(block["wanted"])
    ranks = np.zeros(len(symbols) + 2, np.int64)
    ranks[_sample_positions(len(symbols))[_required_sample_mask(target_mask)]] = (
        unpack_ints(block["ranks"])
    )
    positions = np.flatnonzero(target_mask)
    residue = positions % 3
    first_rank = ranks[positions + (residue == 0)]
    second_rank = ranks[positions + 2 - (residue == 1)]
    return [residue, *_extract_tuples(symbols, positions, 2), first_rank, second_rank]


def _dense_rank_tuples(columns: Columns) -> np.ndarray:
    """Return the dense rank of each tuple."""
    return _factorize_keys(_encode_sort_keys(columns))[1]


def _merge(columns: Columns) -> np.ndarray:
    """Return each suffix's zero-based rank in the merged order.

    Each pair of residue classes (position modulo 3) shares a sort key. Sorting by it counts the
    predecessors from both classes for suffixes in the left class, and the predecessors from the
    left class for suffixes in the right class.
    """
    residue, first_symbol, second_symbol, first_rank, second_rank = columns[:5]
    keys_by_pair = {
        (0, 1): [first_symbol, np.where(residue == 0, first_rank, second_rank)],
        (1, 2): [first_rank],
        (2, 0): [first_symbol, second_symbol, second_rank],
    }
    ranks = np.zeros(len(residue), np.int64)
    for (left, right), key_columns in keys_by_pair.items():
        indices = np.flatnonzero((residue == left) | (residue == right))
        indices = indices[
            np.argsort(_encode_sort_keys([column[indices] for column in key_columns]))
        ]
        is_left = residue[indices] == left
        ranks[indices] += np.where(is_left, np.arange(len(indices)), np.cumsum(is_left))
    return ranks


def _argsort_tuples(sample: Columns) -> np.ndarray:
    return np.argsort(_encode_sort_keys(sample))


def _argsort_sample_suffixes(sample: Columns) -> np.ndarray:
    """Return the indices of the residue-1 suffixes in sorted order.

    These serve as splitters because a single key compares them with each other residue class.
    """
    residue, _, _, first_rank, _ = sample[:5]
    return np.flatnonzero(residue == 1)[np.argsort(first_rank[residue == 1])]


def _route_tuples(columns: Columns, splitters: Columns) -> Route:
    """Deduplicate a block's tuples and route them to buckets.

    Equal tuples must reach the same bucket to get the same name, so each is sent only once.
    """
    keys, splitter_keys = _encode_keys_and_splitters(columns, splitters)
    unique_indices, inverse_indices = _factorize_keys(keys)
    offsets = np.concatenate(
        [
            [0],
            np.searchsorted(keys[unique_indices], splitter_keys),
            [len(unique_indices)],
        ]
    )
    return Route(unique_indices, offsets, inverse_indices)


def _route_suffixes(columns: Columns, splitters: Columns) -> Route:
    residue, first_symbol, _, first_rank, _ = columns[:5]
    _, splitter_symbol, _, splitter_first_rank, splitter_second_rank = splitters[:5]
    is_mod0 = residue == 0
    bucket_ids = np.empty(len(residue), np.min_scalar_type(len(splitter_first_rank)))
    bucket_ids[~is_mod0] = _assign_buckets(first_rank[~is_mod0], splitter_first_rank)
    bucket_ids[is_mod0] = _assign_buckets(
        *_encode_keys_and_splitters(
            [first_symbol[is_mod0], first_rank[is_mod0]],
            [splitter_symbol, splitter_second_rank],
        )
    )
    order = np.argsort(bucket_ids, kind="stable")
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.arange(len(order))
    return Route(
        order,
        lengths_to_offsets(
            np.bincount(bucket_ids, minlength=len(splitter_first_rank) + 1)
        ),
        inverse_indices,
    )


def _assign_buckets(keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Return each key's bucket. Keys equal to splitters are spread over all buckets they bound."""
    splitters = np.sort(splitters)
    low = np.searchsorted(splitters, keys)
    high = np.searchsorted(splitters, keys, "right")
    tied = np.flatnonzero(high > low)
    low[tied] += np.random.default_rng(len(keys)).integers(high[tied] - low[tied] + 1)
    return low


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the dense rank of every key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def _encode_sort_keys(columns: Columns) -> np.ndarray:
    """Pack each row into an order-preserving integer, using dense ranks if it would overflow."""

    def bit_width(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    keys, *remaining_columns = columns
    for column in remaining_columns:
        if bit_width(keys) + bit_width(column) > 63:
            keys = _factorize_keys(keys)[1]
        if bit_width(keys) + bit_width(column) > 63:
            column = _factorize_keys(column)[1]
        keys = keys << bit_width(column) | column
    return keys


def _encode_keys_and_splitters(
    columns: Columns, splitters: Columns
) -> list[np.ndarray]:
    keys = _encode_sort_keys(
        [np.concatenate(pair) for pair in zip(columns, splitters, strict=True)]
    )
    return np.split(keys, [len(columns[0])])
