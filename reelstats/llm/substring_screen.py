"""Minimizer-based prefilter that selects the suffixes to sort without missing any duplicates.

A window is a fixed-width substring. Its anchor (minimizer) is the half-width substring with the
smallest hash, so equal windows have equal anchors. Consecutive windows with the same anchor form a
piece. Identical pieces are deduplicated, keeping the first. A remaining piece with a unique anchor
shares no window with any other. The rest are candidates (``_CONTESTED``) for suffix sorting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reelstats.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_batches,
    index_within_run,
    run_start_mask,
)
from reelstats.session import get_target_parallelism

PIECES_PER_BUCKET = 2**18
# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
WINDOW_BATCH_SIZE = 2**16
# SplitMix64 multipliers.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_SHUFFLE_SCHEMA = "bucket long, pieces binary"
_RUN_SCHEMA = "doc_id long, start int, length int, anchor long"
_OPEN, _COPY, _CONTESTED = 0, 1, 2
_PIECE_DTYPE = np.dtype(
    {
        "names": ["doc_id", "start", "length", "anchor", "checksum", "state"],
        "formats": ["<i8", "<i4", "<i4", "<i8", "<i8", "i1"],
    }
)


def screen_windows(
    texts: DataFrame, width: int, pieces_per_bucket: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Return runs of windows (``doc_id``, ``start``, ``length``) that are copies or candidates.

    ``anchor`` is null for exact copies. ``texts`` must contain unique ids and UTF-8 bytes. Pieces
    are shuffled as packed arrays, partitioned by anchor into buckets of about ``pieces_per_bucket``.
    """
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    windows_per_piece = width // 4 + 1
    n_buckets = max(
        get_target_parallelism(texts.sparkSession),
        total_bytes // windows_per_piece // pieces_per_bucket,
    )

    def classify_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = []
        for batch in batches:
            buffers.append(flatten_binary_array(batch["pieces"])[0])
            # Only heavy anchor skew makes a bucket this large; classifying early shrinks it again.
            if sum(map(len, buffers)) > 2 * pieces_per_bucket * _PIECE_DTYPE.itemsize:
                pieces = _classify_pieces(
                    np.concatenate(buffers).view(_PIECE_DTYPE), final=False
                )
                yield _pieces_to_runs(pieces)
                buffers = [pieces.compress(pieces["state"] == _OPEN).view(np.uint8)]
        yield _pieces_to_runs(
            _classify_pieces(np.concatenate(buffers).view(_PIECE_DTYPE), final=True)
        )

    bucketed_pieces = map_batches(
        texts, lambda batch: _partition_pieces(batch, width, n_buckets), _SHUFFLE_SCHEMA
    )
    return bucketed_pieces.groupBy("bucket").applyInArrow(classify_bucket, _RUN_SCHEMA)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every full sliding window of ``width`` bytes."""
    word_size = 2 ** min(3, width.bit_length() - 1)
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,))
    return _extend_hashes(_mix_bits(words + _HASH_MULTIPLIERS[0]), word_size, width)


def _extend_hashes(hashes: np.ndarray, current_width: int, width: int) -> np.ndarray:
    return _sliding_reduce(
        hashes,
        current_width,
        width,
        lambda left, right: _mix_bits(left * _HASH_MULTIPLIERS[0] + right),
    )


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS[1:]:
        values ^= values >> 32
        values *= multiplier
    values ^= values >> 29
    return values


def _iter_pieces(data: np.ndarray, boundaries: np.ndarray, width: int):
    """Yield the start, length, anchor and checksum of pieces, splitting them at ``boundaries``."""
    anchor_width = -(-width // 2)
    for batch_start in range(0, len(data) - width + 1, WINDOW_BATCH_SIZE):
        anchors = window_hashes(
            data[batch_start : batch_start + WINDOW_BATCH_SIZE + width - 1],
            anchor_width,
        )
        # Store the position in the low bits so that ties resolve to the leftmost hash. Each window
        # in a piece then has the anchor at a different offset, so no two of them are equal.
        position_mask = np.uint64(2 ** len(anchors).bit_length() - 1)
        anchor_keys = anchors & ~position_mask | np.arange(
            len(anchors), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            anchor_keys, 1, width - anchor_width + 1, np.minimum
        )

        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(is_start)]
                    )
                )
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        checksums = np.add.reduceat(
            _extend_hashes(anchors, anchor_width, width), starts
        )
        hashes = [
            anchors[minimizers[starts] & position_mask].view(np.int64),
            checksums.view(np.int64),
        ]
        yield np.stack(
            [batch_start + starts, np.diff(starts, append=len(is_start)), *hashes]
        )


def _partition_pieces(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_binary_array(batch["text"])
    if np.diff(offsets).max() < width:
        return
    boundaries = np.union1d(offsets, np.maximum(offsets[1:] - width + 1, offsets[:-1]))
    positions, *piece_fields = np.hstack(list(_iter_pieces(data, boundaries, width)))
    rows = np.searchsorted(offsets, positions, "right") - 1
    columns = [
        batch["doc_id"].to_numpy()[rows],
        positions - offsets[rows],
        *piece_fields,
    ]
    pieces = np.rec.fromarrays(
        [*columns, np.full(len(rows), _OPEN)], dtype=_PIECE_DTYPE
    )
    pieces = _classify_pieces(
        pieces.compress(positions + width <= offsets[rows + 1]), final=False
    )

    # Merge adjacent copies; otherwise a text of one repeated byte would produce a piece per byte.
    is_run_start = run_start_mask(pieces["doc_id"], pieces["state"]) | (
        pieces["state"] != _COPY
    )
    pieces["length"][is_run_start] = np.add.reduceat(
        pieces["length"], np.flatnonzero(is_run_start)
    )
    pieces = pieces.compress(is_run_start)

    # Already classified pieces just pass through, so they can go to any bucket.
    partition_keys = np.where(
        pieces["state"] == _OPEN, pieces["anchor"], pieces["doc_id"] + pieces["start"]
    )
    order = np.argsort(bucket_ids := partition_keys % n_buckets)
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    byte_offsets = np.append(starts, len(order)) * _PIECE_DTYPE.itemsize
    packed_pieces = build_binary_array(pieces.take(order).view(np.uint8), byte_offsets)
    yield pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "pieces": packed_pieces}
    )


def _classify_pieces(pieces: np.ndarray, final: bool) -> np.ndarray:
    """Mark exact copies and candidates among the unclassified (``_OPEN``) pieces.

    Unless ``final``, up to two pieces per anchor stay unclassified, which is enough for a later
    pass to detect that the anchor is shared.
    """

    def filter_shared_anchors(rows: np.ndarray) -> np.ndarray:
        is_run_start = run_start_mask(anchors[rows])
        return rows[~(is_run_start & np.roll(is_run_start, -1))]

    anchors = pieces["anchor"].copy()
    states = pieces["state"]
    rows = np.flatnonzero(states == _OPEN)
    rows = filter_shared_anchors(rows[np.argsort(anchors[rows])])
    matched = pieces.take(rows)
    order = np.lexsort(
        [matched[name] for name in ("start", "doc_id", "checksum", "anchor")]
    )
    rows, is_original = rows[order], run_start_mask(
        matched["anchor"][order], matched["checksum"][order]
    )
    states[rows[~is_original]] = _COPY
    candidates = filter_shared_anchors(rows[is_original])
    states[
        candidates if final else candidates[index_within_run(anchors[candidates]) >= 2]
    ] = _CONTESTED
    return pieces


def _pieces_to_runs(pieces: np.ndarray) -> pa.RecordBatch:
    classified = pieces.compress(pieces["state"] != _OPEN)
    columns = {name: classified[name].copy() for name in ("doc_id", "start", "length")}
    anchors = pa.array(classified["anchor"].copy(), mask=classified["state"] == _COPY)
    return pa.record_batch(columns | {"anchor": anchors})
