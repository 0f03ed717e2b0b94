"""Range partitioning and ranking of records too small and numerous to store as individual rows.

Each input row is a block of many records. A block emits one packed record array per key range
(bucket). Spark shuffles the arrays by bucket, then groups the resulting ranks by source block.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelstats.llm.batches import build_binary_array, flatten_binary_array, map_batches

Columns = list[np.ndarray]

SAMPLES_PER_BUCKET = 48
# Reserve enough rank bits for a bucket this many times larger than the target size.
BUCKET_HEADROOM_FACTOR = 32


class Route(NamedTuple):
    """Assignment of a block's records to buckets.

    ``sent`` selects the records to shuffle, ``bounds`` holds the bucket offsets within them, and
    ``places`` maps each record to its representative among the shuffled records.
    """

    sent: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


def pack_ints(values: np.ndarray) -> bytes:
    """Compress integers in byte-plane order, with a one-byte header holding the plane count."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    width = max(
        1, -(-_unsigned_max(values.astype(np.int64, copy=False)).bit_length() // 8)
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes[:width]).tobytes(), 1
    )


def unpack_ints(data: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack_ints`."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


class RangeShuffle:
    """Range-partitions materialised blocks into buckets of about ``bucket_records`` records.

    ``extract_records`` returns a block's records. Splitters are chosen from a sample, for which
    ``order`` returns the indices of eligible records in ascending key order. ``route`` uses the
    splitters to assign a block's records to buckets, and must be deterministic.
    """

    def __init__(
        self,
        blocks: DataFrame,
        extract_records: Callable[[dict], Columns],
        order: Callable[[Columns], np.ndarray],
        route: Callable[[Columns, Columns], Route],
        bucket_records: int,
    ):
        sample, dtype = _sample_and_infer_dtype(
            blocks, extract_records, min(1, SAMPLES_PER_BUCKET / bucket_records)
        )
        sorted_indices = order(sample)
        num_buckets = min(len(sample[0]) // SAMPLES_PER_BUCKET, len(sorted_indices)) + 1
        splitter_indices = sorted_indices[
            np.arange(1, num_buckets) * len(sorted_indices) // num_buckets
        ]
        sc = blocks.sparkSession.sparkContext
        splitters = sc.broadcast([column[splitter_indices] for column in sample])

        def partition_records(batch: pa.RecordBatch):
            for block in batch.to_pylist():
                columns = extract_records(block)
                indices, offsets, _ = route(columns, splitters.value)
                data = np.rec.fromarrays(
                    [column[indices] for column in columns], dtype=dtype
                )
                bucket_ids = np.flatnonzero(np.diff(offsets))
                arrays = build_binary_array(
                    data.view(np.uint8), np.unique(offsets) * dtype.itemsize
                )
                block_ids = np.full(len(bucket_ids), block["block"])
                yield pa.record_batch(
                    {"bucket": bucket_ids, "sender": block_ids, "data": arrays}
                )

        self._blocks, self._layout = blocks, dtype
        max_rank = BUCKET_HEADROOM_FACTOR * max(bucket_records, SAMPLES_PER_BUCKET) - 1
        self._rank_bits = max_rank.bit_length()
        self._places = lambda block: route(
            extract_records(block), splitters.value
        ).places
        self._sent = map_batches(
            blocks, partition_records, "bucket long, sender long, data binary"
        )

    def visit(self, func: Callable[[Columns], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each bucket's records."""
        dtype = self._layout
        return self._sent.groupBy("bucket").applyInArrow(
            lambda bucket: func(_deserialize_records(bucket, dtype)[0]), schema
        )

    def rank(
        self,
        rank_records: Callable[[Columns], np.ndarray],
        build_row: Callable[[dict, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Rank each bucket's records, then call ``build_row`` on each block and its ranks.

        The high bits of a rank hold the bucket id, so ranks are globally ordered without a count.
        """
        dtype = self._layout
        get_positions = self._places
        rank_bits = self._rank_bits

        def rank_bucket(bucket: pa.Table) -> pa.Table:
            columns, offsets = _deserialize_records(bucket, dtype)
            ranks = rank_records(columns)
            if ranks.max() >> rank_bits:
                raise RuntimeError("A bucket is far larger than its sample suggested")
            return bucket.set_column(
                2, "data", build_binary_array(ranks.astype(np.uint32), 4 * offsets)
            )

        def merge_ranks(blocks: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
            (block,), bucket_ranks = blocks.to_pylist(), bucket_ranks.sort_by("bucket")
            data, offsets = flatten_binary_array(bucket_ranks["data"].combine_chunks())
            bucket_ids = np.repeat(
                bucket_ranks["bucket"].to_numpy(), np.diff(offsets) // 4
            )
            ranks = (bucket_ids << rank_bits) + data.view(np.uint32) + 1
            return pa.Table.from_pylist([build_row(block, ranks[get_positions(block)])])

        ranked = self._sent.groupBy("bucket").applyInArrow(
            rank_bucket, self._sent.schema
        )
        cogrouped = self._blocks.groupBy("block").cogroup(ranked.groupBy("sender"))
        return cogrouped.applyInArrow(merge_ranks, schema)


def _sample_and_infer_dtype(
    blocks: DataFrame, extract_records: Callable, fraction: float
) -> tuple[Columns, np.dtype]:
    """Return a sample of the records and the narrowest structured dtype that fits every record."""

    def profile_blocks(batch: pa.RecordBatch):
        for block in batch.to_pylist():
            columns, rng = extract_records(block), np.random.default_rng(block["block"])
            indices = np.flatnonzero(rng.random(len(columns[0])) < fraction)
            sample = np.stack([column[indices] for column in columns], axis=1).tobytes()
            widths = [
                np.min_scalar_type(_unsigned_max(column)).itemsize for column in columns
            ]
            yield pa.record_batch({"sample": [sample], "widths": [widths]})

    profiles = map_batches(
        blocks, profile_blocks, "sample binary, widths array<long>"
    ).collect()
    widths = np.max([row.widths for row in profiles], axis=0)
    sample = np.frombuffer(b"".join(row.sample for row in profiles), np.int64)
    dtype = np.dtype([(f"f{i}", f"<u{width}") for i, width in enumerate(widths)])
    return list(sample.reshape(-1, len(widths)).T), dtype


def _deserialize_records(
    bucket: pa.Table, dtype: np.dtype
) -> tuple[Columns, np.ndarray]:
    data, offsets = flatten_binary_array(bucket["data"].combine_chunks())
    records = data.view(dtype)
    return [
        records[name].astype(np.int64) for name in dtype.names
    ], offsets // dtype.itemsize


def _unsigned_max(values: np.ndarray) -> int:
    """Return the maximum of 64-bit integers reinterpreted as unsigned."""
    return int(values.view(np.uint64).max(initial=0))
