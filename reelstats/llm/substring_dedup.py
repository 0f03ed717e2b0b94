"""Exact substring deduplication using a suffix array (Lee et al. 2022).

Suffixes that share their first ``min_bytes`` bytes are adjacent in the suffix array. Within each
such group, all but the earliest occurrence are duplicates. Unique text and exact copies are
filtered out before sorting; see :mod:`reelstats.llm.substring_screen`.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    size,
    xxhash64,
)

from reelstats.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    limit_batch_size,
    map_batches,
    run_start_mask,
)
from reelstats.llm.corpus import (
    doc_id,
    size_aware_join,
    deduplicate_by_doc_id,
    utf8_text,
)
from reelstats.llm.range_shuffle import Columns, pack_ints, unpack_ints
from reelstats.llm.substring_screen import screen_windows, window_hashes
from reelstats.llm.suffix_array import SuffixSorter, decode_block, encode_block
from reelstats.scratch import scratch_table, staging_area

MIN_BYTES = 100
BLOCK_BYTES = 2**19
# Larger inputs are sorted in multiple rounds to limit the number of splitters and the disk usage.
ROUND_BYTES = 8 * 2**30

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<array<long>>, kept binary"


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    screen: bool = True,
    block_bytes: int = BLOCK_BYTES,
    round_bytes: int = ROUND_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings may overlap but never cross
    document boundaries. They are matched against the original input using 64-bit hashes.

    Returns ``doc_id``, ``n_bytes`` (the UTF-8 length of the text), ``removed`` (maximal spans as
    start/end pairs) and ``kept`` (the remaining bytes, which may contain partial characters). Null
    text is treated as empty. Rows with the same id are deduplicated, keeping the greatest text;
    rows with a null id pass through with their text intact. Disabling ``screen`` sorts all
    suffixes in a single round, which gives the same result but is much more expensive.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    texts = deduplicate_by_doc_id(documents.select("doc_id", "text")).select(
        doc_id(), utf8_text()
    )
    texts_with_id = texts.filter(col("doc_id").isNotNull())

    with _eager_shuffle_cleanup(spark), staging_area(spark) as stage:
        runs = stage(
            (screen_windows if screen else _all_windows)(texts_with_id, min_bytes)
        )
        candidates = runs.filter(col("anchor").isNotNull())
        candidate_bytes = (
            candidates.agg(F.sum(col("length") + min_bytes - 1)).first()[0] or 0
        )
        n_rounds = -(-candidate_bytes // round_bytes)

        duplicate_dfs = [runs.filter(col("anchor").isNull()).drop("anchor")]
        for round_index in range(n_rounds):
            # Equal windows have equal anchors, so they are sorted in the same round.
            round_candidates = candidates.filter(
                pmod(xxhash64("anchor"), n_rounds) == round_index
            )
            if not round_candidates.isEmpty():
                candidate_texts = _join_spans(
                    texts_with_id, stage(_merge_spans(round_candidates, 0)), "inner"
                )
                duplicate_dfs.append(
                    _find_duplicate_windows(
                        candidate_texts, min_bytes, block_bytes, stage
                    )
                )
        duplicate_spans = scratch_table(
            _merge_spans(reduce(DataFrame.unionByName, duplicate_dfs), min_bytes - 1)
        )
    return map_batches(
        _join_spans(texts, duplicate_spans, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _all_windows(texts: DataFrame, width: int) -> DataFrame:
    columns = {"start": lit(0), "length": length("text") - width + 1, "anchor": lit(0)}
    return texts.withColumns(columns).filter("length > 0").drop("text")


def _merge_spans(runs: DataFrame, end_padding: int) -> DataFrame:
    """Extend runs by ``end_padding`` and merge them per document into flat start/end ``edges``."""

    def merge_intervals(packed_runs: pa.ListScalar) -> np.ndarray:
        starts, lengths = np.divmod(np.sort(packed_runs.values.to_numpy()), 2**32)
        ends = np.maximum.accumulate(starts + lengths + end_padding)
        has_gap = starts[1:] > ends[:-1]
        return np.column_stack(
            [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
        ).ravel()

    def merge_batch(batch: pa.RecordBatch):
        merged = list(map(merge_intervals, batch["runs"]))
        edges = build_list_array(
            np.concatenate(merged), lengths_to_offsets(list(map(len, merged)))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "edges": edges})

    packed_run = shiftleft(col("start").cast("long"), 32) + col("length")
    runs_by_doc = runs.groupBy("doc_id").agg(collect_list(packed_run).alias("runs"))
    return map_batches(runs_by_doc, merge_batch, "doc_id long, edges array<long>")


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    return size_aware_join(texts, spans, "doc_id", how, weight=size("edges") / 2)


def _edges_to_intervals(edges: list[int]) -> list[tuple[int, int]]:
    return list(zip(edges[::2], edges[1::2], strict=True))


def _find_duplicate_windows(
    texts: DataFrame, width: int, block_bytes: int, stage_outer: Callable
) -> DataFrame:
    """Among the windows starting in the texts' spans, return those that duplicate an earlier one."""
    limit_batch_size(texts.sparkSession)
    sorter = SuffixSorter(block_bytes // 2)
    blocks = texts.mapInArrow(
        lambda batches: _blocks(batches, width, block_bytes),
        "symbols binary, wanted binary, origins binary",
    )
    with staging_area(texts.sparkSession) as stage:
        blocks = stage(blocks.withColumn("block", monotonically_increasing_id()))
        scan_results = stage_outer(
            sorter.scan(
                sorter.with_sample_ranks(blocks, width, stage),
                lambda block: _suffix_metadata(block, width),
                _compare_adjacent_suffixes,
                "doc_id long, start long, border long",
            )
        )
    # A run of equal prefixes may span several buckets, each with its own earliest occurrence.
    row_number = F.row_number().over(
        Window.partitionBy("border").orderBy("doc_id", "start")
    )
    boundary_rows = scan_results.filter(col("border").isNotNull()).withColumn(
        "border", row_number
    )
    duplicates = scan_results.filter(col("border").isNull()).union(
        boundary_rows.filter("border > 1")
    )
    return duplicates.select("doc_id", "start", lit(1).alias("length"))


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the spans' text into blocks, keeping each candidate window within one block."""
    text = bytearray()
    target_mask = bytearray()
    origins = []
    for document in (row for batch in batches for row in batch.to_pylist()):
        copied_end = 0
        for span_start, span_end in _edges_to_intervals(document["edges"]):
            for start in range(span_start, span_end, block_bytes):
                n_windows = min(span_end - start, block_bytes)
                # Some of these bytes may already have been copied for the previous span's last window.
                write_offset = len(text) - max(copied_end - start, 0)
                copied_end = start + n_windows + width - 1
                text[write_offset:] = document["text"][start:copied_end]
                target_mask[write_offset:] = b"\1" * n_windows + b"\0" * (width - 1)
                origins.append((document["doc_id"], start, n_windows))
                if len(text) >= block_bytes:
                    yield _build_block(text, target_mask, origins)
                    text = bytearray()
                    target_mask = bytearray()
                    origins = []
                    copied_end = 0
    if origins:
        yield _build_block(text, target_mask, origins)


def _build_block(
    text: bytes, target_mask: bytes, origins: list[tuple[int, int, int]]
) -> pa.RecordBatch:
    columns = encode_block(text, np.frombuffer(target_mask, bool))
    return pa.RecordBatch.from_pylist(
        [columns | {"origins": pack_ints(np.array(origins).T.ravel())}]
    )


def _suffix_metadata(block: dict, width: int) -> Columns:
    """Return each target suffix's document id, start offset and hash of its first ``width`` bytes."""
    doc_ids, starts, counts = unpack_ints(block["origins"]).reshape(3, -1)
    prefix_hashes = window_hashes(decode_block(block), width)[
        np.flatnonzero(unpack_ints(block["wanted"]))
    ]
    starts = np.repeat(starts - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        len(prefix_hashes)
    )
    return [np.repeat(doc_ids, counts), starts, prefix_hashes.view(np.int64)]


def _compare_adjacent_suffixes(suffixes: Columns) -> pa.Table:
    """Return a sorted bucket's duplicates, plus the earliest suffix of its first and last runs."""
    doc_ids, starts, prefix_hashes = suffixes
    is_run_start = run_start_mask(prefix_hashes)
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)
    in_first_document = doc_ids == np.minimum.reduceat(doc_ids, run_starts)[run_ids]
    first_start = np.minimum.reduceat(
        np.where(in_first_document, starts, 2**32), run_starts
    )[run_ids]
    is_duplicate = ~in_first_document | (starts > first_start)
    output_mask = is_duplicate | (run_ids == 0) | (run_ids == run_ids[-1])
    boundary_hashes = pa.array(
        prefix_hashes[output_mask], mask=is_duplicate[output_mask]
    )
    return pa.table(
        {
            "doc_id": doc_ids[output_mask],
            "start": starts[output_mask],
            "border": boundary_hashes,
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = batch["text"].to_pylist()
    edges_per_doc = [edges or [] for edges in batch["edges"].to_pylist()]
    deduplicated_texts = [
        b"".join(
            text[start:end]
            for start, end in _edges_to_intervals([0, *edges, len(text)])
        )
        for text, edges in zip(texts, edges_per_doc, strict=True)
    ]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "removed": pa.array(
                list(map(_edges_to_intervals, edges_per_doc)),
                pa.list_(pa.list_(pa.int64())),
            ),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each step instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
