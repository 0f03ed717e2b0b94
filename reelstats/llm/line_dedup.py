"""Line-level deduplication: remove blocks shared with earlier documents, by pairwise alignment.

Candidate pairs come from an inverted index whose keys are hashes of lines too long to repeat by
chance. Shorter lines are hashed together with their neighbours. Each document in a key's posting
list is paired with the first document and with the previous one, which is likely its closest
revision. Only while lines of that key remain unmatched does the lookback window grow, until they
are matched or the posting list is exhausted. This finds every line in a long block of any pair,
while a group of exact duplicates needs only two pairs per document.

Each pair is aligned by patience diff on line hashes. Texts are shuffled only once, to be rewritten.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.llm.batches import map_batches
from reelstats.llm.corpus import (
    doc_id,
    size_aware_join,
    deduplicate_by_doc_id,
    unique_column_name,
    utf8_text,
)
from reelstats.llm.patience import find_common_blocks
from reelstats.operators.joins import join_lookup
from reelstats.scratch import scratch_table, staging_area

MIN_BLOCK_BYTES = 50
# The lookback window over a key's posting list grows by this factor on each pass.
WINDOW_GROWTH_FACTOR = 16

_LINE_INDEX_SCHEMA = (
    "doc_id long, lines array<long>, sizes array<int>, keys array<long>"
)
_POSTING_SCHEMA = "doc_id long, key long, place long"
_BLOCK_SCHEMA = (
    "doc_id long, first_line int, n_lines int, source_id long, source_line int"
)


def find_repeated_blocks(
    documents: DataFrame, min_block_bytes: int = MIN_BLOCK_BYTES
) -> DataFrame:
    """Find blocks of lines that align with a document with a smaller id. Ids must be unique.

    Returns ``doc_id``, ``first_line`` (zero-based), ``n_lines``, and the location of the match:
    ``source_id`` and ``source_line``. Lines are split on line feeds and stripped of surrounding
    whitespace before comparison. Blocks may overlap; a block found in several documents is
    attributed to the earliest one.

    Two documents are paired only if they share a block of at least ``min_block_bytes`` after
    stripping, or their whole texts match. Aligned pairs also yield shorter non-blank blocks.
    """
    if min_block_bytes < 1:
        raise ValueError("min_block_bytes must be positive")
    texts = documents.where(col("doc_id").isNotNull()).select(doc_id(), utf8_text())
    with staging_area(documents.sparkSession) as stage:
        line_indexes = stage(
            _map_rows(
                texts,
                lambda row: [_build_line_index(row, min_block_bytes)],
                _LINE_INDEX_SCHEMA,
            )
        )
        postings = stage(_build_postings(line_indexes, stage))

        def align_pairs(pairs: DataFrame) -> DataFrame:
            return stage(
                _blocks(stage(pairs.distinct()), line_indexes, min_block_bytes)
            )

        pending, lookback = postings.where("place > 0"), 1
        blocks = align_pairs(
            _build_candidate_pairs(pending, postings, 1, lookback).union(
                pending.select("doc_id", "first")
            )
        )
        while True:
            with_candidates = pending.where(col("place") > lookback + 1)
            pending = stage(
                _filter_uncovered_postings(
                    with_candidates, line_indexes, blocks, min_block_bytes
                )
            )
            if pending.isEmpty():
                break
            blocks = blocks.union(
                align_pairs(
                    _build_candidate_pairs(
                        pending, postings, lookback + 1, lookback * WINDOW_GROWTH_FACTOR
                    )
                )
            )
            lookback *= WINDOW_GROWTH_FACTOR

        block_cols = ["doc_id", "first_line", "n_lines"]
        earliest = F.min(struct("source_id", "source_line")).alias("source")
        return scratch_table(
            blocks.groupBy(block_cols).agg(earliest).select(*block_cols, "source.*")
        )


def remove_repeated_lines(
    documents: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    count_column: str | None = None,
) -> DataFrame:
    """Remove the blocks found by :func:`find_repeated_blocks` from ``text``, keeping all columns.

    A line is always kept in the first document that contains it. Repeats within a document and
    moved blocks are also kept, unless they align with an earlier document. An exact duplicate's
    text becomes empty; null texts and rows with a null id are unchanged. Rows are deduplicated by
    id, keeping the greatest text. If given, ``count_column`` is added or replaced with the number
    of lines removed.
    """
    documents = deduplicate_by_doc_id(documents)
    blocks = find_repeated_blocks(documents, min_block_bytes)
    removed_col = unique_column_name(documents, "gone")
    lines_col = unique_column_name(documents, "lines")
    line_numbers = sequence("first_line", col("first_line") + col("n_lines") - 1)
    deletions = (
        blocks.select("doc_id", explode(line_numbers).alias("line"))
        .groupBy("doc_id")
        .agg(collect_set("line").alias(removed_col))
        # Force a sort-merge join: deletions grow with the corpus, but Spark would estimate their
        # size from the much smaller blocks table.
        .hint("merge")
    )

    has_deletions = col(removed_col).isNotNull()
    kept_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(kept_indices, lambda i: get(lines_col, i)), "\n"
    )
    updates = {"text": when(has_deletions, deduped_text).otherwise(col("text"))}
    if count_column:
        updates[count_column] = when(has_deletions, size(removed_col)).otherwise(0)
    return (
        join_lookup(documents, deletions, "doc_id", "left")
        .withColumn(lines_col, when(has_deletions, split("text", "\n")))
        .withColumns(updates)
        .select(
            *(f"`{name}`" for name in dict.fromkeys([*documents.columns, *updates]))
        )
    )


def _build_postings(
    line_indexes: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build postings for shared keys, with zero-based rank by id (``place``) and ``first`` id."""
    keys = line_indexes.select("doc_id", explode("keys").alias("key"))
    key_stats = keys.groupBy("key").agg(
        count("*").alias("n"), F.min("doc_id").alias("first")
    )
    shared_keys = stage(
        join_lookup(keys, key_stats.where("n > 1").drop("n").hint("merge"), "key")
    )

    # Rank within id range partitions to avoid skew: no task gets all the postings of a hot key.
    partitioned = stage(
        shared_keys.repartitionByRange("doc_id").withColumn(
            "part", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("part")) - col(
        "count"
    )
    offsets = partitioned.groupBy("key", "part").count().withColumn("before", offset)
    local_rank = (
        row_number().over(Window.partitionBy("key", "part").orderBy("doc_id")) - 1
    )
    return partitioned.join(offsets.hint("merge"), ["key", "part"]).select(
        "doc_id", "key", (col("before") + local_rank).alias("place"), "first"
    )


def _build_candidate_pairs(
    pending: DataFrame, postings: DataFrame, min_lag: int, max_lag: int
) -> DataFrame:
    """Pair each ``pending`` row with its key's postings ``min_lag`` to ``max_lag`` ranks back."""
    ranks = sequence(greatest(col("place") - max_lag, lit(0)), col("place") - min_lag)
    sources = postings.select("key", "place", col("doc_id").alias("source_id"))
    return (
        pending.select("doc_id", "key", explode(ranks).alias("place"))
        .join(sources.hint("merge"), ["key", "place"])
        .select("doc_id", "source_id")
    )


def _blocks(
    pairs: DataFrame, line_indexes: DataFrame, min_block_bytes: int
) -> DataFrame:
    sources = (
        _filter_line_indexes(pairs, "source_id", line_indexes)
        .drop("sizes")
        .toDF("source_id", "source")
    )
    pairs = join_lookup(
        pairs, _filter_line_indexes(pairs, "doc_id", line_indexes), "doc_id"
    )
    pairs = join_lookup(pairs, sources, "source_id")
    return _map_rows(
        pairs, lambda pair: _align_pair(pair, min_block_bytes), _BLOCK_SCHEMA
    )


def _filter_uncovered_postings(
    postings: DataFrame,
    line_indexes: DataFrame,
    blocks: DataFrame,
    min_block_bytes: int,
) -> DataFrame:
    """Return the postings whose key has a line not covered by any of the document's blocks."""

    def find_uncovered(document: dict) -> list[tuple]:
        uncovered_mask = bytearray(b"\1") * len(document["lines"])
        for first_line, n_lines in document["gone"] or []:
            uncovered_mask[first_line : first_line + n_lines] = bytes(n_lines)
        spans = _key_spans(document["lines"], document["sizes"], min_block_bytes)
        keys = {key for key, start, end in spans if 1 in uncovered_mask[start:end]}
        return [
            (document["doc_id"], key, rank)
            for key, rank in document["held"]
            if key in keys
        ]

    doc_postings = postings.groupBy("doc_id").agg(
        collect_list(F.array("key", "place")).alias("held")
    )
    covered_ranges = collect_set(F.array("first_line", "n_lines")).alias("gone")
    documents = doc_postings.join(
        _filter_line_indexes(postings, "doc_id", line_indexes), "doc_id"
    ).join(blocks.groupBy("doc_id").agg(covered_ranges).hint("merge"), "doc_id", "left")
    return _map_rows(documents, find_uncovered, _POSTING_SCHEMA)


def _filter_line_indexes(
    df: DataFrame, id_col: str, line_indexes: DataFrame
) -> DataFrame:
    """Semi-join line indexes on ``id_col``, so that a pass over few documents shuffles little."""
    ids = df.select(col(id_col).alias("doc_id"))
    return size_aware_join(line_indexes.drop("keys"), ids, "doc_id", "semi").hint(
        "merge"
    )


def _map_rows(
    df: DataFrame, row_fn: Callable[[dict], list[tuple]], schema: str
) -> DataFrame:
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def convert_batch(batch: pa.RecordBatch):
        rows = [result for row in batch.to_pylist() for result in row_fn(row)]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    return map_batches(df, convert_batch, schema)


def _build_line_index(document: dict, min_block_bytes: int) -> tuple:
    """Return a document's id, line hashes, line sizes and distinct keys."""
    lines = [line.strip() for line in document["text"].split(b"\n")]
    hashes = list(map(_hash_int64, lines))
    sizes = list(map(len, lines))
    keys = {key for key, _, _ in _key_spans(hashes, sizes, min_block_bytes)}
    return document["doc_id"], hashes, sizes, list(keys)


def _key_spans(
    line_hashes: list[int], sizes: list[int], min_block_bytes: int
) -> list[tuple]:
    """Return (key, start, end) of the shortest qualifying blocks starting and ending at each line.

    These spans cover every longer block, so any alignable line falls under a key of both documents.
    The whole text is also a key, which pairs an exact duplicate directly with its original.
    """
    offsets, spans = [0, *accumulate(sizes)], set()
    for line, offset in enumerate(offsets):
        if offset + min_block_bytes <= offsets[-1]:
            spans.add((line, bisect_left(offsets, offset + min_block_bytes)))
        if offset >= min_block_bytes:
            spans.add((bisect_right(offsets, offset - min_block_bytes) - 1, line))
    if any(sizes):
        spans.add((0, len(line_hashes)))
    hashes = array("q", line_hashes)
    return [
        (_hash_int64(hashes[start:end].tobytes()), start, end) for start, end in spans
    ]


def _hash_int64(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - 2**63


def _align_pair(pair: dict, min_block_bytes: int) -> list[tuple]:
    # Weight lines by size, so that a short coincidental match cannot displace a longer passage.
    sizes = pair["sizes"]
    blocks = find_common_blocks(pair["source"], pair["lines"], sizes)
    block_sizes = [
        sum(sizes[first_line : first_line + n_lines])
        for _, first_line, n_lines in blocks
    ]
    if max(block_sizes, default=0) < min_block_bytes and sum(block_sizes) < sum(sizes):
        return []
    return [
        (pair["doc_id"], first_line, n_lines, pair["source_id"], source_line)
        for (source_line, first_line, n_lines), block_size in zip(
            blocks, block_sizes, strict=True
        )
        if block_size
    ]
