"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelstats.llm.batches import map_batches
from reelstats.llm.components import connected_components
from reelstats.llm.corpus import (
    doc_id,
    size_aware_join,
    deduplicate_by_doc_id,
    utf8_text,
    exclude_ids,
)
from reelstats.llm.pivot_tables import TILE_ROWS, link_similar_fingerprints
from reelstats.operators.joins import join_lookup
from reelstats.scratch import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a SimHash: the bitwise majority of all shingles' XXH64 hashes, including duplicates.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(words) - width + 1))


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (a signed 64-bit integer) for every row."""

    def fingerprint_batch(batch: pa.RecordBatch):
        values = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        signed = np.array(values, np.uint64).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": signed})

    texts = documents.select(doc_id(), utf8_text())
    return map_batches(texts, fingerprint_batch, "doc_id long, fingerprint long")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    The search is exact: all fingerprints within Hamming distance ``max_distance`` are connected.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. Ids must be unique.
    A row with a null id creates no edges; it gets the component of an equal fingerprint, or null.
    """
    staged = scratch_table(fingerprints.select(doc_id(), "fingerprint"))
    non_null = staged.filter(col("doc_id").isNotNull() & col("fingerprint").isNotNull())
    nodes = scratch_table(
        non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        link_similar_fingerprints(nodes, max_distance, tile_rows)
    )
    groups = size_aware_join(nodes, components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    joined = join_lookup(staged, groups, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Null, empty and blank texts have fingerprint zero and are matched like any other text. Rows are
    deduplicated by id, keeping the text that sorts last.
    """
    texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    return group_fingerprints(fingerprint_documents(texts, shingle_words), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document per group and all rows with null ids, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    groups = group_fingerprints(
        fingerprint_documents(documents, shingle_words), max_distance
    )
    duplicate_ids = scratch_table(
        groups.filter("doc_id > component_id").select("doc_id")
    )
    return exclude_ids(documents, duplicate_ids, doc_id())
