"""Sharded binary storage for token ids, with random access by document.

Each document is compressed independently, so it can be read with a single seek. Short documents
have too little context to compress well; a shared Zstandard dictionary compensates for this.

Directory layout::

    dictionary.zstd     the dictionary; empty if there was too little data to train one
    shards/*.ids        documents in ascending id order, within and across shards
    manifest/           Parquet, one row per shard: file, id range, counts and first token offset

A shard contains one checksummed frame per document, one ``INDEX_ENTRY_DTYPE`` record per document,
and a footer (``FOOTER_FORMAT``). Each frame decompresses to little-endian unsigned token ids.

Every task attempt writes to a unique file name, and only shards listed in the manifest are read.
The manifest is committed last, so executor failures and task retries leave at worst orphan files.
"""

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reelstats.llm.batches import (
    lengths_to_offsets,
    build_binary_array,
    build_list_array,
    flatten_list_array,
    limit_batch_size,
    map_batches,
)
from reelstats.llm.corpus import sample_by_key_hash, doc_id, utf8_text
from reelstats.llm.token_ids import TextEncoder
from reelstats.operators.evaluation import with_copy_numbers
from reelstats.scratch import staging_area
from reelstats.session import get_target_parallelism
from reelstats.sources.files import exists, get_fs_and_path, qualify_path

MAGIC = b"TOKENID1"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
# The dictionary's SHA-256, the number of documents, the bytes per id, and MAGIC.
FOOTER_FORMAT = "<32sQB8s"

DOCUMENTS_PER_SHARD = 100_000
DICTIONARY_BYTES = 110 * 2**10
SAMPLE_DOCUMENTS = 4096
# The dictionary is intended for short documents, so longer ones are excluded from training.
SHORT_DOCUMENT_TOKENS = 4096
TOKENS_PER_READ = 2**20

_MANIFEST_SCHEMA = "shard long, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"


def write_token_store(
    documents: DataFrame,
    path: str,
    encode: TextEncoder | None = None,
    id_bytes: int = 4,
    shard_documents: int = DOCUMENTS_PER_SHARD,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Write the ``ids`` column, or ``text`` tokenized by ``encode``, to the new directory ``path``.

    Each token id takes ``id_bytes`` (2 or 4) before compression; overflow raises an error. The
    dictionary is trained on at most ``sample_documents`` documents. Null arrays and texts are
    treated as empty. Rows with the same ``doc_id`` are all stored, ordered by content hash, and
    may span multiple shards. Rows with a null ``doc_id`` cannot be looked up and are dropped.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    limit_batch_size(spark)
    uri = _resolve_uri(spark, path)
    id_dtype = np.dtype(f"<u{id_bytes}")
    content_column = utf8_text() if encode else col("ids")
    documents = documents.filter(col("doc_id").isNotNull()).select(
        doc_id(), content_column
    )

    def serialize(batch: pa.RecordBatch) -> list[np.ndarray]:
        flat_ids, offsets = flatten_list_array(
            encode(batch["text"]) if encode else batch["ids"]
        )
        return np.split(
            flat_ids.cast(pa.from_numpy_dtype(id_dtype)).to_numpy(), offsets[1:-1]
        )

    sample = sample_by_key_hash(documents, "doc_id", sample_documents, "dictionary")
    dictionary = _train_dictionary(sample, serialize)
    file_system, store_dir = FileSystem.from_uri(uri)
    file_system.create_dir(f"{store_dir}/shards")
    with file_system.open_output_stream(
        f"{store_dir}/dictionary.zstd", compression=None
    ) as file:
        file.write(dictionary)

    # Tokenize after sorting, because range partitioning reads its input twice to choose the bounds.
    shards = _range_partition_by_id(documents, shard_documents).mapInArrow(
        lambda batches: _write_shard(batches, serialize, uri, dictionary),
        _MANIFEST_SCHEMA,
    )
    with staging_area(spark) as stage:
        # An unpartitioned window is fine here: there is only one row per shard.
        token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        stage(shards).withColumn("start", token_offset).write.parquet(
            f"{path}/manifest"
        )


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only those documents' frames are read; unknown ids are ignored. With
    ``packed``, ``ids`` is binary: little-endian unsigned 32-bit integers. Reading fails if a frame
    is corrupt or the dictionary differs from the one a shard was written with.
    """
    uri = _resolve_uri(spark, path)
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_shards(batch: pa.RecordBatch):
        for shard in batch.to_pylist():
            first_id = shard["first_doc_id"]
            last_id = shard["last_doc_id"]
            if (
                requested_ids is None
                or ((first_id <= requested_ids) & (requested_ids <= last_id)).any()
            ):
                yield from _read_shard(
                    uri, shard["file"], shard["start"], requested_ids, packed
                )

    manifest = spark.read.parquet(f"{path}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartition(get_target_parallelism(spark)), read_shards, schema
    )


def _resolve_uri(spark: SparkSession, path: str) -> str:
    return get_fs_and_path(spark, qualify_path(spark, path))[1].toUri().toASCIIString()


def _range_partition_by_id(documents: DataFrame, shard_documents: int) -> DataFrame:
    """Range-partition and sort by ``doc_id``, with up to about ``shard_documents`` per partition."""
    n_rows, max_rows_per_id = (
        documents.groupBy("doc_id").count().agg(F.sum("count"), F.max("count")).first()
    )
    columns = documents.columns
    sort_keys = ["doc_id", xxhash64(*documents.columns)]
    if (max_rows_per_id or 0) > shard_documents:
        # Identical rows may fill several shards, so add a copy number as a tiebreaker.
        documents = with_copy_numbers(documents)
        sort_keys = [*sort_keys, "copy_no"]
    n_shards = max(
        get_target_parallelism(documents.sparkSession),
        -(-(n_rows or 0) // shard_documents),
    )
    return documents.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        sort_keys
    )[columns]


def _train_dictionary(sample: DataFrame, serialize: Callable) -> bytes:
    def serialize_short_documents(batch: pa.RecordBatch):
        token_arrays = serialize(batch)
        rows = pa.record_batch(
            {"doc_id": batch["doc_id"], "data": list(map(bytes, token_arrays))}
        )
        yield rows.filter(
            [0 < len(ids) <= SHORT_DOCUMENT_TOKENS for ids in token_arrays]
        )

    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    serialized = map_batches(
        repartitioned, serialize_short_documents, "doc_id long, data binary"
    )
    samples = [data for _, data in sorted(serialized.collect())]
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    try:
        return zstandard.train_dictionary(
            dictionary_size, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, in which case a dictionary would not help anyway.
        return b""


def _zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_shard(
    batches: Iterator[pa.RecordBatch], serialize: Callable, uri: str, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition to a shard file and yield its manifest row."""
    first_batch = next((batch for batch in batches if batch.num_rows), None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        dict_data=_zstd_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    shard_id = TaskContext.get().partitionId()
    name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.ids"
    file_system, store_dir = FileSystem.from_uri(uri)
    index_chunks, file_offset = [], 0
    with file_system.open_output_stream(f"{store_dir}/{name}") as file:
        for batch in chain([first_batch], batches):
            token_arrays = serialize(batch)
            frames = [compressor.compress(ids.tobytes()) for ids in token_arrays]
            entries = np.empty(len(frames), INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["n_tokens"] = batch["doc_id"].to_numpy(), list(
                map(len, token_arrays)
            )
            entries["size"] = list(map(len, frames))
            entries["offset"] = file_offset + lengths_to_offsets(entries["size"])[:-1]
            file_offset += file.write(b"".join(frames))
            index_chunks.append(entries)
        index = np.concatenate(index_chunks)
        digest = hashlib.sha256(dictionary).digest()
        file.write(index.tobytes())
        file.write(
            struct.pack(
                FOOTER_FORMAT, digest, len(index), token_arrays[0].itemsize, MAGIC
            )
        )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "file": [name],
            "first_doc_id": [int(index["doc_id"][0])],
            "last_doc_id": [int(index["doc_id"][-1])],
            "n_documents": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
        }
    )


def _read_shard(
    uri: str,
    name: str,
    shard_start: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    file_system, store_dir = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{store_dir}/dictionary.zstd") as file:
        dictionary = file.read()
    with file_system.open_input_file(f"{store_dir}/{name}") as file:
        index, id_dtype = _read_index(file, name, dictionary)
        decompress = zstandard.ZstdDecompressor(_zstd_dictionary(dictionary)).decompress
        token_offsets = shard_start + lengths_to_offsets(index["n_tokens"])[:-1]
        for rows in _plan_reads(index, token_offsets, requested_ids):
            entries = index[rows]
            frame_offsets = lengths_to_offsets(entries["size"])
            data = file.read_at(frame_offsets[-1], entries["offset"][0])
            data = b"".join(
                decompress(data[start:end])
                for start, end in zip(frame_offsets, frame_offsets[1:])
            )
            ids, offsets = np.frombuffer(data, id_dtype).astype(
                "<i4"
            ), lengths_to_offsets(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"].copy(),
                    "start": token_offsets[rows],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        build_binary_array(ids, 4 * offsets)
                        if packed
                        else build_list_array(ids, offsets)
                    ),
                }
            )


def _read_index(
    file: pa.NativeFile, name: str, dictionary: bytes
) -> tuple[np.ndarray, np.dtype]:
    footer_size = struct.calcsize(FOOTER_FORMAT)
    footer_offset = file.size() - footer_size
    digest, n_documents, id_bytes, magic = struct.unpack(
        FOOTER_FORMAT, file.read_at(footer_size, footer_offset)
    )
    if magic != MAGIC:
        raise ValueError(f"{name} is not a complete token shard")
    if digest != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{name} was written with another dictionary")
    index_size = n_documents * INDEX_ENTRY_DTYPE.itemsize
    index = np.frombuffer(
        file.read_at(index_size, footer_offset - index_size), INDEX_ENTRY_DTYPE
    )
    return index, np.dtype(f"<u{id_bytes}")


def _plan_reads(
    index: np.ndarray, token_offsets: np.ndarray, requested_ids: np.ndarray | None
) -> list[np.ndarray]:
    """Group the requested index rows into contiguous ranges small enough for a single read."""
    rows = np.arange(len(index))
    if requested_ids is not None:
        rows = rows[np.isin(index["doc_id"], requested_ids)]
    split_mask = (np.diff(rows) > 1) | (
        np.diff(token_offsets[rows] // TOKENS_PER_READ) > 0
    )
    return np.split(rows, np.flatnonzero(split_mask) + 1) if len(rows) else []
