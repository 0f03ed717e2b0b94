"""Shards of bounded size by extendible hashing (Fagin et al. 1979), with built-in functions only.

A shard holds the rows whose key's hash starts with the shard's prefix. There is one bucket at
first, and a bucket over the byte limit splits on the next bit. Adding rows thus moves only rows of
buckets that overflow, and a key's shard can be found from the directory alone.

A bucket is numbered by its prefix with a 1 in front: the first is 1, and ``n`` splits into ``2n``
and ``2n + 1``. Splits are decided on byte totals per slot, several bits per pass, so no text moves
until the shards are written.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from reelstats.functions.draws import random_long
from reelstats.llm.corpus import size_aware_join, unique_column_name
from reelstats.operators.joins import join_lookup
from reelstats.scratch import scratch_table, staging_area

SHARD_BYTES = 32 * 2**20
HASH_BITS = 62
# A pass looks this many bits beyond the depth at which buckets would fit on average.
EXTRA_BITS = 3
SHARD_COLUMNS = ("shard_id", "local_depth", "shard_bytes", "oversized")


@dataclass(frozen=True)
class ShardDirectory:
    """Maps hash prefixes to shards.

    Each page is a stored table, indexed by the ``slot`` that the first ``depth`` bits select. All
    slots that start with a shard's prefix point to it. Slots that one page leaves out are on a
    deeper page, so a few deep buckets do not double the whole directory.
    """

    key: Sequence[str]
    pages: dict[int, DataFrame]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMNS`` to rows that have the key, replacing columns of those names.

        They are null for a new key whose slot held no row when the directory was built.
        """
        working, found = [], []
        for depth, page in self.pages.items():
            slot, shard = (
                unique_column_name(rows, f"{name}_{depth}")
                for name in ("slot", "shard")
            )
            rows = rows.withColumn(slot, _bucket_at_depth(_hash_path(self.key), depth))
            rows = size_aware_join(rows, page.toDF(slot, shard), slot, "left")
            working += [slot, shard]
            found.append(shard)
        columns = {name: coalesce(*found)[name] for name in SHARD_COLUMNS}
        return rows.withColumns(columns).drop(*working)


def text_bytes() -> Column:
    """The size that counts against a shard's limit: the text's UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of text, or a single key.

    Repeated rows all count, and null is a key like any other. Rows of one key cannot be parted:
    if they alone exceed the limit, they get a shard of their own that is marked ``oversized``.
    Where many rows share an id, add ``text`` to the key. An empty table has no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pages, depth = {}, 0
    with staging_area(documents.sparkSession) as stage:
        rows = stage(documents.select(_hash_path(key).alias("path"), text_bytes()))
        largest = rows.agg(F.sum("n_bytes")).first()[0] or 0
        while largest is not None:
            more = math.ceil(math.log2(max(largest / max_bytes, 1))) + EXTRA_BITS
            top, depth = depth, min(depth + more, HASH_BITS)
            rows = rows.withColumn("slot", _bucket_at_depth(col("path"), depth))
            slots = scratch_table(_split(rows, top, depth, max_bytes))
            pages[depth] = slots.filter(col("shard").isNotNull()).select(
                "slot", "shard"
            )

            too_large = slots.filter(col("shard").isNull())
            largest = too_large.agg(F.max("n_bytes")).first()[0]
            if largest is not None:
                rows = stage(
                    size_aware_join(rows, too_large.select("slot"), "slot", "semi")
                )
    return ShardDirectory(tuple(key), pages)


def assign_shards(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Every row with its shard's ``SHARD_COLUMNS``; see :func:`build_directory`."""
    return build_directory(documents, max_bytes, key).assign(documents)


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file, in ``shard_id=<n>`` of a new folder; read them back."""
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)


def _hash_path(key: Sequence[str]) -> Column:
    """The deepest bucket that a row could be in: its hash, with a 1 in front."""
    return shiftrightunsigned(random_long("shard", key), 64 - HASH_BITS) + 2**HASH_BITS


def _bucket_at_depth(path: Column, depth: int) -> Column:
    return shiftright(path, HASH_BITS - depth)


def _split(rows: DataFrame, top: int, depth: int, max_bytes: int) -> DataFrame:
    """Per slot, the shallowest bucket from depth ``top`` on that need not or cannot be split."""
    slots = rows.groupBy("slot").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("path").alias("low"),
        F.max("path").alias("high"),
    )
    enclosing = [
        struct(
            shiftright("slot", depth - level).alias("shard_id"),
            lit(level).alias("local_depth"),
        )
        for level in range(top, depth + 1)
    ]
    nested = slots.select("*", inline(array(*enclosing)))
    one_key = F.min("low") == F.max("high")
    final = (
        nested.groupBy("shard_id")
        .agg(F.sum("n_bytes").alias("shard_bytes"), one_key.alias("one_key"))
        .withColumn("oversized", col("shard_bytes") > max_bytes)
        .filter("one_key OR NOT oversized")
    )
    shard = when(col("oversized").isNotNull(), struct(*SHARD_COLUMNS))
    joined = join_lookup(nested, final, "shard_id", "left")
    return joined.groupBy("slot", "n_bytes").agg(F.min(shard).alias("shard"))
