import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad

from reelstats.functions.draws import random_long
from reelstats.llm import queries, sharding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    read_document_texts,
)
from tests.support import get_executed_plan

SHARD_SIZE_LIMIT = 2000


def reference_shards(items, prefix=""):
    """Recursively split (hash bits, size) pairs by prefix and yield each hash's shard columns."""
    total_bytes = sum(size for _, size in items)
    if total_bytes <= SHARD_SIZE_LIMIT or len({bits for bits, _ in items}) == 1:
        for bits, _ in items:
            yield bits, (
                int(f"1{prefix}", 2),
                len(prefix),
                total_bytes,
                total_bytes > SHARD_SIZE_LIMIT,
            )
        return
    for child_prefix in (prefix + "0", prefix + "1"):
        yield from reference_shards(
            [item for item in items if item[0].startswith(child_prefix)], child_prefix
        )


def test_splits_only_oversized_buckets(spark, tmp_path):
    sizes = random.Random(1).choices([5, 40, 900], [20, 5, 1], k=600)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "é" * 100_000,
                "x" * SHARD_SIZE_LIMIT,
                *("y" * size for size in sizes),
            ]
        )
    ]
    rows += [(None, "no id")] * 3 + [(-1, "repeated row")] * 300
    docs_df = make_corpus_df(spark, rows)
    directory = sharding.build_directory(docs_df, SHARD_SIZE_LIMIT)
    assigned_df = directory.assign(docs_df)
    assert len(directory.pages) > 1 and "Python" not in get_executed_plan(assigned_df)
    assert_extra_columns_preserved(assigned_df, replaced=["shard_id"])

    hash_bits = lpad(F.bin(random_long("shard", ["doc_id"])), 64, "0")
    written_df = sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    actual = written_df.select(
        hash_bits, sharding.text_bytes(), *sharding.SHARD_COLUMNS, "doc_id"
    ).collect()
    expected = dict(reference_shards([row[:2] for row in actual]))
    assert len(actual) == len(rows) and all(
        row[2:6] == expected[row[0]] for row in actual
    )
    assert {row.doc_id for row in actual if row.oversized} == {-1, len(EDGE_CASE_TEXTS)}
    files = list(tmp_path.glob("shards/shard_id=*/*.parquet"))
    assert len(files) == len({row.shard_id for row in actual})


def test_composite_key_splits_rows_with_duplicate_ids(spark):
    docs_df = make_corpus_df(spark, [(7, f"text {i:04}") for i in range(1000)])
    actual = sharding.assign_shards(
        docs_df, SHARD_SIZE_LIMIT, key=["doc_id", "text"]
    ).collect()
    assert (
        len(actual) == 1000
        and max(row.shard_bytes for row in actual) <= SHARD_SIZE_LIMIT
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assigned_df = sharding.assign_shards(make_corpus_df(spark, []))
    assert sharding.write_shards(assigned_df, str(tmp_path / "shards")).collect() == []


def test_query_writes_each_document_exactly_once(spark, small_dir):
    sizes = {
        doc_id: len(text.encode())
        for doc_id, text in read_document_texts(small_dir).items()
    }
    assert sorted(queries.document_shards(spark, small_dir).collect()) == [
        (doc_id, sizes[doc_id], 1, 0, sum(sizes.values()), False)
        for doc_id in sorted(sizes)
    ]
