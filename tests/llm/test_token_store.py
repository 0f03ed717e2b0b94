import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from reelstats.llm import queries
from reelstats.llm.token_ids import build_text_encoder
from reelstats.llm.token_store import read_token_store, write_token_store
from reelstats.llm.vocabulary import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from reelstats.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    read_document_texts,
)

TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"
SHORT_TOKEN_ROWS = [
    (doc_id, [doc_id, *range(70_000 + doc_id % 7, 70_400, 5)]) for doc_id in range(600)
]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def add_token_offsets(rows):
    rows = sorted(rows)
    start_offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(rows, start_offsets)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("with space") / "store"
    write_token_store(
        create_local_df(spark, SHORT_TOKEN_ROWS[::-1], TOKEN_IDS_SCHEMA), str(path)
    )
    return path


def test_reads_all_documents_or_selected_ids(spark, store):
    expected = add_token_offsets(SHORT_TOKEN_ROWS)
    assert sorted(read_token_store(spark, str(store)).collect()) == expected
    selected_df = read_token_store(spark, str(store), [599, 3, 4, 6, 10**9])
    assert sorted(selected_df.collect()) == [
        expected[doc_id] for doc_id in (3, 4, 6, 599)
    ]


def test_dictionary_improves_compression_of_short_documents(store):
    baseline_bytes = sum(
        len(zstandard.compress(struct.pack(f"<{len(ids)}I", *ids)))
        for _, ids in SHORT_TOKEN_ROWS
    )
    files = [store / "dictionary.zstd", *store.glob("shards/*.ids")]
    assert (
        len(files) > 2
        and sum(file.stat().st_size for file in files) < 0.6 * baseline_bytes
    )


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(create_local_df(spark, [], TOKEN_IDS_SCHEMA), str(store))


def test_edge_case_rows_round_trip_and_dictionary_mismatch_raises(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 100_000)]
    rows = [*enumerate(texts, -2), (1, "x")]
    path = str(tmp_path / "store")
    encode = build_text_encoder(
        spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2
    )
    write_token_store(
        make_corpus_df(spark, [*rows, (None, "no id")]), path, encode, id_bytes=2
    )
    expected = reference_token_ids(BYTE_LEVEL_TOKENIZER, [text for _, text in rows])
    assert sorted(read_token_store(spark, path).collect()) == add_token_offsets(
        (doc_id, [*ids, 2]) for (doc_id, _), ids in zip(rows, expected)
    )

    (tmp_path / "store" / "dictionary.zstd").write_bytes(b"made up to differ")
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, path).collect()


def test_skewed_doc_id_is_split_across_shards_in_deterministic_order(spark, tmp_path):
    rows = [
        *SHORT_TOKEN_ROWS[:200],
        *[(7, [1, 2, 3])] * 400,
        *((7, [token_id]) for token_id in range(200)),
    ]
    results = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        path = str(tmp_path / name)
        write_token_store(
            create_local_df(spark, input_rows, TOKEN_IDS_SCHEMA),
            path,
            shard_documents=80,
        )
        shard_sizes = (
            spark.read.parquet(f"{path}/manifest").select("n_documents").collect()
        )
        assert max(shard_sizes)[0] <= 160
        results.append(sorted(read_token_store(spark, path).collect()))

    assert results[0] == results[1]
    assert sorted((row.doc_id, row.ids) for row in results[0]) == sorted(rows)
    end_offsets = accumulate(row.n_tokens for row in results[0])
    assert [row.start + row.n_tokens for row in results[0]] == list(end_offsets)
    assert read_token_store(spark, path, [7]).count() == 601


def test_out_of_range_token_id_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="not in range"):
        df = create_local_df(spark, [(1, None), (2, [70_000])], TOKEN_IDS_SCHEMA)
        write_token_store(df, str(tmp_path / "store"), id_bytes=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        create_local_df(spark, [], TOKEN_IDS_SCHEMA), str(tmp_path / "store")
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_normalizing_tokenizer_encodes_full_texts(spark):
    name = "word_bpe_49k.json"
    actual = build_text_encoder(spark, get_tokenizer_path(name))(
        pa.array(EDGE_CASE_TEXTS[1:], pa.binary())
    )
    assert actual.to_pylist() == reference_token_ids(name, EDGE_CASE_TEXTS[1:])


def test_stored_token_ids_query_returns_offsets_and_checksums(spark, small_dir):
    texts = read_document_texts(small_dir)
    ids_with_eos = [
        [*ids, 2] for ids in reference_token_ids(BYTE_LEVEL_TOKENIZER, texts.values())
    ]
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == [
        (doc_id, start, count, zlib.crc32(struct.pack(f"<{count}I", *ids)))
        for doc_id, start, count, ids in add_token_offsets(zip(texts, ids_with_eos))
    ]
