import hashlib

import pytest

import corpus_pipeline
from reelstats.session import create_local_df
from tests.llm.corpora import make_corpus_df, make_random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    make_corpus_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_local_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(
    spark, tmp_path, merging_encoder
):
    clean_docs = {
        doc_id: f"{make_random_text(doc_id, 40)}\n{make_random_text(1000 + doc_id, 40)}"
        for doc_id in range(200)
    }
    clean_docs[199], benchmark_item = make_random_text(199, 60_000), make_random_text(
        5000, 20
    )
    low_quality_docs = {
        doc_id: make_random_text(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    injected_docs = {
        300: f"{make_random_text(300, 40)}\n{make_random_text(1005, 40)}",
        301: f"{clean_docs[199]} again",
        302: f"{make_random_text(302, 40)} {benchmark_item}",
        303: clean_docs[7],
        304: None,
        305: "",
    }
    texts = [
        *clean_docs.items(),
        *low_quality_docs.items(),
        *injected_docs.items(),
        (3, clean_docs[3]),
    ]
    labels = [(doc_id, 1) for doc_id in range(120)] + [(None, 1), (200, None), (201, 0)]
    data_dir = write_tables(spark, tmp_path, texts, labels, [benchmark_item, None])

    actual = corpus_pipeline.run(spark, data_dir).collect()
    assert sum(row.n_tokens == 0 for row in actual) == 1
    assert sorted(
        (row.doc_id, row.ids, row.decoded_sha256) for row in actual if row.ids
    ) == [
        (doc_id, merging_encoder(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in (clean_docs | {300: make_random_text(300, 40)}).items()
    ]


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_tables(spark, tmp_path, name, step):
    data_dir = write_tables(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = step(spark, docs_df, data_dir)
    assert result_df.collect() == []
    assert name == corpus_pipeline.STAGES[-1][0] or result_df.dtypes == docs_df.dtypes
