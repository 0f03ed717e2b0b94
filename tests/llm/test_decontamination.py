import random

import duckdb
import pytest

from reelstats.llm import corpus as shared_steps
from reelstats.llm import queries, queries_sql
from reelstats.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    make_random_text,
)
from tests.support import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_detects_contained_items_of_any_length(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(shared_steps, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    items = [make_random_text(size, size) for size in (5, 9, 14, 20, 21, 36, 54, 300)]
    items += [
        f"which of the following is true {make_random_text(-seed, 12)}"
        for seed in range(400, 420)
    ]
    texts = []
    for item in items:
        item_shingles = sorted(shingles(item))
        for num_missing in (0, len(item_shingles) // 5, len(item_shingles) // 5 + 1):
            sampled = [
                " ".join(words)
                for words in rng.sample(item_shingles, len(item_shingles) - num_missing)
            ]
            texts.append(f" {make_random_text(1000 + len(texts), 3)} ".join(sampled))
    texts.append(
        f"{make_random_text(998, 50_000)} {items[1]} {make_random_text(999, 50_000)}"
    )

    containment_scores = [
        (doc_id, item_id, len(doc_shingles & shingles(item)) / len(shingles(item)))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item in enumerate(items)
    ]
    assert any(score == 0.8 for _, _, score in containment_scores)
    matches_df = find_contamination(
        make_corpus_df(spark, enumerate(texts)),
        make_corpus_df(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert_same_rows(
        matches_df.collect(), [row for row in containment_scores if row[2] >= 0.8]
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = make_random_text(1, 20)
    items = [
        (1, item),
        (1, item),
        (None, make_random_text(2, 9)),
        (3, None),
        (4, "?!"),
        (5, "plain text"),
    ]
    *edge_case_rows, short_item_row = enumerate(EDGE_CASE_TEXTS)
    clean_rows = [*edge_case_rows, (3, "x"), (8, "<|endoftext|> is plain old text")]
    reformatted = item.upper().replace(" ", ",\n")
    contaminated_rows = [
        (20, reformatted),
        (20, reformatted),
        (None, make_random_text(2, 30)),
        (21, "Plain text."),
    ]
    contaminated_rows.append(short_item_row)
    result_df = decontaminate(
        make_corpus_df(spark, clean_rows + contaminated_rows),
        make_corpus_df(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(result_df.select("doc_id", "text").collect(), clean_rows)
    assert_extra_columns_preserved(result_df)


def test_detects_short_items_inside_longer_documents(spark):
    items = [
        "one",
        "two three",
        "four five six",
        "Three, four five six",
        "two three four five six",
    ]
    texts = [
        "one two three four five six",
        "three two someone five six",
        "so two three",
        "one",
    ]
    docs_df = make_corpus_df(spark, enumerate(texts))
    benchmark_df = make_corpus_df(spark, enumerate(items), ITEMS_SCHEMA)
    expected = [*((0, item_id, 1.0) for item_id in range(5)), (2, 1, 1.0), (3, 0, 1.0)]
    assert_same_rows(find_contamination(docs_df, benchmark_df).collect(), expected)

    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        connection.register(
            "benchmark", benchmark_df.select("item_id", "text").toArrow()
        )
        assert_same_rows(
            connection.sql(queries_sql.BENCHMARK_LEAKS).fetchall(), expected
        )


def test_empty_tables_produce_no_matches(spark):
    rows = [(1, make_random_text(1, 9))]
    assert (
        decontaminate(
            make_corpus_df(spark, rows), make_corpus_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_corpus_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.benchmark_leaks(spark, small_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, small_dir, queries_sql.BENCHMARK_LEAKS)
