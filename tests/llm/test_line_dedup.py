import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm import queries
from reelstats.llm.line_dedup import remove_repeated_lines, find_repeated_blocks
from reelstats.llm.patience import find_common_blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    make_random_text,
    read_document_texts,
)
from tests.support import assert_same_rows, configured

A, B, C, D, E = (make_random_text(seed, 20) for seed in range(5))
ITEM_LISTS = st.lists(st.integers(0, 12), max_size=30)


def test_unique_items_anchor_the_alignment():
    # The longest common subsequence would be the three dots.
    assert find_common_blocks("...U", "U...") == [(3, 0, 1)]
    assert find_common_blocks("abcXdef", "defYabcd") == [(0, 4, 3), (4, 7, 1)]
    assert find_common_blocks("abC", "Cab", weights=[9, 1, 1]) == [(2, 0, 1)]
    assert find_common_blocks("1a..b2", "3a..b4") == [(1, 1, 4)]
    assert find_common_blocks("1..2", "3..4") == [(1, 1, 2)]


@given(ITEM_LISTS, ITEM_LISTS)
def test_blocks_are_equal_ordered_and_maximal(earlier, later):
    blocks = find_common_blocks(earlier, later)
    assert bool(blocks) == bool(set(earlier) & set(later))
    assert all(earlier[a : a + size] == later[b : b + size] for a, b, size in blocks)
    for (a, b, size), (next_a, next_b, _) in zip(blocks, blocks[1:]):
        assert a + size <= next_a and b + size <= next_b
        assert (a + size, b + size) != (next_a, next_b)


def test_removes_aligned_blocks_from_later_document(spark):
    long_doc = [f"line {i}" for i in range(30_000)]
    # (input lines, expected output lines) for each document.
    cases = [
        ([A, "short", "", B, C, A], [A, "short", "", B, C, A]),
        ([D, f"  {A}\r", "short", "", B, "new"], [D, "new"]),
        (["short", E, "new"], ["short", E, "new"]),
        (["x", B, "new", "y", E], ["x", "y"]),
        (long_doc, long_doc),
        ([*long_doc[:15_000], "changed", *long_doc[15_001:]], ["changed"]),
        (long_doc, []),
    ]
    rows = [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in enumerate(cases)]
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS, 100), (None, A), (None, A)]
    docs_df = make_corpus_df(spark, [*rows, rows[1], *unchanged_rows])
    result_df = remove_repeated_lines(docs_df, count_column="count")
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text", "count").collect(),
        [
            (doc_id, "\n".join(retained), len(lines) - len(retained))
            for doc_id, (lines, retained) in enumerate(cases)
        ]
        + [(*row, 0) for row in unchanged_rows],
    )
    assert_extra_columns_preserved(result_df, replaced=["count"])


def test_large_duplicate_group_yields_one_pair_per_document(spark):
    rows = [(doc_id, f"own {doc_id}\n{A}\n{B}") for doc_id in range(500)]
    actual = find_repeated_blocks(make_corpus_df(spark, rows)).collect()
    assert sorted(actual) == [(doc_id, 1, 2, 0, 1) for doc_id in range(1, 500)]


def run_line_dedup(spark, texts):
    result_df = remove_repeated_lines(make_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize("copies", [19, 20, 1000])
def test_empties_duplicates_when_line_order_differs_from_first_occurrence(
    spark, copies
):
    long_line = make_random_text(10, 70)
    short_line = make_random_text(11, 60)
    texts = [f"{long_line}\n{short_line}", *[f"{short_line}\n{long_line}"] * copies]
    assert run_line_dedup(spark, texts) == [texts[0], short_line, *[""] * (copies - 1)]


def test_finds_block_that_aligns_with_only_one_distant_document(spark):
    long_line = make_random_text(10, 70)
    short_line = make_random_text(11, 60)
    texts = [f"own {doc_id}\n{long_line}\n{short_line}" for doc_id in range(400)]
    expected = [texts[0], *(f"own {doc_id}" for doc_id in range(1, 400))]
    for doc_id in (1, 399):
        texts[doc_id] = f"{short_line}\nown {doc_id}\n{long_line}"
    expected[1] = f"{short_line}\nown 1"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert run_line_dedup(spark, texts) == expected


def test_covers_all_blocks_found_by_pairwise_comparison(spark):
    rng = random.Random(5)
    line_pool = [
        A,
        B,
        C,
        D,
        E,
        "",
        "x",
        make_random_text(20, 4),
        make_random_text(21, 5),
    ]
    documents = [rng.choices(line_pool, k=rng.randint(1, 8)) for _ in range(150)]
    expected = set()
    for doc_id, lines in enumerate(documents):
        line_lengths = list(map(len, lines))
        for earlier in documents[:doc_id]:
            for _, start, count in find_common_blocks(earlier, lines, line_lengths):
                if sum(line_lengths[start : start + count]) >= 50:
                    expected.update(
                        (doc_id, line_no) for line_no in range(start, start + count)
                    )

    actual = set()
    blocks_df = find_repeated_blocks(
        make_corpus_df(spark, enumerate(map("\n".join, documents)))
    )
    for doc_id, start, count, source_id, source_start in blocks_df.collect():
        aligned = find_common_blocks(
            documents[source_id], documents[doc_id], list(map(len, documents[doc_id]))
        )
        assert source_id < doc_id and (source_start, start, count) in aligned
        actual.update((doc_id, line_no) for line_no in range(start, start + count))
    assert actual >= expected


def test_empties_duplicates_of_short_documents(spark):
    texts = [
        "Not found",
        "Not found",
        "a\n\nb",
        "a\n\nb",
        "Not found\nhere",
        " \n",
        " \n",
    ]
    assert run_line_dedup(spark, texts) == ["Not found", "", "a\n\nb", "", *texts[4:]]


def test_removes_short_blocks_only_when_a_long_block_also_matches(spark):
    texts = [f"Home\none\n\ntwo\n{A}", f"Home\nthree\n\nfour\n{A}", f"Home\nfive\n{B}"]
    assert run_line_dedup(spark, texts) == [texts[0], "three\n\nfour", texts[2]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []


def test_query_removes_duplicate_lines_and_keeps_first_occurrences(spark, medium_dir):
    actual = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, medium_dir).collect()
    }
    seen, num_duplicates, num_missed = set(), 0, 0
    for doc_id, text in sorted(read_document_texts(medium_dir).items()):
        lines, retained = text.split("\n"), actual[doc_id].text.split("\n")
        unseen_lines = [line for line in lines if line and line not in seen]
        assert unseen_lines == [line for line in retained if line and line not in seen]
        num_duplicates += sum(len(line) >= 50 and line in seen for line in lines)
        num_missed += sum(len(line) >= 50 and line in seen for line in retained)
        seen.update(lines)
    assert num_duplicates > 500 and num_missed <= 0.02 * num_duplicates
