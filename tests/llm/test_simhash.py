import random
import re

import numpy as np
import pytest
import xxhash

from reelstats.llm import pivot_tables, queries, simhash
from reelstats.llm.components import STAR_EDGE_SCHEMA, connected_components
from reelstats.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_corpus_df,
    make_random_text,
    read_document_texts,
)
from tests.support import configured


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    labels = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in labels else [root_id]
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in labels
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    labels[other_id] = root_id
                    queue.append(other_id)
    return labels


def test_fingerprint_matches_majority_vote_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a tie of two",
        "same same " * 35_000,
        make_random_text(1, 500),
    ]:
        assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_pivot_distances_give_lower_bound_that_prunes_most_pairs():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 2000), dtype=np.uint64
    )
    lower_bound = np.abs(
        pivot_tables.compute_pivot_distances(left)
        - pivot_tables.compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all() and (
        lower_bound > 3
    ).mean() > 0.99


def test_group_count_increases_with_fingerprint_count():
    group_counts = [
        pivot_tables.choose_group_count(10**power, 3) for power in (0, 8, 10)
    ]
    assert group_counts == sorted(set(group_counts))


@pytest.mark.parametrize("max_distance", [1, 3])
def test_grouping_matches_reference_for_chains_and_dense_cells(spark, max_distance):
    rng, fingerprints = random.Random(5), []
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.append(fingerprint)
    fingerprints += [fingerprints[0] ^ rng.getrandbits(18) << 20 for _ in range(300)]
    rng.shuffle(fingerprints)

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_df(spark, enumerate(signed), "doc_id long, fingerprint long")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = simhash.group_fingerprints(df, max_distance, tile_rows=8).collect()
    expected = reference_components(dict(enumerate(fingerprints)), max_distance)
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_long_path_forms_single_component(spark):
    edges = [edge for node in range(3000) for edge in [(node, node), (node + 1, node)]]
    actual = connected_components(
        create_local_df(spark, edges, STAR_EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(3001)]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    long_text = make_random_text(1, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (5, long_text),
        (4, long_text + " more"),
        (6, long_text.upper()),
    ]
    rows += [
        (7, make_random_text(2, 50)),
        (7, make_random_text(2, 50)),
        (None, long_text),
        (8, make_random_text(3, 50)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_corpus_df(spark, rows))
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        4,
        7,
        8,
        None,
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_corpus_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_document_texts(small_dir).items()
    }
    labels = reference_components(fingerprints)
    assert len(set(labels.values())) < len(labels)
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in sorted(fingerprints)
    ]
