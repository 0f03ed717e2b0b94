import math
from collections import defaultdict

import numpy as np
import pytest

from reelstats.llm import queries
from reelstats.llm.multi_index import build_index, cells_by_distance
from tests.llm.corpora import make_corpus_df, stored

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k=5):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    ids = np.array(sorted(vectors))
    unit_vectors = np.array(
        [np.divide(vectors[vec_id], math.hypot(*vectors[vec_id])) for vec_id in ids]
    )
    results_by_query, hits = defaultdict(list), []
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(query_ids)
    for query_id, rows in results_by_query.items():
        cosines = dict(
            zip(
                ids.tolist(),
                (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1).round(13),
            )
        )
        del cosines[query_id]
        nearest_ids = sorted(cosines, key=lambda vec_id: -cosines[vec_id])[:k]
        assert [row.rank for row in rows] == list(range(1, len(nearest_ids) + 1))
        assert [row.score for row in rows] == pytest.approx(
            [cosines[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-cosines[row.vec_id], row.vec_id))
        hits += [row.vec_id in nearest_ids for row in rows]
    return np.mean(hits)


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = np.split(
        np.random.default_rng(0).random(16), [7]
    )
    expected = np.argsort(
        np.add.outer(first_distances, second_distances).ravel()
    ).tolist()
    assert list(cells_by_distance(first_distances, second_distances)) == expected


def test_searches_clustered_and_skewed_data_within_budget(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(30, size=3000)] + 0.2 * rng.normal(size=(3000, 16))
    points[:1000] = points[0] + 1e-3 * rng.normal(size=(1000, 16))
    points[1000:1300] = points[1000]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_corpus_df(spark, vectors.items(), VECTORS_SCHEMA)

    index = build_index(vectors_df, slab_rows=100)
    assert index.budget < 1000
    assert max(row[1] for row in index.entries.groupBy("slab").count().collect()) < 200
    results = index.search(
        vectors_df.filter("vec_id % 20 = 0"), queries_per_task=20
    ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 3000, 20)) >= 0.9


def test_budget_meets_recall_target_for_out_of_sample_queries(spark):
    # With about one training row per centroid, in-sample queries are far easier than the rest.
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(30_000, 32)).tolist())
    )
    vectors_df = make_corpus_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_rows=32)
    assert index.budget < len(vectors) / 2
    results = index.search(vectors_df.filter("vec_id % 200 = 0")).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 30_000, 200)) >= 0.9


def test_ignores_invalid_vectors(spark):
    valid = {
        1: [1.0, 0.0, 0.0],
        2: [1e200, 0.0, 0.0],
        3: [1e-200, 0.0, 0.0],
        4: [-1.0, 2.0, 0.5],
    }
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf] * 3,
        [1.0],
    ]
    rows = [*valid.items(), (4, valid[4]), (None, valid[1]), *enumerate(invalid, 10)]
    vectors_df = make_corpus_df(spark, rows, VECTORS_SCHEMA)
    assert (
        validate_and_compute_recall(
            build_index(vectors_df).search(vectors_df).collect(), valid, valid
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_corpus_df(spark, rows, VECTORS_SCHEMA)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_query_meets_recall_target(spark, medium_dir):
    rows = stored(medium_dir, "embeddings", "vec_id")
    vectors = {vec_id: row["embedding"] for vec_id, row in rows.items()}
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.9
    )
