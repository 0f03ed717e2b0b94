import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from reelstats.operators import features
from reelstats.queries import segments as queries
from reelstats.queries import segments_sql
from reelstats.queries.inputs import load_clean_films
from reelstats.session import create_local_df
from tests.support import assert_same_rows, evaluate, run_sql

AXES = "z_budget double, z_popularity double, z_vote double"
FEATURE_COLUMNS = ["budget", "popularity", "vote_average"]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def brute_force_refinement(points, initial_centroids, iterations):
    centroids, labels = initial_centroids.copy(), None
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels, ((points - centroids[labels]) ** 2).sum(axis=1)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_refinement_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""SELECT film_id, cluster_id, [z_budget, z_popularity, z_vote]
        FROM ({segments_sql.STANDARDIZE_FEATURES}) LEFT JOIN movie_info USING (film_id)"""
    film_ids, stored_labels, points = map(
        np.array, zip(*run_sql(data_dir, statement)[1])
    )
    cluster_ids = sorted(set(stored_labels) - {None})
    initial_centroids = np.array(
        [points[stored_labels == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    labels, distances = brute_force_refinement(points, initial_centroids, 30)

    expected = zip(
        film_ids.tolist(), [cluster_ids[label] for label in labels], distances.tolist()
    )
    assert_same_rows(
        queries.refine_stored_segments(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("values", [[0.1] * 7, [5.0]])
def test_zero_variance_column_is_standardized_to_zero(spark, values):
    df = create_local_df(spark, zip(values), "x double").repartition(3)
    assert {row.z for row in features.standardize(df, {"x": "z"}).collect()} == {0.0}


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_tf_idf_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    get_bucket = HashingTF(numFeatures=300).indexOf
    tokens = run_sql(data_dir, segments_sql.TOKENIZE_FILM_TEXT)[1]
    term_freqs = Counter((film_id, get_bucket(token)) for film_id, _, token in tokens)
    doc_count = len({film_id for film_id, _ in term_freqs})
    doc_freqs = Counter(bucket for _, bucket in term_freqs)
    expected = [
        (
            film_id,
            bucket,
            count,
            count * math.log((doc_count + 1) / (doc_freqs[bucket] + 1)),
        )
        for (film_id, bucket), count in term_freqs.items()
    ]
    assert_same_rows(queries.film_tf_idf(spark, data_dir).collect(), expected)


def test_films_without_text_are_assigned_a_segment(spark, odd_dir):
    actual = queries.segment_movies_with_text(spark, odd_dir).collect()
    eligible = run_sql(odd_dir, segments_sql.CLUSTERING_INPUT)[1]
    assert sorted(row.film_id for row in actual) == sorted(row[0] for row in eligible)
    assert all(row.cluster_name and 0 <= row.cluster_id < 5 for row in actual)
