"""Test broadcast and partitioned search against brute force, with duplicate and zero vectors."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelstats.operators import recommend, vector_search, vector_tasks
from reelstats.operators.requests import parse_liked_films
from reelstats.operators.vector_index import VectorIndex
from reelstats.operators.vector_search import FilmSearch, SearchLimits
from reelstats.queries import recommender
from reelstats.session import create_local_df
from reelstats.sources.tables import read_table
from tests.support import assert_same_rows

PARTITIONED_LIMITS = SearchLimits(broadcast_bytes=7000)
parametrize_search_strategies = pytest.mark.parametrize(
    "limits", [SearchLimits(), PARTITIONED_LIMITS], ids=["broadcast", "partitioned"]
)


class SearchDataset:
    """Random query and film vectors. About a third of each are identical, and some are zero."""

    def __init__(self, spark, signed=False, query_count=200, film_count=1500):
        rng = np.random.default_rng(7)

        def generate_vectors(count):
            samples = (
                rng.normal(size=(count, 4))
                if signed
                else rng.gamma(0.5, size=(count, 4))
            )
            samples[rng.random(count) < 1 / 3] = [2.0, 1.0, 0.5, 3.0]
            samples[rng.random(count) < 0.02] = 0
            return samples

        self.query_vectors = generate_vectors(query_count)
        self.film_vectors = generate_vectors(film_count)
        self.film_ids = (2**40 + rng.permutation(film_count)).tolist()
        self.scores = self.query_vectors @ self.film_vectors.T
        top_film_ids = [self.film_ids[column] for column in self.scores.argmax(axis=1)]
        first_query_exclusions = [(0, film_id) for film_id in self.film_ids[2:]]
        self.excluded_pairs = {
            *enumerate(top_film_ids),
            (1, -1),
            *first_query_exclusions,
        }

        def make_vector_df(key, ids, vectors):
            rows = zip(ids, vectors.tolist())
            return create_local_df(spark, rows, f"{key} bigint, features array<double>")

        self.queries = make_vector_df(
            "query_id", range(query_count), self.query_vectors
        )
        self.films = make_vector_df("film_id", self.film_ids, self.film_vectors)
        self.excluded = create_local_df(
            spark, self.excluded_pairs, "query_id bigint, film_id bigint"
        )

    def ranked(self, query_id, threshold):
        candidates = [
            (film_id, score)
            for film_id, score in zip(self.film_ids, self.scores[query_id].tolist())
            if score > threshold and (query_id, film_id) not in self.excluded_pairs
        ]
        return sorted(candidates, key=lambda match: (-round(match[1], 9), match[0]))


@parametrize_search_strategies
@pytest.mark.parametrize(
    ("signed", "above"), [(False, -math.inf), (False, 6.0), (True, -math.inf)]
)
def test_top_matches_are_exact(spark, limits, signed, above):
    dataset = SearchDataset(spark, signed)
    actual = vector_search.top_matches(
        dataset.queries, dataset.films, 5, above, dataset.excluded, limits
    )
    expected = [
        (query_id, rank, *match)
        for query_id in range(len(dataset.scores))
        for rank, match in enumerate(dataset.ranked(query_id, above)[:5], start=1)
    ]
    assert_same_rows(actual.collect(), expected)


@parametrize_search_strategies
def test_match_statistics_are_exact(spark, limits):
    dataset = SearchDataset(spark)
    actual = vector_search.compute_match_statistics(
        dataset.queries, dataset.films, 4.0, dataset.excluded, limits
    )
    expected = []
    for query_id in range(len(dataset.scores)):
        scores = [score for _, score in dataset.ranked(query_id, 4.0)]
        mean = sum(scores) / len(scores) if scores else None
        expected.append((query_id, len(scores), max(scores, default=None), mean))
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize(
    "search", [vector_search.top_matches, vector_search.approx_top_matches]
)
@pytest.mark.parametrize("vectors", [[], [[0.0, 0.0]] * 2, [[1.0, 2.0]] * 3])
def test_search_returns_all_films_when_fewer_than_k(spark, search, vectors):
    queries = create_local_df(
        spark, [(1, [1.0, 1.0])], "query_id bigint, features array<double>"
    )
    films = create_local_df(
        spark, enumerate(vectors), "film_id bigint, features array<double>"
    )
    expected = [
        (1, film_id + 1, film_id, sum(vector)) for film_id, vector in enumerate(vectors)
    ]
    assert_same_rows(
        search(queries, films, 5, limits=SearchLimits(1)).collect(), expected
    )


def test_query_is_replicated_once_per_film_block(spark):
    dataset = SearchDataset(spark)
    search = FilmSearch(dataset.films, PARTITIONED_LIMITS)

    def get_block_sizes(queries, films):
        sizes = [len(films.ids)] * len(queries)
        return queries.select(["query_id"]).append_column("films", [sizes])

    result = search.scan(
        dataset.queries, None, get_block_sizes, "query_id bigint, films bigint"
    ).toPandas()
    assert search.blocks == 9 and result.films.max() < 1.3 * 1500 / 9
    assert (
        result.groupby("query_id").films.agg(["count", "sum"]).values.tolist()
        == [[9, 1500]] * 200
    )


def test_index_shards_large_cells_and_prunes_distant_cells(spark):
    dataset = SearchDataset(spark)
    index = VectorIndex(dataset.films, len(dataset.film_ids), cells=30, tile_rows=100)
    assert (
        index.films.groupBy("cell", "shard").count().agg(F.max("count")).first()[0]
        < 150
    )

    fifth_best_scores = np.sort(dataset.scores, axis=1)[:, -5]
    thresholds = create_local_df(
        spark, enumerate(fifth_best_scores), "query_id bigint, floor double"
    )
    probe_counts = dataset.queries.join(thresholds, "query_id").select(
        F.size(index.reachable_cells())
    )
    assert np.mean(probe_counts.collect()) < len(index.cones.cells) / 2


def exact_like_picks(spark, data_dir):
    likes = parse_liked_films(read_table(spark, data_dir, "like_requests"))
    return recommend.recommend_from_likes(
        likes, read_table(spark, data_dir, "item_factors")
    )


@pytest.mark.parametrize(
    ("approximate", "exact"),
    [
        (recommender.approx_user_recommendations, recommender.recommend_for_users),
        (recommender.approx_like_recommendations, exact_like_picks),
    ],
)
def test_approximate_recommendations_have_high_recall(
    spark, medium_dir, approximate, exact
):
    actual = approximate(spark, medium_dir).toPandas()
    expected = exact(spark, medium_dir).toPandas()
    key_col, *_, score_col = expected.columns

    thresholds = expected.groupby(key_col)[score_col].min()
    hits = actual[score_col] >= actual[key_col].map(thresholds) - 1e-9
    assert hits.sum() >= 0.95 * len(expected)
    overlap = actual.merge(expected, on=[key_col, "film_id"])
    assert np.allclose(
        overlap[f"{score_col}_x"], overlap[f"{score_col}_y"], rtol=0, atol=1e-12
    )
    for _, matches in actual.sort_values("pick_no").groupby(key_col):
        assert (
            list(matches.pick_no) == list(range(1, len(matches) + 1))
            and len(matches) <= 5
        )
        assert matches.film_id.is_unique and matches[score_col].is_monotonic_decreasing


def test_like_recommendations_match_hand_computed_results(spark, odd_dir):
    recommendations = (
        exact_like_picks(spark, odd_dir)
        .where("film_id < 10")
        .orderBy("pick_no")
        .toPandas()
    )
    films_by_request = recommendations.groupby("request_id").film_id.agg(list).to_dict()
    # Film 4 has a cosine similarity of exactly 0.6 to request 1, and film 6 is the zero vector.
    assert films_by_request[1] == [7, 5, 3]
    assert films_by_request[2] == [3, 4, 5]
    assert films_by_request[3] == [5, 3, 4]
    assert not {4, 5, 6} & films_by_request.keys()


def test_each_task_scans_one_film_block_with_bounded_query_count(spark):
    dataset = SearchDataset(spark, query_count=600)
    search = FilmSearch(
        dataset.films, SearchLimits(broadcast_bytes=30_000, tile_rows=100)
    )

    def select_query_ids(queries, films):
        return queries.select(["query_id"])

    result = search.scan(dataset.queries, None, select_query_ids, "query_id bigint")
    sizes = [size for _, size in result.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == 2 * 6 and sum(sizes) == 2 * 600 and max(sizes) < 140


@parametrize_search_strategies
@pytest.mark.parametrize("signed", [False, True])
def test_count_of_films_ranked_above_target_is_exact(spark, limits, signed):
    dataset = SearchDataset(spark, signed)
    rankings = {
        query_id: dataset.ranked(query_id, 0.6)
        for query_id in range(len(dataset.scores))
    }
    target_ranks = {
        query_id: query_id * 7 % len(ranked)
        for query_id, ranked in rankings.items()
        if ranked
    }
    targets = create_local_df(
        spark,
        [
            (query_id, 0.6, *rankings[query_id][rank])
            for query_id, rank in target_ranks.items()
        ],
        "query_id bigint, floor double, rival_id bigint, rival_score double",
    )
    counts = FilmSearch(dataset.films, limits).scan(
        dataset.queries.join(targets, "query_id"),
        dataset.excluded,
        vector_tasks.films_ahead,
        "query_id bigint, ahead bigint",
    )
    assert dict(counts.groupBy("query_id").sum("ahead").collect()) == target_ranks


def test_full_block_search_has_bounded_peak_memory():
    rng, query_count = np.random.default_rng(2), 4096
    films = vector_tasks.FilmVectors(np.arange(300_000), rng.random((300_000, 20)))
    queries = {
        "query_id": np.arange(query_count),
        "features": rng.random((query_count, 20)).tolist(),
        "floor": np.zeros(query_count),
        "excluded": pa.nulls(query_count, pa.list_(pa.int64())),
    }
    tracemalloc.start()
    try:
        matches = vector_tasks.best_matches(pa.table(queries), films, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        matches.num_rows == 5 * query_count and peak_bytes < 1.5 * films.vectors.nbytes
    )


def test_films_over_broadcast_limit_are_partitioned_into_blocks(spark):
    films = SearchDataset(spark).films
    assert FilmSearch(films, SearchLimits(60_000, block_bytes=10_000)).blocks == 1
    assert FilmSearch(films, SearchLimits(59_000, block_bytes=10_000)).blocks == 6


def test_pack_releases_intermediate_buffers_before_yielding():
    table = pa.table({"film_id": np.arange(1_000_000)})
    batches = (batch.take(np.arange(len(batch))) for batch in table.to_batches(10_000))
    packed_batches = vector_tasks.pack(batches, "films")
    baseline_bytes = pa.total_allocated_bytes()
    packed = next(packed_batches)
    assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * table.nbytes
    assert vector_tasks.unpack(packed["films"][0]).equals(table)


def make_query_table(vectors, threshold):
    columns = {
        "query_id": np.arange(len(vectors)),
        "features": vectors.tolist(),
        "floor": np.full(len(vectors), threshold),
        "excluded": pa.nulls(len(vectors), pa.list_(pa.int64())),
    }
    return pa.table(columns)


@pytest.mark.parametrize("floor", [-math.inf, -1e300, -2.0, 0.0, 12.0, math.inf])
def test_match_totals_is_exact_at_any_threshold_and_fits_in_cpu_cache(floor):
    rng = np.random.default_rng(4)
    vectors = np.vstack([np.zeros(20), rng.normal(size=(600, 20))])
    films = vector_tasks.FilmVectors(np.arange(1000), rng.normal(size=(1000, 20)))
    queries = make_query_table(vectors, floor)
    tracemalloc.start()
    try:
        totals = vector_tasks.match_totals(queries, films)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    scores = vectors @ films.vectors.T
    assert totals["matches"].to_pylist() == (scores > floor).sum(axis=1).tolist()
    assert np.allclose(
        totals["total"], scores.sum(axis=1, where=scores > floor), 0, 1e-9
    )
    assert peak_bytes < 1.25 * 2**20


@pytest.mark.parametrize("film_count", [1, 256, 512, 700])
def test_float32_block_max_scores_are_within_error_bound(film_count):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(401, 20))
    films = rng.normal(size=(film_count, 20))
    float32_blocks = vector_tasks._Float32FilmBlocks(
        vector_tasks.FilmVectors(np.arange(film_count), films)
    )
    directions, scale, error_bound = float32_blocks.scaled(vectors)
    block_offsets = np.arange(0, film_count, vector_tasks.FILM_BLOCK_SIZE)
    expected = (
        np.maximum.reduceat(vectors @ films.T, block_offsets, axis=1) / scale[:, None]
    )
    assert (
        np.abs(float32_blocks.peaks(directions) - expected) <= error_bound[:, None] / 2
    ).all()
