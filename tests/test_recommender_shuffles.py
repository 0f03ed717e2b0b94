"""Test that irrelevant ratings are filtered early and vectors are not shuffled unnecessarily."""

import pytest
from pyspark.sql.functions import array, cos, sin

from reelstats.operators import joins, recommend, vector_search
from reelstats.operators.vector_search import SearchLimits, top_matches
from reelstats.queries import recommender, recommender_sql
from reelstats.scratch import checkpoint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    get_executed_plan,
    write_parquet,
)

# Users 1 and 2 and films 10 to 13 have factor vectors. Movie IDs 0 and 9 map to the same film.
RATINGS = [
    *[
        (user, movie, 5.0)
        for user in (1, 2, 3, 4, None)
        for movie in (0, 4, 5, 6, 7, 8, None)
    ],
    *[
        (user, movie, rating)
        for user in (1, 3)
        for movie, rating in [(0, 5.0), (9, 4.0), (1, 4.0)]
    ],
    *[(user, 2, rating) for user in (1, 3) for rating in (None, 3.5)],
    (5, 4, 5.0),
]
TABLES = {
    "raw_ratings": [(*rating, None) for rating in RATINGS],
    "raw_links": [
        *[(movie, movie, movie + 10) for movie in range(9)],
        (9, 9, 10),
        (10, 9, None),
    ],
    "raw_movies": [(film, *[None] * 10) for film in range(10, 18)],
    "user_factors": [(1, [1.0, 2.0]), (2, [0.0, 0.0])],
    "item_factors": [
        (10, [1.0, 0.5]),
        (11, [0.5, 2.0]),
        (12, [1.0, 1.0]),
        (13, [0.0, 0.0]),
    ],
}


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def write_tables(data_dir, **replaced):
    for name, rows in (TABLES | replaced).items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def capture_checkpoints(monkeypatch, module):
    """Patch the module's `checkpoint` and return a list that records each DataFrame passed to it."""
    captured_dfs = []

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return captured_dfs


def get_shuffle_row_counts(df, *columns):
    """Return the row count of each shuffle in the executed plan that includes all given columns."""

    def iter_row_counts(node):
        if node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    return list(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_only_cold_user_likes_of_films_with_vectors_are_shuffled_after_mapping(
    spark, tmp_path, monkeypatch
):
    captured_dfs = capture_checkpoints(monkeypatch, recommend)
    recommender.recommend_cold_users(spark, write_tables(tmp_path))
    assert get_shuffle_row_counts(captured_dfs[0], "user_id", "film_id") == [3]


def test_cold_user_search_does_not_reshuffle_aggregated_profiles(spark, tmp_path):
    recommendations_df = recommender.recommend_cold_users(spark, write_tables(tmp_path))
    assert "ReusedExchange" in get_executed_plan(recommendations_df)
    assert not get_shuffle_row_counts(recommendations_df, "query_id", "features")


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_cold_user_search_preserves_partition_count(spark, tmp_path, threshold):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    with configured(spark, settings):
        recommendations_df = recommender.recommend_cold_users(
            spark, write_tables(tmp_path)
        )
        assert recommendations_df.rdd.getNumPartitions() == num_partitions


def test_queries_with_distinct_exclusions_are_partitioned_in_one_shuffle(
    spark, monkeypatch
):
    vectors_df = spark.range(60).withColumn("features", array(sin("id"), cos("id")))
    queries_df = vectors_df.toDF("query_id", "features")
    films_df = vectors_df.toDF("film_id", "features")
    exclusions_df = spark.range(80).selectExpr("id % 40 AS query_id", "id AS film_id")
    options = {
        "excluded": exclusions_df,
        "limits": SearchLimits(broadcast_bytes=500, tile_rows=12),
    }
    captured_dfs = capture_checkpoints(monkeypatch, vector_search)
    expected = top_matches(queries_df, films_df, 3, **options).collect()
    num_partitions = captured_dfs[-1].rdd.getNumPartitions()

    matches_df = top_matches(
        queries_df, films_df, 3, distinct_exclusions=True, **options
    )
    assert_same_rows(matches_df.collect(), expected)
    assert get_shuffle_row_counts(captured_dfs[-1], "query_id", "features") == [60]
    assert captured_dfs[-1].rdd.getNumPartitions() == num_partitions


@pytest.mark.parametrize(
    "emptied", [(), ("raw_ratings",), ("user_factors",), ("item_factors",)]
)
def test_cold_user_recommendations_handle_nulls_duplicates_and_empty_tables(
    spark, tmp_path, emptied
):
    data_dir = write_tables(tmp_path, **dict.fromkeys(emptied, ()))
    recommendations_df = recommender.recommend_cold_users(spark, data_dir)
    assert_matches_sql(
        recommendations_df, data_dir, recommender_sql.RECOMMEND_COLD_USERS
    )


def test_predict_ratings_does_not_shuffle_ratings_without_vectors(spark, tmp_path):
    predictions_df = recommender.predict_ratings(spark, write_tables(tmp_path))
    assert len(predictions_df.collect()) == 7
    assert get_shuffle_row_counts(predictions_df, "user_id", "movie_id") == [17]
    assert get_shuffle_row_counts(predictions_df, "user_id", "film_id") == [7, 7]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    facts_df = spark.range(-50_000, 50_000).selectExpr("int(id) AS user_id")
    lookup_df = spark.range(-50_000, 50_000, 10).toDF("user_id")
    filtered_df = joins.prefilter_by_lookup(facts_df, lookup_df, "user_id")
    assert (
        filtered_df.filter("user_id % 10 = 0").count() == 10_000
        and filtered_df.count() < 15_000
    )
    monkeypatch.setattr(joins, "MAX_SCREENED_IDS", 9_999)
    assert joins.prefilter_by_lookup(facts_df, lookup_df, "user_id").count() == 100_000


@pytest.mark.parametrize(
    "emptied", [(), ("raw_ratings",), ("user_factors",), ("item_factors",)]
)
def test_predictions_handle_nulls_duplicates_and_empty_tables(spark, tmp_path, emptied):
    data_dir = write_tables(tmp_path, **dict.fromkeys(emptied, ()))
    predictions_df = recommender.predict_ratings(spark, data_dir)
    assert_matches_sql(predictions_df, data_dir, recommender_sql.PREDICT_RATINGS)


def test_duplicate_and_null_film_vectors_produce_prediction_rows(spark, tmp_path):
    vectors = [(11, [1.0, 1.0]), (11, [1.0, 1.0]), (11, None), (None, [1.0, 1.0])]
    predictions_df = recommender.predict_ratings(
        spark, write_tables(tmp_path, item_factors=vectors)
    )
    assert_same_rows(
        predictions_df.collect(), [(1, 11, 4.0, score) for score in (3.0, 3.0, None)]
    )
