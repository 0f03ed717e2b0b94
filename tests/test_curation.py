from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from reelstats.operators import films, ratings
from reelstats.queries import curation
from reelstats.queries.curation_sql import CURATE_RATINGS
from reelstats.session import create_local_df
from reelstats.sources.tables import read_tables
from tests.support import create_input_df, run_sql


def run_budget_imputation(spark, budgets):
    df = create_local_df(
        spark, [(b, 1.0) for b in budgets], "budget double, revenue double"
    )
    return [row.budget for row in films.impute_amounts(df).collect()]


def test_imputes_only_zeros_with_mean_of_positive_values(spark):
    assert run_budget_imputation(spark, [0.0, None, -4.0, 10.0, 30.0]) == [
        20,
        None,
        -4,
        10,
        30,
    ]


def test_zero_becomes_null_without_any_positive_value(spark):
    assert run_budget_imputation(spark, [0.0, -4.0]) == [None, -4]


def test_imputed_mean_of_equal_values_is_exact(spark):
    assert set(run_budget_imputation(spark, [0.1, 0.1, 0.1, 0.0])) == {0.1}


def test_imputation_can_be_disabled(spark, odd_dir):
    raw_dfs = read_tables(spark, odd_dir, "raw_movies", "raw_credits")
    assert (
        films.curate_movies(*raw_dfs, impute=False).filter("film_id = 2").first().budget
        == 0
    )


def test_credits_join_keeps_duplicate_matches_and_unmatched_films(spark, odd_dir):
    movies_df = curation.curate_movies(spark, odd_dir).filter("film_id IN (1, 6)")
    assert sorted(movies_df.select("film_id", "director").collect()) == [
        (1, "First"),
        (1, "First"),
        (1, "Revised"),
        (6, "Unknown"),
    ]


def test_later_null_film_id_does_not_overwrite_link(spark):
    links_df = create_input_df(
        spark, "raw_links", [(3, 1, None), (2, 1, 11), (1, 1, 10)]
    )
    assert ratings.latest_links(links_df).collect() == [(1, 11, 2, 2)]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_user_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_by_scope = defaultdict(list, all=[])
    for user_id, film_id, _ in run_sql(data_dir, CURATE_RATINGS)[1]:
        users_by_scope[str(film_id)].append(user_id)
        users_by_scope["all"].append(user_id)

    estimates = curation.approx_rating_coverage(spark, data_dir).collect()
    assert sorted(row.scope for row in estimates) == sorted(users_by_scope)
    for scope, rating_count, user_count in estimates:
        assert rating_count == len(users_by_scope[scope])
        assert user_count == pytest.approx(
            len(set(users_by_scope[scope]) - {None}), rel=0.03
        )


def test_approx_distinct_user_counts_at_high_cardinality_across_two_movies(spark):
    ratings_df = spark.range(600_000).select(
        (col("id") % 400_001).alias("user_id"), (col("id") % 2).alias("movie_id")
    )
    mapping_df = create_local_df(
        spark, [(0, 7), (1, 7)], "movie_id bigint, film_id bigint"
    )
    for row in ratings.estimate_rating_coverage(ratings_df, mapping_df).collect():
        assert (row.ratings, row.users) == (600_000, pytest.approx(400_001, rel=0.03))
