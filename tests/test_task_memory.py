"""Test that no single task sorts or aggregates all the ratings for a hot movie key."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelstats.operators import audits, dashboard, ratings, recommend, user_refit
from tests.support import assert_same_rows, configured, get_executed_plan


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def raw_ratings(spark):
    """Return 12,000 ratings, a third of which are for movie 7."""
    movie_id_expr = "IF(id % 3 = 0, 7, id % 50) AS movie_id"
    return spark.range(12_000).selectExpr(
        "id % 997 AS user_id", movie_id_expr, "id % 5 + 1D AS rating"
    )


@pytest.fixture
def mapping(spark):
    return spark.range(40).selectExpr("id AS movie_id", "id + 100 AS film_id")


def get_plan_with_small_tasks(monkeypatch, build_df):
    """Return the plan of ``build_df()`` at 1000 ratings per task, asserting its rows are unchanged."""
    expected = build_df().collect()
    monkeypatch.setattr(ratings, "RATINGS_PER_TASK", 1000)
    df = build_df()
    assert_same_rows(df.collect(), expected)
    return get_executed_plan(df)


def get_pair_partition_count(plan):
    return int(
        re.search(r"partitioning\(user_id#\w+, \w+_id#\w+, (\d+)\), REPARTITION", plan)[
            1
        ]
    )


def test_map_ratings_does_not_sort(spark, raw_ratings, mapping):
    assert "Sort" not in get_executed_plan(ratings.map_ratings(raw_ratings, mapping))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            ratings.map_ratings(raw_ratings, mapping)
        )


def test_repartition_distributes_hot_key_evenly(raw_ratings):
    repartitioned_df = ratings.repartition_ratings(raw_ratings, 12, "movie_id")
    assert (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1300
    )


def test_user_refit_scales_partitions_with_input_size(monkeypatch, spark, raw_ratings):
    ratings_df = raw_ratings.withColumnRenamed("movie_id", "film_id")
    film_factors = spark.range(40).selectExpr(
        "id AS film_id", "array(id / 9, 1D) AS features"
    )
    plan = get_plan_with_small_tasks(
        monkeypatch,
        lambda: user_refit.refit_users(ratings_df, film_factors).drop("features"),
    )
    assert get_pair_partition_count(plan) >= 12 and "SortMergeJoin" not in plan
    assert int(re.search(r"rangepartitioning\(.*, (\d+)\)", plan)[1]) >= 12


def test_segment_summary_scales_partitions_with_input_size(
    monkeypatch, raw_ratings, mapping
):
    catalog = mapping.selectExpr("film_id", "string(film_id % 3) AS cluster_name")
    plan = get_plan_with_small_tasks(
        monkeypatch,
        lambda: dashboard.segment_rating_summary(raw_ratings, mapping, catalog),
    )
    assert get_pair_partition_count(plan) >= 12 and "Sort [movie_id" not in plan


def test_unmapped_ratings_aggregates_hot_key_across_partitions(
    monkeypatch, raw_ratings, mapping
):
    links = mapping.filter("movie_id != 7").withColumn("line_no", col("movie_id"))
    plan = get_plan_with_small_tasks(
        monkeypatch, lambda: audits.unmapped_ratings(raw_ratings, links, links)
    )
    assert get_pair_partition_count(plan) >= 12 and not re.search(
        "SortMergeJoin.*LeftAnti", plan
    )


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_ratings_joined_with_factors_are_not_sorted(spark, raw_ratings, keep_unknown):
    ratings_df = raw_ratings.withColumnRenamed("movie_id", "film_id")
    user_factors = spark.range(900).selectExpr(
        "id AS user_id", "array(1D, id) AS features"
    )
    film_factors = spark.range(40).selectExpr(
        "id AS film_id", "array(id, 2D) AS features"
    )
    predicted = recommend.predict_ratings(
        ratings_df, user_factors, film_factors, keep_unknown
    )
    expected = ratings_df.selectExpr(
        "*",
        "IF(user_id < 900 AND film_id < 40, film_id + 2D * user_id, NULL) AS prediction",
    )
    assert_same_rows(
        predicted.collect(), (expected if keep_unknown else expected.dropna()).collect()
    )
    assert "Sort [film_id" not in get_executed_plan(predicted)
