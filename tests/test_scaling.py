"""Physical plan tests for skew handling, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, when, xxhash64

from reelstats.operators import films, ratings, recommend
from reelstats.operators.joins import join_lookup, join_stream_lookup
from reelstats.queries import box_office, catalog, curation
from reelstats.queries.inputs import load_film_mapping
from reelstats.sources.tables import read_table
from tests.support import assert_same_rows, configured, get_executed_plan

# Scale down the thresholds so kilobytes of test data are planned like gigabytes.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_skewed_ids(spark, name):
    """Return a DataFrame in which a third of the rows share the same key."""
    key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 1000).alias(name)
    return spark.range(120_000, numPartitions=16).select(
        key, xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_handles_skew_with_aggregated_lookup(spark, how):
    links = spark.range(900).selectExpr(
        "id AS line_no", "id AS movie_id", "id AS film_id"
    )
    with configured(spark, NO_BROADCAST_CONF):
        facts = make_skewed_ids(spark, "movie_id")
        joined = join_lookup(facts, ratings.latest_links(links), "movie_id", how)
        assert "skew=true" in get_executed_plan(joined.agg(*map(F.max, joined.columns)))


def vectors(spark, key):
    return spark.range(1, 900, 5).toDF(key).withColumn("features", lit([1.0, 2.0]))


def get_skew_join_keys(plan):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


def test_cold_start_recommendations_handle_user_skew(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(recommend, "checkpoint", capture_plan)
    with configured(spark, NO_BROADCAST_CONF):
        ratings_df = make_skewed_ids(spark, "user_id").selectExpr(
            "*", "payload AS film_id", "5D AS rating"
        )
        recommend.recommend_cold_users(
            ratings_df, vectors(spark, "user_id"), vectors(spark, "film_id")
        )
    assert get_skew_join_keys(plans[0]) == {"user_id"}


def test_predictions_handle_user_and_film_skew(spark):
    with configured(spark, NO_BROADCAST_CONF):
        ratings_df = make_skewed_ids(spark, "user_id").selectExpr(
            "*", "user_id + 4 AS film_id"
        )
        factors = vectors(spark, "user_id"), vectors(spark, "film_id")
        rmse_df = recommend.compute_rating_rmse(
            ratings_df.withColumnRenamed("payload", "rating"), *factors
        )
        assert get_skew_join_keys(get_executed_plan(rmse_df)) == {"user_id", "film_id"}


def test_rating_coverage_handles_movie_skew(spark):
    links = spark.range(900).selectExpr(
        "id AS line_no", "id AS movie_id", "id AS film_id"
    )
    with configured(spark, NO_BROADCAST_CONF):
        ratings_df = make_skewed_ids(spark, "movie_id").withColumnRenamed(
            "payload", "user_id"
        )
        coverage = ratings.compute_rating_coverage(ratings_df, links, links)
        assert "movie_id" in get_skew_join_keys(get_executed_plan(coverage))


def test_curate_ratings_handles_null_key_skew_without_dropping_rows(spark):
    links = spark.range(900).selectExpr(
        "id AS line_no", "id AS movie_id", "id AS film_id"
    )
    with configured(spark, NO_BROADCAST_CONF):
        ratings_df = make_skewed_ids(spark, "key").selectExpr(
            "nullif(key, 7) AS movie_id", "payload AS user_id", "5D AS rating"
        )
        curated_df = ratings.curate_ratings(
            ratings_df, links, links, keep_unmapped=True
        )
        totals = curated_df.agg(count("*"), *map(F.max, curated_df.columns))
        assert "movie_id" in get_skew_join_keys(get_executed_plan(totals))
        assert totals.collect()[0][0] == ratings_df.count()


def test_join_directors_handles_film_skew(spark):
    crew = format_string('[{"job": "Director", "name": "%s"}]', "payload")
    with configured(spark, NO_BROADCAST_CONF):
        credits = make_skewed_ids(spark, "film_id").withColumn("crew_json", crew)
        joined = films.join_directors(spark.range(2000).toDF("film_id"), credits)
        assert "skew=true" in get_executed_plan(joined.agg(F.max("director")))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_broadcast_join(spark, odd_dir, how):
    raw_ratings = read_table(spark, odd_dir, "raw_ratings")
    join_args = raw_ratings, load_film_mapping(spark, odd_dir), "movie_id", how
    salted = join_stream_lookup(*join_args, max_broadcast_rows=0)
    assert "_salt" in get_executed_plan(salted)
    assert_same_rows(salted.collect(), join_stream_lookup(*join_args).collect())


def get_scan_pushdowns(spark, df):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return re.findall(
            r"PushedFilters: (.*), ReadSchema: struct<(.*)>", get_executed_plan(df)
        )


def test_scans_prune_unused_columns(spark, small_dir):
    read_schemas = {
        columns
        for _, columns in get_scan_pushdowns(
            spark, catalog.top_genres(spark, small_dir)
        )
    }
    assert read_schemas == {"genres:string", "genre:string,genre_label:string"}
    ((_, columns),) = get_scan_pushdowns(
        spark, box_office.revenue_training_set(spark, small_dir)
    )
    assert "string" not in columns


def test_filters_are_pushed_down(spark, small_dir):
    ((pushed, _),) = get_scan_pushdowns(
        spark, catalog.budget_revenue_points(spark, small_dir)
    )
    assert "GreaterThan(budget,10000.0)" in pushed
    pushed = [
        filters
        for filters, _ in get_scan_pushdowns(
            spark, catalog.movie_detail(spark, small_dir)
        )
    ]
    assert any("EqualTo(tab,cluster)" in filters for filters in pushed)
    ((pushed, _),) = get_scan_pushdowns(
        spark, catalog.get_movie_by_id(spark, small_dir)
    )
    assert "EqualTo(film_id,7)" in pushed


@pytest.mark.parametrize("query", [catalog.top_genres, curation.film_directors])
def test_json_is_parsed_once(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
