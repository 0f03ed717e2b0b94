"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.box_office import PROFIT, REVENUE, deploy_untuned
from reelstats.plans.catalog import CHARTS_TABLE
from reelstats.queries.inputs import (
    load_clean_films,
    load_film_mapping,
    create_catalog_workspace,
)
from reelstats.sources.tables import read_table, read_tables, stream_table
from reelstats.sources.workspace import Workspace
from reelstats.streaming import catalog, ratings, requests


def stream_curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming ratings to the curated ratings table and return it."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "raw_ratings")
    ratings.curate_ratings(
        workspace, stream_df, load_film_mapping(spark, data_dir)
    ).awaitTermination()
    return ratings.read_streamed_ratings(workspace)


def stream_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of ratings, mapped ratings, users and films, including late data."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "raw_ratings")
    ratings.track_coverage(
        workspace, stream_df, load_film_mapping(spark, data_dir)
    ).awaitTermination()
    return ratings.get_coverage_table(workspace).read()


def stream_latest_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ID mapping from link records that may arrive out of order."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "raw_links")
    ratings.track_links(workspace, stream_df).awaitTermination()
    return ratings.get_link_table(workspace).read()


def stream_sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming film records into the catalog and return it."""
    workspace = create_catalog_workspace(spark, data_dir)
    catalog.sync_catalog(
        workspace, stream_table(spark, data_dir, "raw_movies")
    ).awaitTermination()
    return workspace.catalog.read()


def stream_catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films that incoming updates add to or remove from each genre and segment."""
    workspace = create_catalog_workspace(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "raw_movies")
    genre_names = read_table(spark, data_dir, "genre_names")
    catalog.track_revisions(workspace, stream_df, genre_names).awaitTermination()
    return catalog.build_revision_report(workspace)


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the genre and segment charts from incoming catalog rows and return them."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "movie_info")
    genre_names = read_table(spark, data_dir, "genre_names")
    catalog.refresh_dashboard(workspace, stream_df, genre_names).awaitTermination()
    return workspace.snapshot_table(CHARTS_TABLE).read()


def stream_record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cell writes, which may be late or duplicated, and return the metrics table."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "metric_cells")
    catalog.record_metrics(workspace, stream_df).awaitTermination()
    return workspace.model_metrics.read().drop("written_at")


def stream_like_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations based on liked films, processing each incoming request once."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "like_requests")
    static_dfs = read_tables(spark, data_dir, "item_factors", "movie_info")
    requests.answer_likes(workspace, stream_df, *static_dfs).awaitTermination()
    return requests.like_answers(workspace).read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profitability predictions, scoring each incoming request once."""
    workspace = Workspace.scratch(spark)
    stream_df = stream_table(spark, data_dir, "score_requests")
    deploy_untuned(workspace, load_clean_films(spark, data_dir), REVENUE, PROFIT)
    requests.answer_scores(workspace, stream_df).awaitTermination()
    return requests.score_answers(workspace)
