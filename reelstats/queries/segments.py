"""Queries that build, profile and maintain market segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstats.functions.segment_rules import segment_name
from reelstats.operators import centres, features, segments, text_features
from reelstats.operators.features import SEGMENT_FEATURES
from reelstats.plans import catalog as jobs
from reelstats.queries.inputs import load_clean_films, create_catalog_workspace
from reelstats.sources.tables import read_table


def clustering_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusterable films with their numeric features and genre and keyword text."""
    return features.build_clustering_input(load_clean_films(spark, data_dir))


def tokenize_film_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each clusterable film's genres and keywords into lowercase tokens."""
    return text_features.explode_tokens(
        text_features.with_tokens(clustering_input(spark, data_dir))
    )


def film_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and TF-IDF weights per clusterable film, using 300 hash buckets."""
    text_df = clustering_input(spark, data_dir).select("film_id", "text")
    return text_features.explode_term_weights(
        text_features.with_tf_idf(text_features.with_tokens(text_df))
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each clusterable film's budget, popularity and vote average."""
    return features.build_segment_features(load_clean_films(spark, data_dir)).select(
        "film_id", *centres.AXES
    )


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the segment naming rules to each film's own feature values."""
    non_null_df = read_table(spark, data_dir, "raw_movies").dropna(
        subset=list(SEGMENT_FEATURES)
    )
    name_col = segment_name(*map(col, SEGMENT_FEATURES))
    return non_null_df.select("film_id", name_col.alias("segment_name"))


def segment_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the films into five named segments and publish them to the catalog."""
    workspace = create_catalog_workspace(spark, data_dir)
    result = jobs.segment_movies(workspace, load_clean_films(spark, data_dir))
    silhouette = lit(result.silhouette).cast("double").alias("silhouette")
    return result.members.drop(*centres.AXES).select("*", silhouette)


def segment_movies_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the films into five segments using genre, keyword and numeric features."""
    return segments.segment_with_text(load_clean_films(spark, data_dir))


def compare_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering cost and silhouette score for two to eight clusters."""
    return segments.compare_cluster_counts(
        features.build_segment_features(load_clean_films(spark, data_dir))
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's size and current feature means, ranked by mean budget."""
    return segments.cluster_profile(_load_cluster_members(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the stored clusters on the current features."""
    return centres.silhouettes(_load_cluster_members(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clusterable film's nearest stored cluster alongside its stored assignment."""
    members_df = _load_cluster_members(spark, data_dir)
    features_df = members_df.withColumnRenamed("cluster_id", "stored_cluster_id")
    return centres.assign_nearest(
        features_df, centres.cluster_centres(members_df)
    ).select("film_id", "cluster_id", "sq_distance", "stored_cluster_id")


def refine_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the clusters on current features, starting from their centroids to keep IDs stable."""
    members_df = _load_cluster_members(spark, data_dir)
    features_df = members_df.select("film_id", *centres.AXES)
    refined_df = centres.refine(features_df, centres.cluster_centres(members_df))
    return refined_df.select("film_id", "cluster_id", "sq_distance")


def publish_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unsegmented films to the stored segments and return the updated catalog."""
    workspace = create_catalog_workspace(spark, data_dir)
    jobs.place_new_films(workspace, load_clean_films(spark, data_dir))
    return workspace.catalog.read()


def _load_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = features.build_segment_features(load_clean_films(spark, data_dir))
    return segments.with_stored_clusters(
        features_df, read_table(spark, data_dir, "movie_info")
    )
