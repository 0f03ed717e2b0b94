"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.files import require_paths

SCHEMAS = {
    "raw_movies": (
        "film_id bigint, title string, budget double, revenue double, popularity double, "
        "vote_average double, vote_count int, runtime double, genres string, keywords string, "
        "release_date string"
    ),
    "raw_credits": "film_id bigint, cast_json string, crew_json string",
    "raw_links": "line_no bigint, movie_id bigint, film_id bigint",
    "raw_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movie_info": (
        "film_id bigint, title string, genres string, budget double, revenue double, "
        "cluster_id int, cluster_name string"
    ),
    "item_factors": "film_id bigint, features array<float>",
    "user_factors": "user_id bigint, features array<float>",
    "metric_cells": (
        "model_id string, cell string, cell_value string, written_at timestamp_ntz, write_id bigint"
    ),
    "like_requests": "request_id bigint, liked string",
    "score_requests": "request_id bigint, budget string, popularity string, runtime string",
    "browse_requests": "request_id bigint, tab string, film_key string, genre string, page string",
    "genre_names": "genre string, genre_label string",
}

# A backlog is processed in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, ignoring columns that are not in its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    require_paths(spark, table_path(data_dir, name))
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        # By default, files more than a week older than the newest file are skipped.
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
