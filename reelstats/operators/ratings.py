"""Map ratings from the source ``movie_id`` to the catalogue ``film_id`` and measure coverage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    when,
    zeroifnull,
)

from reelstats.operators.joins import join_lookup, join_narrow_lookup

RATING_COLUMNS = ("user_id", "film_id", "rating")

# 2^14 registers give a standard error below 1%. Low-cardinality sketches are far smaller and exact.
SKETCH_PRECISION = 14

# Aggregating this many ratings uses about 100 MB per task.
RATINGS_PER_TASK = 500_000


def valid_links(raw_links: DataFrame) -> DataFrame:
    """Return the links with a non-null ``film_id``."""
    return raw_links.filter(col("film_id").isNotNull())


def latest_links(raw_links: DataFrame) -> DataFrame:
    """Return the ``film_id`` and ``line_no`` of the latest valid link for each movie.

    ``links`` is the movie's number of valid links. Also supports streaming DataFrames.
    """
    return (
        valid_links(raw_links)
        .groupBy("movie_id")
        .agg(
            max_by("film_id", "line_no").alias("film_id"),
            F.max("line_no").alias("line_no"),
            count("*").alias("links"),
        )
    )


def build_film_mapping(raw_links: DataFrame, films: DataFrame) -> DataFrame:
    """Map ``movie_id`` to ``film_id`` for each movie whose latest link matches one of ``films``."""
    film_ids = films.select("film_id").distinct()
    return (
        latest_links(raw_links)
        .join(film_ids, "film_id", "left_semi")
        .select("movie_id", "film_id")
    )


def map_ratings(
    raw_ratings: DataFrame,
    mapping: DataFrame,
    *extra_columns: str,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Build the ``ratings`` table: one row per rating of a mapped movie, with its ``film_id``.

    With ``keep_unmapped``, unmatched ratings are retained with a null ``film_id``.
    """
    how = "left" if keep_unmapped else "inner"
    mapped = join_narrow_lookup(raw_ratings, mapping, "movie_id", how)
    return mapped.select(*RATING_COLUMNS, *extra_columns)


def estimate_rating_partitions(ratings: DataFrame) -> int:
    """Count the ratings and estimate how many partitions are needed for each to fit in memory."""
    return math.ceil(ratings.count() / RATINGS_PER_TASK)


def repartition_ratings(
    ratings: DataFrame, num_partitions: int, item_col: str = "film_id"
) -> DataFrame:
    """Repartition ratings by both user and ``item_col`` to avoid skew from a hot user or item.

    Spark sizes partitions by compressed bytes, and ratings compress so well that millions would
    end up in one hash table. Ratings that fit in a single partition are not shuffled.
    """
    if num_partitions <= 1:
        return ratings
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    return ratings.repartition(max(num_partitions, cores), "user_id", item_col)


def curate_ratings(
    raw_ratings: DataFrame,
    raw_links: DataFrame,
    films: DataFrame,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Resolve the links and map the ratings in one step."""
    return map_ratings(
        raw_ratings, build_film_mapping(raw_links, films), keep_unmapped=keep_unmapped
    )


def compute_rating_coverage(
    raw_ratings: DataFrame, raw_links: DataFrame, films: DataFrame
) -> DataFrame:
    """Return one row with exact rating, user and film counts before and after mapping."""
    mapping = build_film_mapping(raw_links, films)
    user_counts = (
        join_lookup(raw_ratings, mapping, "movie_id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("raw"), count("film_id").alias("mapped"))
    )
    rated_films = mapping.join(raw_ratings.select("movie_id").distinct(), "movie_id")
    return user_counts.agg(
        zeroifnull(F.sum("raw")).alias("raw_rows"),
        count("user_id").alias("raw_users"),
        zeroifnull(F.sum("mapped")).alias("mapped_rows"),
        count(when(col("mapped") > 0, col("user_id"))).alias("mapped_users"),
    ).select(
        "*",
        rated_films.agg(count_distinct("film_id")).scalar().alias("rated_films"),
        films.agg(count_distinct("film_id")).scalar().alias("catalog_films"),
    )


def estimate_rating_coverage(raw_ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count ``ratings`` exactly and estimate distinct ``users``, per film and for scope ``all``.

    Each movie's users are aggregated map-side into a HyperLogLog sketch. Only sketches are
    shuffled, joined and merged, never individual ratings.
    """
    movie_sketches = raw_ratings.groupBy("movie_id").agg(
        count("*").alias("ratings"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("raters"),
    )
    scopes = array(col("film_id").cast("string"), lit("all"))
    scoped_sketches = movie_sketches.join(mapping, "movie_id").select(
        explode(scopes).alias("scope"), "ratings", "raters"
    )
    empty_total = raw_ratings.sparkSession.range(1).select(
        lit("all"), lit(0), lit(None)
    )
    return (
        scoped_sketches.union(empty_total)
        .groupBy("scope")
        .agg(
            F.sum("ratings").alias("ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("users"),
        )
    )
