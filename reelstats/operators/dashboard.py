"""Aggregations and samples for the catalog's dashboard charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    row_number,
    try_divide,
    when,
)

from reelstats.functions import display
from reelstats.functions.draws import SEED
from reelstats.operators.joins import join_lookup, join_narrow_lookup
from reelstats.operators.ratings import estimate_rating_partitions, repartition_ratings
from reelstats.operators.sampling import uniform_sample

TOP_GENRES = 10
SCATTER_POINTS = 2000

# The scatter chart excludes negligible amounts and implausible revenue-to-budget ratios.
MIN_PLOTTED_AMOUNT = 10_000
MAX_PLOTTED_RETURN = 100


def chart_totals(catalog: DataFrame) -> DataFrame:
    """Aggregate totals by main genre and segment name as input for all three bar charts.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    positive_budget = when(col("budget") > 0, col("budget"))
    return catalog.groupBy(
        display.main_genre(col("genres")).alias("genre"), "cluster_name"
    ).agg(
        count("*").alias("films"),
        count(positive_budget).alias("budgets"),
        F.sum(positive_budget).alias("budget_sum"),
    )


def charts(totals: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Return ``chart``, ``item`` and ``amount`` for the top genres, segment sizes and segment budgets."""
    genres = top_genres(_sum_by_genre_label(totals, genre_names)).select(
        lit("genres").alias("chart"),
        col("genre").alias("item"),
        col("films").alias("amount"),
    )
    segments = (
        segment_budgets(totals)
        .toDF("item", "segment_sizes", "segment_budgets")
        .unpivot("item", ["segment_sizes", "segment_budgets"], "chart", "amount")
        .filter(col("amount").isNotNull())
    )
    return genres.unionByName(segments)


def segment_budgets(totals: DataFrame) -> DataFrame:
    """Return ``films`` and ``avg_budget`` (mean positive budget, rounded down) per segment name."""
    avg_budget = floor(try_divide(F.sum("budget_sum"), F.sum("budgets")))
    return (
        totals.filter(col("cluster_name") != "")
        .groupBy("cluster_name")
        .agg(F.sum("films").alias("films"), avg_budget.alias("avg_budget"))
    )


def main_genre_counts(films: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Count ``films`` per main ``genre``, using the genre's display label."""
    counts = films.groupBy("genres").agg(count("*").alias("films"))
    return _sum_by_genre_label(
        counts.withColumn("genre", display.main_genre(col("genres"))), genre_names
    )


def top_genres(counts: DataFrame, limit: int = TOP_GENRES) -> DataFrame:
    """Return the top genres by film count with their rank as ``place``; ties go to the lower label."""
    sort_keys = [desc("films"), asc("genre")]
    rank = row_number().over(Window.orderBy(*sort_keys))
    return counts.orderBy(*sort_keys).limit(limit).withColumn("place", rank)


def segment_sizes(catalog: DataFrame) -> DataFrame:
    """Count ``films`` and distinct ``clusters`` per segment name, and compute its ``share`` of films."""
    segmented_films = catalog.filter(col("cluster_name") != "")
    return (
        segmented_films.groupBy("cluster_name")
        .agg(count("*").alias("films"), count_distinct("cluster_id").alias("clusters"))
        .withColumn("share", col("films") / segmented_films.agg(count("*")).scalar())
    )


def filter_plottable_films(catalog: DataFrame) -> DataFrame:
    """Return the films whose budget and revenue are plausible enough to plot."""
    budget = col("budget")
    revenue = col("revenue")
    is_above_minimum = (budget > MIN_PLOTTED_AMOUNT) & (revenue > MIN_PLOTTED_AMOUNT)
    is_plausible = is_above_minimum & (revenue < budget * MAX_PLOTTED_RETURN)
    return catalog.filter(is_plausible).select("film_id", "budget", "revenue")


def scatter_sample(
    catalog: DataFrame, size: int = SCATTER_POINTS, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` plottable films, or all if there are fewer."""
    return uniform_sample(filter_plottable_films(catalog), ["film_id"], size, seed)


def segment_rating_summary(
    raw_ratings: DataFrame, film_mapping: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return counts of mapped ``ratings``, distinct ``users`` and ``films``, plus ``avg_rating``, per segment."""
    segment_lookup = join_lookup(film_mapping, catalog, "film_id", "left").select(
        "movie_id",
        "film_id",
        display.segment_label(col("cluster_name")).alias("segment"),
    )
    mapped_ratings = join_narrow_lookup(raw_ratings, segment_lookup, "movie_id").drop(
        "movie_id"
    )
    return (
        repartition_ratings(mapped_ratings, estimate_rating_partitions(raw_ratings))
        .groupBy("segment")
        .agg(
            count("*").alias("ratings"),
            count_distinct("user_id").alias("users"),
            count_distinct("film_id").alias("films"),
            avg("rating").alias("avg_rating"),
        )
    )


def _sum_by_genre_label(counts: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Sum ``films`` per display label, excluding films without a main genre."""
    # Use a conditional sum: a genre filter would be pushed down to the scan and derive the genre twice.
    film_count = F.sum(when(col("genre").isNotNull(), col("films")))
    return (
        counts.join(genre_names, "genre", "left")
        .groupBy(coalesce("genre_label", "genre").alias("label"))
        .agg(film_count.alias("films"))
        .filter(col("films").isNotNull())
        .withColumnRenamed("label", "genre")
    )
