"""Box-office results by year, genre and director.

Financial metrics include only ``reported`` films, whose budget and revenue are both positive.
Missing values are not imputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
    zeroifnull,
)

from reelstats.functions.display import UNKNOWN_GENRES, main_genre
from reelstats.operators.features import is_profitable
from reelstats.operators.films import AMOUNT_COLUMNS, extract_directors, normalize_films
from reelstats.operators.joins import join_lookup
from reelstats.operators.numbering import number_rows, with_value_range
from reelstats.scratch import scratch_table


def aggregate_by_year_and_genre(
    raw_movies: DataFrame, genre_names: DataFrame
) -> DataFrame:
    """Aggregate box-office results by ``release_year`` and main ``genre``.

    Returns film counts, total amounts, the median return and the share of profitable films.
    Films without a valid release date are excluded. The median is exact, but is computed without
    sorting an entire group in one task.
    """
    normalized = normalize_films(raw_movies).select(
        year("release_date").alias("release_year"),
        main_genre(col("genres")).alias("genre"),
        *AMOUNT_COLUMNS,
    )
    label = coalesce("genre_label", "genre", lit(UNKNOWN_GENRES))
    labelled = scratch_table(
        normalized.join(genre_names, "genre", "left").withColumn("genre", label)
    )
    films = labelled.filter(isnotnull("release_year"))
    group_keys = ["release_year", "genre"]

    ratio = (col("revenue") / col("budget")).alias("ratio")
    returns = with_value_range(
        films.filter(_is_reported()).select(*group_keys, ratio), "ratio", "range"
    )
    medians = (
        number_rows(returns, ranges=["range"], order="ratio", within=group_keys)
        .filter(F.abs(2 * col("row_no") - col("row_count") - 1) <= 1)
        .groupBy(group_keys)
        .agg(avg("ratio").alias("median_return"))
    )
    profit_share = avg(when(_is_reported(), is_profitable().cast("double"))).alias(
        "profit_share"
    )
    totals = films.groupBy(group_keys).agg(*_box_office_aggregates(), profit_share)
    return totals.join(medians, group_keys, "left").select(
        *totals.columns[:-1], "median_return", "profit_share"
    )


def aggregate_by_director(
    raw_movies: DataFrame, raw_credits: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute distinct film counts, total amounts, and rating count and mean per ``director``."""
    rating_totals = ratings.groupBy("film_id").agg(
        count("rating").alias("ratings"), F.sum("rating").alias("rating_sum")
    )
    films = raw_movies.select("film_id", *AMOUNT_COLUMNS).join(
        rating_totals, "film_id", "left"
    )
    # Materialize before filtering, or predicate pushdown would parse every crew twice.
    directors = scratch_table(extract_directors(raw_credits, default="")).filter(
        col("director") != ""
    )
    return (
        join_lookup(directors.distinct(), films, "film_id")
        .groupBy("director")
        .agg(
            *_box_office_aggregates(),
            zeroifnull(F.sum("ratings")).alias("ratings"),
            try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        )
    )


def _is_reported() -> Column:
    return (col("budget") > 0) & (col("revenue") > 0)


def _box_office_aggregates() -> list[Column]:
    sums = [
        F.sum(when(_is_reported(), col(name))).alias(f"total_{name}")
        for name in AMOUNT_COLUMNS
    ]
    return [
        count("*").alias("films"),
        count_if(_is_reported()).alias("reported"),
        *sums,
    ]
