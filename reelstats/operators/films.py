"""Transform the raw film and credit exports into cleaned film records."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from reelstats.functions.display import EMPTY_LIST_PLACEHOLDER, UNKNOWN
from reelstats.functions.json_lists import get_first_name_by_job, leading_names
from reelstats.functions.parsing import iso_date
from reelstats.functions.text import clean_text, default_if_empty

# In the export, an amount of zero means "unknown", and a missing measure means zero.
AMOUNT_COLUMNS = ("budget", "revenue")
MEASURE_COLUMNS = ("popularity", "vote_average", "vote_count", "runtime")

MOVIE_COLUMNS = (
    "film_id",
    "title",
    *AMOUNT_COLUMNS,
    *MEASURE_COLUMNS,
    "genres",
    "keywords",
    "director",
    "release_date",
)


def normalize_films(raw_movies: DataFrame) -> DataFrame:
    """Apply row-level cleaning: flatten JSON lists, clean text, parse the date and fill missing values.

    Amounts are not imputed, so this also supports streaming DataFrames. Other columns pass through.
    """

    def parse_name_list(column: str) -> Column:
        return default_if_empty(
            clean_text(leading_names(col(column))), EMPTY_LIST_PLACEHOLDER
        )

    return raw_movies.withColumns(
        {
            "title": clean_text(col("title")),
            "genres": parse_name_list("genres"),
            "keywords": parse_name_list("keywords"),
            "release_date": iso_date(col("release_date")),
            **{column: coalesce(column, lit(0)) for column in MEASURE_COLUMNS},
        }
    )


def positive_mean(column: str, weight: Column | int = 1) -> Column:
    """Compute the weighted mean of a column's positive values; null if there are none."""
    is_positive = col(column) > 0
    positive_value = when(is_positive, col(column))
    mean = F.sum(positive_value * weight) / F.sum(when(is_positive, weight))
    # Clamp to [min, max]: floating-point error can shift the mean of equal values, adding spurious variance.
    return least(greatest(mean, F.min(positive_value)), F.max(positive_value))


def compute_mean_amounts(films: DataFrame, weight: Column | int = 1) -> Row:
    """Compute the mean positive budget and revenue without scanning any text columns."""
    return films.agg(
        *[positive_mean(column, weight).alias(column) for column in AMOUNT_COLUMNS]
    ).first()


def impute_amounts(films: DataFrame, means: Row | None = None) -> DataFrame:
    """Impute a zero budget or revenue with the mean of that column's positive values.

    Nulls and negative values are preserved. If ``means`` is not provided, it is computed eagerly.
    """
    means = means or compute_mean_amounts(films)
    return films.withColumns(
        {
            column: when(col(column) == 0, means[column]).otherwise(col(column))
            for column in AMOUNT_COLUMNS
        }
    )


def clean_films(raw_movies: DataFrame) -> DataFrame:
    """Return one cleaned row per film with unknown amounts imputed, for jobs that do not need credits."""
    return normalize_films(impute_amounts(raw_movies))


def extract_directors(raw_credits: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Return ``film_id`` and the first ``director`` of each credit row, falling back to ``default``."""
    director = clean_text(get_first_name_by_job(col("crew_json"), "Director"))
    return raw_credits.select(
        "film_id", default_if_empty(director, default).alias("director")
    )


def join_directors(films: DataFrame, raw_credits: DataFrame) -> DataFrame:
    """Add ``director``. A film gets one row per credit row, or a single row if it has no credits.

    The director is extracted from the crew before the shuffle. Films without credits get a placeholder
    credit to allow an inner join: a left join could not split the skewed partition of a film with
    very many credits.
    """
    placeholder_credits = (
        films.select("film_id", lit(False).alias("credited"))
        .union(raw_credits.select("film_id", lit(True)))
        .groupBy("film_id")
        .agg(bool_or("credited").alias("credited"))
        .filter(~col("credited"))
        .select("film_id", lit(UNKNOWN).alias("director"))
    )
    return films.join(
        extract_directors(raw_credits).union(placeholder_credits), "film_id"
    )


def curate_movies(
    raw_movies: DataFrame, raw_credits: DataFrame, impute: bool = True
) -> DataFrame:
    """Build the twelve-column ``movies`` table. If ``impute`` is false, unknown amounts remain zero."""
    movies = join_directors(normalize_films(raw_movies), raw_credits).select(
        *MOVIE_COLUMNS
    )
    if not impute:
        return movies
    # The means count a film once per output row. Weighting by credit count avoids building those rows.
    duplicate_counts = raw_credits.groupBy("film_id").count().filter(col("count") > 1)
    amounts = raw_movies.select("film_id", *AMOUNT_COLUMNS).filter(isnotnull("film_id"))
    weighted_amounts = amounts.join(duplicate_counts, "film_id", "left")
    return impute_amounts(
        movies, compute_mean_amounts(weighted_amounts, coalesce("count", lit(1)))
    )


def extract_leading_cast(raw_credits: DataFrame, limit: int = 5) -> DataFrame:
    """Return ``film_id`` and ``cast_names`` (the first ``limit`` names joined by ``|``) per credit row."""
    names = leading_names(col("cast_json"), limit)
    return raw_credits.select("film_id", names.alias("cast_names"))
