"""Training data filters and feature engineering for each model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    isnotnull,
    lit,
    log,
    stddev_samp,
    when,
)

from reelstats.functions.parsing import decimal_number

FOREST_FEATURES = ("log_budget", "log_popularity", "runtime")

# Segmentation input columns, mapped to their z-score column names.
SEGMENT_FEATURES = {
    "budget": "z_budget",
    "popularity": "z_popularity",
    "vote_average": "z_vote",
}

# Films at or below these thresholds are too marginal to use for training.
MIN_AMOUNT = 100_000
MIN_POPULARITY = 0.1
MIN_RUNTIME = 60

# Request values are clipped to these lower bounds before the log transform.
BUDGET_FLOOR = 1000.0
POPULARITY_FLOOR = 0.1


def is_revenue_candidate() -> Column:
    """Return whether a cleaned film is eligible for the revenue model."""
    return (
        (col("budget") > MIN_AMOUNT)
        & (col("revenue") > MIN_AMOUNT)
        & (col("popularity") > MIN_POPULARITY)
        & (col("runtime") > MIN_RUNTIME)
    )


def is_profit_candidate() -> Column:
    """Return whether a cleaned film is eligible for the profit model, even if it lacks features or a label."""
    return col("budget") > MIN_AMOUNT


def is_profit_example() -> Column:
    """Return whether a cleaned film is eligible for the profit model and has its features and label."""
    return is_profit_candidate() & (col("popularity") > 0) & col("revenue").isNotNull()


def is_profitable() -> Column:
    """Return whether a film's revenue exceeds its budget. Breaking even counts as a loss."""
    return col("revenue") > col("budget")


def is_clusterable() -> Column:
    """Return whether a cleaned film is eligible for segmentation."""
    return (col("budget") > 0) & (col("popularity") > 0)


def with_log_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add the natural logarithm of each column as ``log_<column>``."""
    return df.withColumns({f"log_{column}": log(column) for column in columns})


def build_revenue_examples(films: DataFrame) -> DataFrame:
    """Build training examples with ``film_id``, the forest features and the target ``log_revenue``."""
    examples = with_log_columns(
        films.filter(is_revenue_candidate()), "budget", "popularity", "revenue"
    )
    return examples.select("film_id", *FOREST_FEATURES, "log_revenue")


def build_profit_examples(films: DataFrame) -> DataFrame:
    """Build training examples with ``film_id``, the forest features and the 0/1 label ``profitable``."""
    examples = with_log_columns(
        films.filter(is_profit_example()), "budget", "popularity"
    )
    return examples.select(
        "film_id", *FOREST_FEATURES, is_profitable().cast("int").alias("profitable")
    )


def with_floored_log_features(df: DataFrame) -> DataFrame:
    """Add both log features, clipping low inputs so that any number can be scored. Nulls are preserved."""

    def floored_log(column: str, floor: float) -> Column:
        return log(when(col(column) < floor, floor).otherwise(col(column)))

    return df.withColumns(
        {
            "log_budget": floored_log("budget", BUDGET_FLOOR),
            "log_popularity": floored_log("popularity", POPULARITY_FLOOR),
        }
    )


def build_scoring_features(requests: DataFrame) -> DataFrame:
    """Validate user-entered forecast requests and derive the forest features, row by row.

    A request is ``valid`` if all three fields are finite numbers. Otherwise, all features are null.
    """
    fields = ("budget", "popularity", "runtime")
    parsed = requests.withColumns(
        {field: decimal_number(col(field)) for field in fields}
    )
    is_valid = isnotnull("budget") & isnotnull("popularity") & isnotnull("runtime")
    input_columns = [when(is_valid, col(field)).alias(field) for field in fields]
    return with_floored_log_features(
        parsed.select("request_id", is_valid.alias("valid"), *input_columns)
    )


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores using the mean and sample standard deviation; ``columns`` maps inputs to outputs.

    Zero-variance columns get a z-score of 0. The statistics are computed eagerly.
    """
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_samp(name)) for name in columns
    ]
    means, stddevs = df.agg(array(*map(avg, columns)), array(*stddev_exprs)).first()
    return df.withColumns(
        {
            columns[name]: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(columns, means, stddevs, strict=True)
        }
    )


def build_clustering_input(films: DataFrame) -> DataFrame:
    """Return clusterable films with three numeric features and ``text`` (space-joined genres and keywords)."""
    text = concat("genres", lit(" "), "keywords").alias("text")
    return films.filter(is_clusterable()).select(
        "film_id", "title", *SEGMENT_FEATURES, text
    )


def build_segment_features(films: DataFrame) -> DataFrame:
    """Return clusterable films with their three numeric features, both unscaled and as z-scores."""
    unscaled = films.filter(is_clusterable()).select("film_id", *SEGMENT_FEATURES)
    return standardize(unscaled, SEGMENT_FEATURES)
