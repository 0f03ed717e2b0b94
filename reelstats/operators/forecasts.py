"""Box-office forecasts: raw random forest predictions and their business rule adjustments.

Input features come from ``features.build_scoring_features``. Scoring supports streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, zeroifnull

from reelstats.functions.display import format_grouped_number
from reelstats.functions.forecast_rules import calibrated_revenue, forced_loss, verdict
from reelstats.operators.features import (
    build_revenue_examples,
    with_floored_log_features,
)
from reelstats.operators.forests import LOG_REVENUE, Forest, fit_forest


def with_calibrated_revenue(forecasts: DataFrame) -> DataFrame:
    """Calibrate ``raw_revenue`` by budget and popularity, adding ``revenue`` and ``revenue_text``."""
    revenue = calibrated_revenue(col("raw_revenue"), col("budget"), col("popularity"))
    return forecasts.withColumn("revenue", revenue).withColumn(
        "revenue_text", format_grouped_number(col("revenue"), 2)
    )


def with_revenue_forecast(features: DataFrame, forest: Forest) -> DataFrame:
    """Add the forest's ``raw_revenue`` prediction in dollars and its calibrated value."""
    predictions = forest.predict(features, "raw_revenue")
    return with_calibrated_revenue(
        predictions.withColumn("raw_revenue", exp("raw_revenue"))
    )


def with_profit_verdict(features: DataFrame, forest: Forest) -> DataFrame:
    """Add the forest's ``prediction``, the rule-based ``forced_loss`` flag and the final ``verdict``."""
    is_forced_loss = forced_loss(col("budget"), col("popularity"))
    return forest.predict(features).withColumns(
        {
            "prediction": col("prediction").cast("int"),
            "forced_loss": is_forced_loss,
            "verdict": verdict(col("prediction"), is_forced_loss),
        }
    )


def score_revenue_requests(features: DataFrame, forest: Forest) -> DataFrame:
    """Return the revenue forecast for each request, or null if the request is invalid."""
    predictions = with_revenue_forecast(features, forest)
    return predictions.select(
        "request_id", "valid", "raw_revenue", "revenue", "revenue_text"
    )


def score_profit_requests(features: DataFrame, forest: Forest) -> DataFrame:
    """Return the profit verdict for each request, or null if the request is invalid."""
    predictions = with_profit_verdict(features, forest)
    return predictions.select(
        "request_id", "valid", "forced_loss", "prediction", "verdict"
    )


def estimate_unknown_revenue(films: DataFrame) -> DataFrame:
    """Predict missing revenue with a forest trained on the films that report it.

    ``films`` must not have imputed amounts, or the forest will learn the fill value.
    """
    forest = fit_forest(build_revenue_examples(films), LOG_REVENUE)
    unlabeled_films = films.filter((zeroifnull("revenue") == 0) & (col("budget") > 0))
    features = with_floored_log_features(
        unlabeled_films.dropna(subset=["popularity", "runtime"])
    )
    return with_revenue_forecast(features, forest).select(
        "film_id", "budget", "popularity", "raw_revenue", "revenue"
    )
