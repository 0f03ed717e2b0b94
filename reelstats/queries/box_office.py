"""Queries for the revenue and profit forests: training data, tuning, evaluation and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelstats.functions.forecast_rules import forced_loss
from reelstats.operators import (
    backtests,
    evaluation,
    features,
    forecasts,
    track_records,
)
from reelstats.operators.forests import Forest, TrainingSet
from reelstats.operators.model_metrics import metrics_report
from reelstats.operators.requests import deduplicate_requests
from reelstats.plans import box_office as jobs
from reelstats.plans.box_office import PROFIT, REVENUE, BoxOfficeModel
from reelstats.queries.inputs import load_clean_films, load_mapped_ratings
from reelstats.session import create_local_df
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.workspace import Workspace


def revenue_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films eligible for revenue training, with their log features and target."""
    return features.build_revenue_examples(load_clean_films(spark, data_dir))


def profit_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films eligible for profit training, with their log features and label."""
    return features.build_profit_examples(load_clean_films(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate the forecast requests, and add the model features."""
    return features.build_scoring_features(
        deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    )


def calibrate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the discount, caps and floor to reported revenue, treated as a perfect forecast."""
    reported = read_table(spark, data_dir, "raw_movies").filter(col("revenue") > 0)
    perfect_forecasts = reported.dropna(
        subset=["budget", "popularity"]
    ).withColumnRenamed("revenue", "raw_revenue")
    return forecasts.with_calibrated_revenue(perfect_forecasts).select(
        "film_id", "raw_revenue", "revenue", "revenue_text"
    )


def revenue_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 for a baseline that predicts every film breaks even."""
    label = col("log_revenue")
    break_even = col("log_budget")
    return revenue_training_set(spark, data_dir).agg(
        count("*").alias("films"),
        evaluation.rmse(label, break_even).alias("rmse"),
        evaluation.r2(label, break_even).alias("r2"),
    )


def profit_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for a baseline that uses only the forced-loss rules."""
    is_forced_loss = forced_loss(col("budget"), col("popularity"))
    label = features.is_profitable().cast("int")
    prediction = (~is_forced_loss).cast("int")
    examples = load_clean_films(spark, data_dir).filter(features.is_profit_example())
    return examples.agg(
        count("*").alias("films"),
        count_if(is_forced_loss).alias("forced_losses"),
        evaluation.accuracy(label, prediction).alias("accuracy"),
        evaluation.weighted_f1(label, prediction).alias("f1"),
    )


def tune_revenue_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the revenue forest's four parameter sets by RMSE and flag the best."""
    return _build_tuning_report(load_clean_films(spark, data_dir), REVENUE, "mean_rmse")


def tune_profit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the profit forest's four parameter sets by accuracy and flag the best."""
    return _build_tuning_report(
        load_clean_films(spark, data_dir), PROFIT, "mean_accuracy"
    )


def train_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, train and save the revenue forest, and return its prediction for every example."""
    return _build_training_report(load_clean_films(spark, data_dir), REVENUE)


def train_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, train and save the profit forest, and return its prediction for every example."""
    report = _build_training_report(load_clean_films(spark, data_dir), PROFIT)
    return report.withColumn("prediction", col("prediction").cast("int"))


def train_box_office_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, train and save both forests, and return their recorded metrics."""
    workspace = Workspace.scratch(spark)
    jobs.train_box_office_models(workspace, load_clean_films(spark, data_dir))
    return metrics_report(workspace.model_metrics.read()).select(
        "model_id",
        "model_name",
        col("train_samples").cast("bigint"),
        *[col(param).cast("int") for param in ("trees", "depth")],
        *[
            col(metric).try_cast("double").alias(metric)
            for metric in REVENUE.scores | PROFIT.scores
        ],
        col("training_time").cast("double").alias("seconds"),
    )


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's raw and calibrated revenue using a saved forest."""
    forest = _train_and_load_forest(load_clean_films(spark, data_dir), REVENUE)
    return forecasts.score_revenue_requests(scoring_features(spark, data_dir), forest)


def predict_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as profit or loss using a saved forest and the forced-loss rules."""
    forest = _train_and_load_forest(load_clean_films(spark, data_dir), PROFIT)
    return forecasts.score_profit_requests(scoring_features(spark, data_dir), forest)


def forecast_unknown_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing film revenue with a model trained only on reported values."""
    return forecasts.estimate_unknown_revenue(read_table(spark, data_dir, "raw_movies"))


def backtest_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest revenue and profit predictions on actuals, before and after the business rules."""
    return backtests.backtest_forecasts(read_table(spark, data_dir, "raw_movies"))


def box_office_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, budgets, revenue and returns by release year and primary genre."""
    films, genre_names = read_tables(spark, data_dir, "raw_movies", "genre_names")
    return track_records.aggregate_by_year_and_genre(films, genre_names)


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films, reported box office and audience ratings by director."""
    films, credits = read_tables(spark, data_dir, "raw_movies", "raw_credits")
    return track_records.aggregate_by_director(
        films, credits, load_mapped_ratings(spark, data_dir)
    )


def _build_tuning_report(
    films: DataFrame, model: BoxOfficeModel, score_column: str
) -> DataFrame:
    examples = jobs.split_examples(films, model)
    scores = TrainingSet(
        examples.filter(~col("held_out")), model.target
    ).cross_validate()
    best_params = evaluation.select_best_params(scores, model.target.is_class)
    film_count = examples.count()
    return create_local_df(
        films.sparkSession,
        [
            (*params, film_count, score, params == best_params)
            for params, score in scores.items()
        ],
        f"trees int, depth int, films bigint, {score_column} double, chosen boolean",
    )


def _build_training_report(films: DataFrame, model: BoxOfficeModel) -> DataFrame:
    run = jobs.train_forest(Workspace.scratch(films.sparkSession), films, model)
    return run.forest.predict(run.examples).select(
        "film_id",
        model.target.column,
        "held_out",
        "prediction",
        *[lit(value).alias(name) for name, value in run.setting._asdict().items()],
        *[lit(score).cast("double").alias(name) for name, score in run.scores.items()],
    )


def _train_and_load_forest(films: DataFrame, model: BoxOfficeModel) -> Forest:
    workspace = Workspace.scratch(films.sparkSession)
    jobs.deploy_untuned(workspace, films, model)
    return jobs.load_forests(workspace, model)[0]
