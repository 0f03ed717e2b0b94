"""Queries that train the recommender or serve results from its stored factor vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from reelstats.operators import backtests, evaluation, factorization, recommend
from reelstats.operators.joins import prefilter_by_lookup
from reelstats.operators.ratings import map_ratings
from reelstats.operators.requests import parse_liked_films
from reelstats.operators.user_refit import refit_users
from reelstats.operators.vector_search import approx_top_matches
from reelstats.operators.vector_tasks import RANKED_DECIMALS
from reelstats.plans import recommender as jobs
from reelstats.queries.inputs import load_film_mapping, load_mapped_ratings
from reelstats.session import create_local_df
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.workspace import Workspace


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings deterministically into a 20% holdout set and three cross-validation folds."""
    raw_ratings = read_table(spark, data_dir, "raw_ratings")
    return evaluation.with_split_columns(raw_ratings, raw_ratings.columns).drop(
        "rated_at"
    )


def fit_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a latent factor vector for every user and film using all ratings."""
    factors = factorization.factorize(load_mapped_ratings(spark, data_dir))
    user_factors = factors.users.select(lit("user"), "user_id", "ratings", "features")
    item_factors = factors.films.select(lit("film"), "film_id", "ratings", "features")
    return user_factors.union(item_factors).toDF(
        "side", "entity_id", "ratings", "features"
    )


def holdout_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its prediction from a model trained without the holdout set."""
    split_df = factorization.split_ratings(load_mapped_ratings(spark, data_dir))
    factors = factorization.RatingMatrix(split_df.filter(~col("held_out"))).factorize()
    return recommend.predict_ratings(
        split_df.drop("fold", "copy_no"), *factors, keep_unknown=True
    )


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of the four hyperparameter combinations, flagging the best."""
    split_df = factorization.split_ratings(load_mapped_ratings(spark, data_dir))
    rmse_by_params = factorization.RatingMatrix(
        split_df.filter(~col("held_out"))
    ).cross_validate()
    best_params = evaluation.select_best_params(rmse_by_params)
    return create_local_df(
        spark,
        [
            (params.rank, str(params.reg), rmse, params == best_params)
            for params, rmse in rmse_by_params.items()
        ],
        "factor_rank int, reg string, mean_rmse double, chosen boolean",
    )


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, train and save the recommender, and return the five published recommendations per user."""
    run = jobs.train_recommender(
        Workspace.scratch(spark), load_mapped_ratings(spark, data_dir)
    )
    return run.picks.withColumns(
        {
            "score": F.round("score", RANKED_DECIMALS),
            "factor_rank": lit(run.setting.rank),
            "reg": lit(run.setting.reg),
            "rmse": lit(run.rmse).cast("double"),
        }
    )


def refit_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit non-negative user factors to the current ratings, holding the stored item factors fixed."""
    return refit_users(
        load_mapped_ratings(spark, data_dir),
        read_table(spark, data_dir, "item_factors"),
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rating whose user and film both have stored factors."""
    ratings = load_mapped_ratings(spark, data_dir)
    user_factors, item_factors = _read_factors(spark, data_dir)
    prefiltered = prefilter_by_lookup(
        recommend.filter_ratings_with_film_vectors(ratings, item_factors),
        user_factors,
        "user_id",
    )
    return recommend.predict_ratings(prefiltered, user_factors, item_factors)


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's RMSE on the current ratings and the number of cold-start rows dropped."""
    return recommend.compute_rating_rmse(
        load_mapped_ratings(spark, data_dir), *_read_factors(spark, data_dir)
    )


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring films for each user in the stored model."""
    return recommend.recommend_for_users(*_read_factors(spark, data_dir))


def approx_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five films per stored user, using approximate search to avoid scoring every film."""
    recommendations = recommend.recommend_for_users(
        *_read_factors(spark, data_dir), search=approx_top_matches
    )
    return recommendations.select("user_id", "film_id", "score", "pick_no")


def publish_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stored user's top five films to ``user_recs`` and return the table."""
    workspace = Workspace.scratch(spark)
    jobs.publish_user_recs(workspace, recommend_for_users(spark, data_dir))
    return workspace.user_recs.read()


def recommend_unseen_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored user's top five catalogue films among those they have not rated."""
    ratings = load_mapped_ratings(spark, data_dir)
    catalog = read_table(spark, data_dir, "movie_info")
    return recommend.recommend_unseen(*_read_factors(spark, data_dir), ratings, catalog)


def recommend_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five films per cold-start user, based on the films they rated highly."""
    ratings = load_mapped_ratings(spark, data_dir)
    user_factors, item_factors = _read_factors(spark, data_dir)
    return recommend.recommend_cold_users(
        recommend.filter_ratings_with_film_vectors(ratings, item_factors),
        user_factors,
        item_factors,
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five nearest neighbours of each film by cosine similarity."""
    return recommend.find_similar_films(read_table(spark, data_dir, "item_factors"))


def taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vector of each request's liked films, with one row per dimension."""
    profile_weights = recommend.build_taste_profiles(
        *_read_likes_and_vectors(spark, data_dir)
    ).select(
        "request_id",
        posexplode("features").alias("dim_no", "weight"),
        col("likes").cast("int"),
    )
    return profile_weights.withColumn("dim_no", col("dim_no") + 1)


def recommend_from_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five films per like request, formatted for display."""
    table_names = "like_requests", "item_factors", "movie_info", "genre_names"
    return recommend.serve_like_requests(*read_tables(spark, data_dir, *table_names))


def approx_like_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five films per like request using approximate nearest neighbour search."""
    likes, item_factors = _read_likes_and_vectors(spark, data_dir)
    recommendations = recommend.recommend_from_likes(
        likes, item_factors, search=approx_top_matches
    )
    return recommendations.select("request_id", "film_id", "cosine", "pick_no")


def like_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films above the similarity threshold for each like request."""
    return recommend.summarize_like_candidates(
        *_read_likes_and_vectors(spark, data_dir)
    )


def retrain_and_recommend_from_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the current ratings, then save and reload the model to serve all like requests."""
    workspace = Workspace.scratch(spark)
    jobs.store_recommender(
        workspace, factorization.factorize(load_mapped_ratings(spark, data_dir))
    )
    likes = parse_liked_films(read_table(spark, data_dir, "like_requests"))
    recommendations = recommend.recommend_from_likes(
        likes, jobs.load_recommender(workspace).films
    )
    return recommendations.withColumn("cosine", F.round("cosine", RANKED_DECIMALS))


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, NDCG and coverage for the stored model and a popularity baseline."""
    return backtests.evaluate_ranking(
        load_mapped_ratings(spark, data_dir), *_read_factors(spark, data_dir)
    )


def backtest_like_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest like and rank it among recommendations from their other likes."""
    raw_ratings, item_factors = read_tables(
        spark, data_dir, "raw_ratings", "item_factors"
    )
    timestamped_ratings = map_ratings(
        raw_ratings, load_film_mapping(spark, data_dir), "rated_at"
    )
    return backtests.evaluate_leave_one_out(timestamped_ratings, item_factors)


def _read_factors(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "user_factors", "item_factors")


def _read_likes_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    like_requests, item_factors = read_tables(
        spark, data_dir, "like_requests", "item_factors"
    )
    return parse_liked_films(like_requests), item_factors
