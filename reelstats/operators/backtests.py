"""Offline evaluation of recommendations and forecasts against actual likes and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    log,
    log2,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from reelstats.functions.vectors import dot
from reelstats.operators import evaluation, features, forecasts, recommend
from reelstats.operators.films import clean_films
from reelstats.operators.forests import LOG_REVENUE, PROFITABLE, fit_forest
from reelstats.operators.joins import join_lookup
from reelstats.operators.recommend import MIN_COSINE, NUM_RECOMMENDATIONS
from reelstats.operators.vector_search import FilmSearch
from reelstats.operators.vector_tasks import films_ahead
from reelstats.scratch import checkpoint
from reelstats.session import create_local_df, run_concurrently


def evaluate_leave_one_out(ratings: DataFrame, film_vectors: DataFrame) -> DataFrame:
    """Hold out each user's latest like and rank it among recommendations from their other likes.

    ``ratings`` must include ``rated_at``; nulls sort as oldest, and ties go to the lower film id.
    Users with only one like are omitted. ``place`` is the rank, or null if the film does not pass
    the similarity threshold, and ``hit`` indicates whether it would be served. Higher-ranked films
    are counted without being materialized.
    """
    likes = checkpoint(
        _get_liked_films(ratings, film_vectors, F.max("rated_at").alias("rated_at"))
    )
    latest_film_id = max_by("film_id", struct("rated_at", bitwise_not("film_id")))
    held_out = checkpoint(likes.groupBy("user_id").agg(latest_film_id.alias("film_id")))
    train_likes = likes.join(held_out, ["user_id", "film_id"], "left_anti")
    profiles = recommend.normalize_vectors(
        recommend.build_taste_profiles(train_likes, film_vectors, "user_id")
    )

    films = recommend.normalize_vectors(film_vectors)
    film_factors = films.select("film_id", col("features").alias("traits"))
    cosine = dot("features", "traits", recommend.get_vector_dimension(film_vectors))
    test_cases = join_lookup(
        profiles.join(held_out, "user_id"), film_factors, "film_id"
    )
    test_cases = checkpoint(test_cases.withColumn("cosine", cosine).drop("traits"))

    queries = test_cases.filter(col("cosine") > MIN_COSINE).select(
        col("user_id").alias("query_id"),
        "features",
        lit(MIN_COSINE).alias("floor"),
        col("film_id").alias("rival_id"),
        col("cosine").alias("rival_score"),
    )
    excluded = likes.select(col("user_id").alias("query_id"), "film_id")
    ranks = (
        FilmSearch(films)
        .scan(queries, excluded, films_ahead, "query_id bigint, ahead bigint")
        .groupBy(col("query_id").alias("user_id"))
        .agg((F.sum("ahead") + 1).alias("place"))
    )
    hit = coalesce(col("place") <= NUM_RECOMMENDATIONS, lit(False)).alias("hit")
    ranked = test_cases.join(ranks, "user_id", "left")
    return ranked.select("user_id", "film_id", "likes", "cosine", "place", hit)


def evaluate_ranking(
    ratings: DataFrame, user_vectors: DataFrame, film_vectors: DataFrame
) -> DataFrame:
    """Compute ranking metrics for the ``model`` and for a most-``popular`` baseline.

    Metrics are averaged over stored users who like at least one stored film, and are null if there
    are none. ``coverage`` is the fraction of films recommended to at least one user.
    """
    likes = checkpoint(_get_liked_films(ratings, film_vectors, lit(1).alias("liked")))
    like_counts = likes.groupBy("user_id").agg(count("*").alias("likes"))
    users = checkpoint(
        user_vectors.select("user_id", "features").join(like_counts, "user_id")
    )

    popularity = (
        likes.select("film_id")
        .union(film_vectors.select("film_id"))
        .groupBy("film_id")
        .count()
    )
    top_film_ids = [
        row.film_id
        for row in popularity.orderBy(desc("count"), "film_id").take(
            NUM_RECOMMENDATIONS
        )
    ]
    baseline_recs = users.select(
        lit("popular"), "user_id", posexplode(lit(top_film_ids).cast("array<bigint>"))
    ).withColumn("pos", col("pos") + 1)
    model_recs = recommend.recommend_for_users(users, film_vectors).select(
        lit("model").alias("method"), "user_id", "pick_no", "film_id"
    )
    recommendations = checkpoint(model_recs.union(baseline_recs))

    relevance = zeroifnull("liked")
    discount = 1 / log2(col("pick_no") + 1)
    ideal_dcg = F.sum(when(col("pick_no") <= col("likes"), discount))
    scores = (
        recommendations.join(likes, ["user_id", "film_id"], "left")
        .join(users, "user_id")
        .groupBy("method", "user_id", "likes")
        .agg(
            F.sum(relevance).alias("hits"),
            (F.sum(relevance * discount) / ideal_dcg).alias("ndcg"),
        )
        .groupBy("method")
        .agg(
            count("*").alias("users"),
            avg(col("hits") / NUM_RECOMMENDATIONS).alias(
                f"precision_at_{NUM_RECOMMENDATIONS}"
            ),
            avg(col("hits") / col("likes")).alias(f"recall_at_{NUM_RECOMMENDATIONS}"),
            avg("ndcg").alias(f"ndcg_at_{NUM_RECOMMENDATIONS}"),
        )
    )
    coverage = (count_distinct("film_id") / max(film_vectors.count(), 1)).alias(
        "coverage"
    )
    return (
        create_local_df(
            ratings.sparkSession, [("model",), ("popular",)], "method string"
        )
        .join(scores, "method", "left")
        .join(recommendations.groupBy("method").agg(coverage), "method", "left")
        .fillna({"users": 0})
    )


def backtest_forecasts(raw_movies: DataFrame) -> DataFrame:
    """Score films that have reported figures with both forests, before and after business rules.

    20% of these films are ``held_out`` from training. Every row carries the same holdout metrics:
    log revenue RMSE and profit verdict accuracy, for both ``raw`` and ``served`` predictions.
    """
    reported = raw_movies.filter("budget > 0 AND revenue > 0")
    examples = evaluation.with_split_columns(
        reported.dropna(subset=["popularity", "runtime"]), ["film_id"]
    )
    train_films = clean_films(raw_movies).join(
        examples.filter("held_out"), "film_id", "left_anti"
    )
    revenue_forest, profit_forest = run_concurrently(
        raw_movies.sparkSession,
        lambda: fit_forest(features.build_revenue_examples(train_films), LOG_REVENUE),
        lambda: fit_forest(features.build_profit_examples(train_films), PROFITABLE),
    )
    labels = {
        "earned": col("revenue"),
        "profitable": features.is_profitable().cast("int"),
    }
    predictions = checkpoint(
        features.with_floored_log_features(examples.withColumns(labels))
        .transform(forecasts.with_revenue_forecast, revenue_forest)
        .transform(forecasts.with_profit_verdict, profit_forest)
        .select(
            "film_id",
            col("earned").alias("revenue"),
            "profitable",
            "held_out",
            "raw_revenue",
            col("revenue").alias("served_revenue"),
            col("prediction").alias("raw_profit"),
            when(col("forced_loss"), 0)
            .otherwise(col("prediction"))
            .alias("served_profit"),
        )
    )
    variants = ("raw", "served")
    profitable = col("profitable")
    metrics = {
        **{
            f"{v}_rmse": evaluation.rmse(log("revenue"), log(f"{v}_revenue"))
            for v in variants
        },
        **{
            f"{v}_accuracy": evaluation.accuracy(profitable, col(f"{v}_profit"))
            for v in variants
        },
    }
    scores = predictions.filter("held_out").agg(*metrics.values()).first()
    return predictions.withColumns(
        {
            name: lit(score).cast("double")
            for name, score in zip(metrics, scores, strict=True)
        }
    )


def _get_liked_films(
    ratings: DataFrame, film_vectors: DataFrame, agg_expr: Column
) -> DataFrame:
    """Return one row per user and liked film, limited to films that have a vector."""
    likes = (
        recommend.filter_liked_ratings(ratings)
        .groupBy("user_id", "film_id")
        .agg(agg_expr)
    )
    return join_lookup(likes, film_vectors.select("film_id"), "film_id", "left_semi")
