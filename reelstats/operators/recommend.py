"""Rating predictions and recommendations from user and film vectors.

User vectors have columns ``user_id`` and ``features``; film vectors have ``film_id`` and
``features``. Pass ``approx_top_matches`` as ``search`` for faster, approximate results.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    greatest,
    isnotnull,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from reelstats.functions import display
from reelstats.functions.vectors import dot, mean_vector, unit_vector
from reelstats.operators.catalog import translate_genres
from reelstats.operators.evaluation import rmse
from reelstats.operators.joins import join_lookup, join_narrow_lookup
from reelstats.operators.requests import parse_liked_films
from reelstats.operators.vector_search import (
    FilmSearch,
    compute_match_statistics,
    top_matches,
)
from reelstats.scratch import checkpoint

NUM_RECOMMENDATIONS = 5

# Matches must exceed this cosine similarity. Similarity is displayed on a five-star scale.
MIN_COSINE = 0.6
MAX_STARS = 5

# Ratings at or above this threshold count as likes.
MIN_LIKED_RATING = 4

SearchFn = Callable[..., DataFrame]


def get_vector_dimension(vectors: DataFrame) -> int:
    """Return the dimension shared by the ``features`` vectors, or 1 if there are no rows."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 1


def filter_ratings_with_film_vectors(
    ratings: DataFrame, film_vectors: DataFrame
) -> DataFrame:
    """Return the ratings of films that have a vector.

    If the ratings come directly from ``map_ratings``, Spark pushes this filter down to the mapping,
    so that join already drops the other ratings. On stored ratings it requires a separate shuffle.
    """
    film_ids = film_vectors.select("film_id")
    return join_narrow_lookup(ratings, film_ids, "film_id", "left_semi").select(
        *ratings.columns
    )


def predict_ratings(
    pairs: DataFrame,
    user_vectors: DataFrame,
    film_vectors: DataFrame,
    keep_unknown: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Add the ``prediction`` for each row's ``user_id`` and ``film_id``.

    Rows whose user or film has no vector are dropped, or get a null prediction with
    ``keep_unknown``. Pass the vector dimension as ``width`` to avoid looking it up.
    """
    how = "left" if keep_unknown else "inner"
    users = user_vectors.select("user_id", col("features").alias("taste"))
    films = film_vectors.select("film_id", col("features").alias("traits"))
    # Repeated user vectors compress well when sorted by user. Re-sorting them would cause a spill.
    with_user_vectors = join_lookup(pairs, users, "user_id", how)
    joined = join_narrow_lookup(with_user_vectors, films, "film_id", how)
    prediction = dot("taste", "traits", width or get_vector_dimension(film_vectors))
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def compute_rating_rmse(
    ratings: DataFrame, user_vectors: DataFrame, film_vectors: DataFrame
) -> DataFrame:
    """Return one row with the ``rmse`` and counts of ratings ``scored`` and ``dropped`` (no vector).

    ``baseline_rmse`` is the error of always predicting the mean of the scored ratings.
    """
    rating = col("rating")
    prediction = col("prediction")
    valid_ratings = ratings.filter(rating.isNotNull())
    return predict_ratings(
        valid_ratings, user_vectors, film_vectors, keep_unknown=True
    ).agg(
        F.count(prediction).alias("scored"),
        count_if(prediction.isNull()).alias("dropped"),
        rmse(rating, prediction).alias("rmse"),
        stddev_pop(when(prediction.isNotNull(), rating)).alias("baseline_rmse"),
    )


def recommend_for_users(
    user_vectors: DataFrame,
    film_vectors: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    seen: DataFrame | None = None,
    search: SearchFn = top_matches,
) -> DataFrame:
    """Return each user's top films by predicted rating, with ``pick_no`` and ``score``.

    Already rated films remain candidates unless those user-film pairs are passed as ``seen``.
    """
    queries = user_vectors.withColumnRenamed("user_id", "query_id")
    excluded = None if seen is None else _as_exclusions(seen, "user_id")
    recommendations = search(queries, film_vectors, count, excluded=excluded)
    return recommendations.withColumnRenamed("query_id", "user_id")


def recommend_unseen(
    user_vectors: DataFrame,
    film_vectors: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return each user's top catalogue films that they have not rated, with titles."""
    candidates = film_vectors.join(catalog, "film_id", "left_semi")
    return with_titles(
        recommend_for_users(user_vectors, candidates, seen=ratings), catalog
    )


def format_recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Format each user's recommendations as a ranked ``picks`` string, e.g. ``31:4.50,8:4.25``."""
    entry = concat_ws(":", "film_id", display.format_plain_number(col("score"), 2))
    ranked = sort_array(collect_list(struct("pick_no", entry.alias("entry"))))
    return recommendations.groupBy("user_id").agg(
        array_join(ranked["entry"], ",").alias("picks")
    )


def build_taste_profiles(
    likes: DataFrame, film_vectors: DataFrame, key: str = "request_id"
) -> DataFrame:
    """Compute the mean liked-film vector (``features``) and number of ``likes`` per ``key``.

    Duplicate likes are counted each time. Films without a vector are skipped.
    """
    mean = mean_vector("features", get_vector_dimension(film_vectors))
    return (
        join_lookup(likes, film_vectors.select("film_id", "features"), "film_id")
        .groupBy(key)
        .agg(mean.alias("features"), F.count("*").alias("likes"))
    )


def recommend_from_likes(
    likes: DataFrame,
    film_vectors: DataFrame,
    key: str = "request_id",
    count: int = NUM_RECOMMENDATIONS,
    min_cosine: float = MIN_COSINE,
    search: SearchFn = top_matches,
) -> DataFrame:
    """Return the films most similar to each ``key``'s taste profile, excluding its liked films.

    Each result has its rank in ``pick_no`` and its similarity in ``cosine``.
    """
    profiles, excluded = _build_profile_queries(likes, film_vectors, key)
    recommendations = search(
        profiles, normalize_vectors(film_vectors), count, min_cosine, excluded
    )
    return recommendations.withColumnsRenamed({"query_id": key, "score": "cosine"})


def build_like_recommender(film_vectors: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`recommend_from_likes` callable that reuses one search across batches."""
    search = FilmSearch(normalize_vectors(film_vectors))

    def run_search(profiles: DataFrame, _films: DataFrame, *options) -> DataFrame:
        return search.top_matches(profiles, *options)

    return lambda likes: recommend_from_likes(likes, film_vectors, search=run_search)


def summarize_like_candidates(
    likes: DataFrame, film_vectors: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the count and the max and mean cosine of films above the threshold, per request."""
    profiles, excluded = _build_profile_queries(likes, film_vectors, "request_id")
    statistics = compute_match_statistics(
        profiles, normalize_vectors(film_vectors), min_cosine, excluded
    )
    return statistics.toDF("request_id", "candidates", "best_cosine", "mean_cosine")


def serve_like_requests(
    like_requests: DataFrame,
    film_vectors: DataFrame,
    catalog: DataFrame,
    genre_names: DataFrame,
) -> DataFrame:
    """Return display-ready recommendations for user-entered lists of liked films.

    Films missing from the catalogue are dropped after ranking, which leaves gaps in ``pick_no``.
    """
    recommendations = recommend_from_likes(
        parse_liked_films(like_requests), film_vectors
    )
    stars = display.format_plain_number(col("cosine") * MAX_STARS, 1)
    enriched = with_titles(
        recommendations.withColumn("score_text", stars), catalog, "genres"
    )
    return translate_genres(enriched, genre_names)


def recommend_cold_users(
    ratings: DataFrame, user_vectors: DataFrame, film_vectors: DataFrame
) -> DataFrame:
    """Recommend films to cold-start users (no vector), treating their high ratings as likes."""
    cold_ratings = join_narrow_lookup(
        ratings, user_vectors.select("user_id"), "user_id", "left_anti"
    )
    # Spark skips skew-join optimization when a later step would reuse the join's partitioning.
    # Recomputing the join key, as join_lookup does, hides that partitioning from the planner.
    cold_ratings = cold_ratings.withColumn("user_id", greatest("user_id", "user_id"))
    likes = filter_liked_ratings(cold_ratings).select("user_id", "film_id").distinct()
    search = partial(top_matches, distinct_exclusions=True)
    return recommend_from_likes(likes, film_vectors, key="user_id", search=search)


def find_similar_films(
    film_vectors: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return each film's nearest neighbours as ``pick_no``, ``similar_film_id`` and ``cosine``."""
    films = normalize_vectors(film_vectors)
    queries = films.withColumnRenamed("film_id", "query_id")
    matches = top_matches(
        queries, films, count, min_cosine, _as_exclusions(films, "film_id")
    )
    return matches.toDF("film_id", "pick_no", "similar_film_id", "cosine")


def with_titles(
    recommendations: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add ``title`` and ``extra_columns`` from the catalogue, dropping unmatched films."""
    title = display.fill_unknown(col("title")).alias("title")
    film_details = catalog.select("film_id", title, *extra_columns)
    return join_lookup(recommendations, film_details, "film_id").select(
        *recommendations.columns, "title", *extra_columns
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to unit length so that dot products equal cosine similarities."""
    return vectors.withColumn("features", unit_vector(col("features")))


def filter_liked_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings of at least ``MIN_LIKED_RATING`` that have a non-null ``user_id``."""
    return ratings.filter((col("rating") >= MIN_LIKED_RATING) & isnotnull("user_id"))


def _build_profile_queries(
    likes: DataFrame, film_vectors: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the normalized taste profiles and the liked films to exclude from their results."""
    liked_films = checkpoint(_as_exclusions(likes, key))
    return (
        normalize_vectors(build_taste_profiles(liked_films, film_vectors, "query_id")),
        liked_films,
    )


def _as_exclusions(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.select(col(key).alias("query_id"), "film_id")
