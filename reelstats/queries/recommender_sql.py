"""Brute-force DuckDB reference SQL for the queries that use stored factor vectors."""

from reelstats.queries.inputs_sql import (
    DISPLAYED_FILMS,
    FILM_MAPPING,
    LIKED_FILMS,
    MAPPED_RATINGS,
)

_SCORE = (
    "list_dot_product(user_factors.features::DOUBLE[], item_factors.features::DOUBLE[])"
)


def _profile_entries(likes: str, key: str) -> str:
    return f"""
        SELECT {key}, dim_no::INT AS dim_no, avg(entry::DOUBLE) AS weight, count(*)::INT AS likes
        FROM (FROM {likes} JOIN item_factors USING (film_id)),
            unnest(features) WITH ORDINALITY AS entries(entry, dim_no)
        GROUP BY 1, 2"""


def _similar_film_candidates(likes: str, key: str) -> str:
    """Build a query for films with cosine similarity to the profile above 0.6, excluding liked films."""
    return f"""
        SELECT {key}, film_id, list_dot_product(taste, traits) / nullif(
            sqrt(list_dot_product(taste, taste)) * sqrt(list_dot_product(traits, traits)), 0
        ) AS cosine
        FROM (
            FROM (SELECT {key}, list(weight ORDER BY dim_no) AS taste
                    FROM ({_profile_entries(likes, key)}) GROUP BY 1),
                (SELECT film_id, features::DOUBLE[] AS traits FROM item_factors)
        ) ANTI JOIN {likes} USING ({key}, film_id)
        WHERE cosine > 0.6"""


def _top_five(scores_sql: str, key: str, score_column: str) -> str:
    return f"""
        SELECT {key}, (row_number() OVER (
            PARTITION BY {key} ORDER BY round({score_column}, 9) DESC, film_id))::INT AS pick_no,
            film_id, {score_column}
        FROM ({scores_sql}) QUALIFY pick_no <= 5"""


_ALL_SCORES = (
    f"SELECT user_id, film_id, {_SCORE} AS score FROM user_factors, item_factors"
)

_UNSEEN_SCORES = f"""
    FROM ({_ALL_SCORES}) SEMI JOIN movie_info USING (film_id)
        ANTI JOIN {MAPPED_RATINGS} USING (user_id, film_id)"""

_COLD_START_LIKES = f"""(
    SELECT DISTINCT user_id, film_id FROM {MAPPED_RATINGS} ANTI JOIN user_factors USING (user_id)
    WHERE rating >= 4 AND user_id IS NOT NULL)"""

_SINGLE_LIKES = "(SELECT film_id AS liked_id, film_id FROM item_factors)"

PREDICT_RATINGS = f"""
    SELECT user_id, film_id, rating, {_SCORE} AS prediction
    FROM {MAPPED_RATINGS} JOIN user_factors USING (user_id) JOIN item_factors USING (film_id)"""

RATING_RMSE = f"""
    SELECT count(*) AS scored, (SELECT count(rating) FROM {MAPPED_RATINGS}) - count(*) AS dropped,
        sqrt(avg((rating - prediction) ^ 2)) AS rmse,
        sqrt(avg((rating - mean) ^ 2)) AS baseline_rmse
    FROM (SELECT *, avg(rating) OVER () AS mean FROM ({PREDICT_RATINGS})
        WHERE rating IS NOT NULL)"""

RECOMMEND_FOR_USERS = _top_five(_ALL_SCORES, "user_id", "score")

PUBLISH_USER_RECS = f"""
    SELECT user_id,
        string_agg(format('{{}}:{{:.2f}}', film_id, score), ',' ORDER BY pick_no) AS picks
    FROM ({RECOMMEND_FOR_USERS}) GROUP BY user_id"""

RECOMMEND_UNSEEN_FILMS = f"""
    SELECT picks.*, coalesce(title, 'Unknown') AS title
    FROM ({_top_five(_UNSEEN_SCORES, "user_id", "score")}) AS picks
        JOIN movie_info USING (film_id)"""

RECOMMEND_COLD_USERS = _top_five(
    _similar_film_candidates(_COLD_START_LIKES, "user_id"), "user_id", "cosine"
)

SIMILAR_FILMS = f"""
    SELECT liked_id AS film_id, pick_no, picks.film_id AS similar_film_id, cosine
    FROM ({_top_five(_similar_film_candidates(_SINGLE_LIKES, "liked_id"), "liked_id", "cosine")}) AS picks"""

TASTE_PROFILE = _profile_entries(LIKED_FILMS, "request_id")

RECOMMEND_FROM_LIKES = f"""
    SELECT picks.*, format('{{:.1f}}', 5 * cosine) AS score_text, title, genres
    FROM ({_top_five(_similar_film_candidates(LIKED_FILMS, "request_id"), "request_id", "cosine")}) AS picks
        JOIN {DISPLAYED_FILMS} USING (film_id)"""

LIKE_CANDIDATE_COUNTS = f"""
    SELECT request_id, count(cosine) AS candidates, max(cosine) AS best_cosine,
        avg(cosine) AS mean_cosine
    FROM (SELECT DISTINCT request_id FROM ({TASTE_PROFILE}))
        LEFT JOIN ({_similar_film_candidates(LIKED_FILMS, "request_id")}) USING (request_id)
    GROUP BY request_id"""

_LIKES = f"""(
    SELECT user_id, film_id, max(rated_at) AS liked_at
    FROM raw_ratings JOIN {FILM_MAPPING} USING (movie_id) SEMI JOIN item_factors USING (film_id)
    WHERE rating >= 4 AND user_id IS NOT NULL
    GROUP BY 1, 2)"""

BACKTEST_LIKE_RECOMMENDATIONS = f"""
    WITH ordered AS (
        SELECT user_id, film_id, row_number() OVER (
            PARTITION BY user_id ORDER BY liked_at DESC NULLS LAST, film_id) = 1 AS is_hidden
        FROM {_LIKES}
    ), shown AS (
        SELECT user_id, film_id FROM ordered WHERE NOT is_hidden
    ), profiles AS (
        SELECT user_id, list(weight ORDER BY dim_no) AS taste, max(likes)::BIGINT AS likes
        FROM ({_profile_entries("shown", "user_id")}) GROUP BY 1
    ), places AS (
        SELECT user_id, film_id, row_number() OVER (
            PARTITION BY user_id ORDER BY round(cosine, 9) DESC, film_id) AS place
        FROM ({_similar_film_candidates("shown", "user_id")}))
    SELECT user_id, film_id, likes,
        if(list_dot_product(taste, features::DOUBLE[]) = 0, 0,
            list_cosine_similarity(taste, features::DOUBLE[])) AS cosine,
        place, coalesce(place <= 5, false) AS hit
    FROM ordered JOIN profiles USING (user_id) JOIN item_factors USING (film_id)
        LEFT JOIN places USING (user_id, film_id)
    WHERE is_hidden"""

_POPULARITY = f"""
    SELECT user_id, film_id, fans FROM user_factors, (
        SELECT film_id, count(user_id) AS fans
        FROM item_factors LEFT JOIN {_LIKES} USING (film_id) GROUP BY 1)"""

RECOMMENDATION_QUALITY = f"""
    WITH picks AS (
        SELECT method, user_id, film_id, pick_no, likes, liked.user_id IS NOT NULL AS is_liked
        FROM (
            SELECT 'model' AS method, * FROM ({RECOMMEND_FOR_USERS})
            UNION ALL SELECT 'popular', * FROM ({_top_five(_POPULARITY, "user_id", "fans")})
        ) JOIN (SELECT user_id, count(*) AS likes FROM {_LIKES} GROUP BY 1) USING (user_id)
            LEFT JOIN {_LIKES} AS liked USING (user_id, film_id)
    ), per_user AS (
        SELECT method, user_id, likes, sum(is_liked::INT) AS hits,
            sum(is_liked::INT / log2(pick_no + 1))
                / sum((pick_no <= likes)::INT / log2(pick_no + 1)) AS ndcg
        FROM picks GROUP BY 1, 2, 3)
    SELECT method, count(user_id) AS users, avg(hits / 5) AS precision_at_5,
        avg(hits / likes) AS recall_at_5, avg(ndcg) AS ndcg_at_5,
        max(picked) / (SELECT count(*) FROM item_factors) AS coverage
    FROM (VALUES ('model'), ('popular')) AS methods(method)
        LEFT JOIN per_user USING (method)
        LEFT JOIN (SELECT method, count(DISTINCT film_id) AS picked FROM picks GROUP BY 1)
            USING (method)
    GROUP BY 1"""
