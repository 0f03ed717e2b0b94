"""DuckDB reference SQL for the segment queries that require no model fitting."""

from reelstats.queries.inputs_sql import CLEAN_FILMS, IS_CLUSTERABLE


def _z_score(column: str) -> str:
    stddev = f"nullif(stddev_samp({column}) OVER (), 0)"
    return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0)"


def _sq_distance(left: str, right: str) -> str:
    feature_columns = ("z_budget", "z_popularity", "z_vote")
    return " + ".join(
        f"({left}.{column} - {right}.{column}) ^ 2" for column in feature_columns
    )


CLUSTERING_INPUT = f"""
    SELECT film_id, title, budget, popularity, vote_average, genres || ' ' || keywords AS text
    FROM {CLEAN_FILMS} WHERE {IS_CLUSTERABLE}"""

_POINTS = f"""(
    SELECT film_id, eligible.budget, popularity, vote_average, cluster_id,
        {_z_score("eligible.budget")} AS z_budget, {_z_score("popularity")} AS z_popularity,
        {_z_score("vote_average")} AS z_vote
    FROM ({CLUSTERING_INPUT}) AS eligible LEFT JOIN movie_info USING (film_id))"""

TOKENIZE_FILM_TEXT = rf"""
    SELECT film_id, token_no::INT AS token_no, token
    FROM ({CLUSTERING_INPUT}), unnest(regexp_split_to_array(lower(text), '[ \t-\r]'))
        WITH ORDINALITY AS tokens(token, token_no)"""

STANDARDIZE_FEATURES = f"SELECT film_id, z_budget, z_popularity, z_vote FROM {_POINTS}"

NAME_SEGMENTS = """
    SELECT film_id, CASE
        WHEN b > 100e6 THEN if(p > 80, '超级大片', '高投资制作')
        WHEN b > 50e6 THEN if(p > 40, '热门商业片', '高成本制作')
        WHEN b > 25e6 THEN CASE WHEN p > 15 AND v > 6.5 THEN '口碑佳作' WHEN p < 5 THEN '冷门中等片'
            WHEN v > 6.0 THEN '中等制作精品' ELSE '中等制作' END
        WHEN b > 10e6 THEN CASE WHEN p > 20 AND v > 6.5 THEN '热门中小片'
            WHEN v > 6.8 THEN '中小成本佳片' WHEN p > 15 THEN '中小成本热片' ELSE '中小成本' END
        WHEN b > 5e6 THEN CASE WHEN v > 7.0 THEN '独立佳片' WHEN p > 15 THEN '小成本热片'
            WHEN v > 6.5 THEN '小成本精品' ELSE '小成本制作' END
        WHEN v > 7.0 THEN '独立佳片'
        WHEN p < 5 AND v < 5.5 THEN '小众低分片'
        ELSE '超低成本' END AS segment_name
    FROM (SELECT film_id, budget AS b, popularity AS p, vote_average AS v FROM raw_movies)
    WHERE b + p + v IS NOT NULL"""

CLUSTER_PROFILE = f"""
    SELECT cluster_id, count(*) AS films, avg(budget) AS avg_budget,
        avg(popularity) AS avg_popularity, avg(vote_average) AS avg_vote,
        (row_number() OVER (ORDER BY avg(budget) DESC, cluster_id))::INT AS place
    FROM {_POINTS} WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""

ASSIGN_CLUSTERS = f"""
    WITH point AS (FROM {_POINTS}),
    centre AS (
        SELECT cluster_id, avg(z_budget) AS z_budget, avg(z_popularity) AS z_popularity,
            avg(z_vote) AS z_vote
        FROM point GROUP BY cluster_id)
    SELECT film_id, centre.cluster_id, {_sq_distance("point", "centre")} AS sq_distance,
        point.cluster_id AS stored_cluster_id
    FROM point JOIN centre ON centre.cluster_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY sq_distance, centre.cluster_id) = 1"""

PUBLISH_SEGMENTS = f"""
    WITH usual_names AS (
        SELECT cluster_id, cluster_name FROM movie_info WHERE cluster_name <> ''
        GROUP BY cluster_id, cluster_name
        QUALIFY row_number() OVER (
            PARTITION BY cluster_id ORDER BY count(*) DESC, cluster_name) = 1),
    placed AS (
        SELECT film_id, cluster_id, coalesce(cluster_name, '类别' || cluster_id) AS cluster_name
        FROM ({ASSIGN_CLUSTERS}) LEFT JOIN usual_names USING (cluster_id)
        WHERE stored_cluster_id IS NULL)
    SELECT film_id, title, genres, budget, revenue,
        coalesce(placed.cluster_id, movie_info.cluster_id) AS cluster_id,
        coalesce(placed.cluster_name, movie_info.cluster_name) AS cluster_name
    FROM movie_info FULL JOIN placed USING (film_id)"""

SEGMENT_SILHOUETTE = f"""
    WITH member AS (FROM {_POINTS} WHERE cluster_id IS NOT NULL),
    to_cluster AS (
        SELECT member.film_id, other.cluster_id = member.cluster_id AS own,
            avg({_sq_distance("member", "other")}) AS distance
        FROM member JOIN member AS other ON other.film_id <> member.film_id
        GROUP BY member.film_id, member.cluster_id, other.cluster_id),
    scored AS (
        SELECT cluster_id, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b,
            CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
        FROM member LEFT JOIN to_cluster USING (film_id) GROUP BY film_id, cluster_id)
    SELECT cluster_id, count(*) AS films, avg(score) AS silhouette,
        (SELECT avg(score) FROM scored) AS overall
    FROM scored GROUP BY cluster_id"""
