"""DuckDB reference SQL for the curation queries."""

from reelstats.queries.inputs_sql import (
    IS_CLUSTERABLE,
    IS_PROFIT_EXAMPLE,
    IS_REVENUE_EXAMPLE,
    LATEST_LINKS,
    MAPPED_RATINGS,
    NORMALIZED_FILMS,
    clean_text,
    parse_iso_date,
    parse_json_list,
    extract_top_names,
    with_imputed_amounts,
)

FIRST_DIRECTOR = f"""[member ->> '$.name' FOR member IN {parse_json_list("crew_json")}
    IF (member ->> '$.job') = 'Director'][1]"""

FILM_DIRECTORS = f"""
    SELECT film_id, coalesce(nullif({clean_text(FIRST_DIRECTOR)}, ''), 'Unknown') AS director
    FROM raw_credits"""

CURATE_MOVIES = f"""
    WITH credited AS (
        SELECT * EXCLUDE (release_date, director), coalesce(director, 'Unknown') AS director,
            release_date
        FROM {NORMALIZED_FILMS} LEFT JOIN ({FILM_DIRECTORS}) USING (film_id))
    FROM {with_imputed_amounts("credited")}"""

CURATE_RATINGS = f"FROM {MAPPED_RATINGS}"

EXPORT_MOVIES_DELIMITED = f"""
    SELECT film_id, nullif({clean_text("title")}, '') AS title, budget, revenue, popularity,
        vote_average, vote_count, runtime, {parse_iso_date("release_date")} AS release_date
    FROM raw_movies"""

LATEST_LINK = f"FROM {LATEST_LINKS}"

TOP_CAST_NAMES = (
    f"SELECT film_id, {extract_top_names('cast_json')} AS cast_names FROM raw_credits"
)

STAGE_COUNTS = f"""
    WITH movies AS ({CURATE_MOVIES}), ratings AS ({CURATE_RATINGS})
    SELECT 'raw_movies' AS stage, count(*) AS row_count FROM raw_movies
    UNION ALL SELECT 'raw_credits', count(*) FROM raw_credits
    UNION ALL SELECT 'raw_links', count(*) FROM raw_links
    UNION ALL SELECT 'raw_ratings', count(*) FROM raw_ratings
    UNION ALL SELECT 'valid_links', count(film_id) FROM raw_links
    UNION ALL SELECT 'movies', count(*) FROM movies
    UNION ALL SELECT 'ratings', count(*) FROM ratings
    UNION ALL SELECT 'model_a', count(*) FROM ratings
    UNION ALL SELECT 'model_b', count(*) FROM movies WHERE {IS_REVENUE_EXAMPLE}
    UNION ALL SELECT 'model_c', count(*) FROM movies WHERE budget > 100000
    UNION ALL SELECT 'model_d', count(*) FROM movies WHERE {IS_CLUSTERABLE}"""

RATING_COVERAGE = f"""
    SELECT (SELECT count(*) FROM raw_ratings) AS raw_rows,
        (SELECT count(DISTINCT user_id) FROM raw_ratings) AS raw_users,
        count(*) AS mapped_rows, count(DISTINCT user_id) AS mapped_users,
        count(DISTINCT film_id) AS rated_films, (SELECT count(*) FROM raw_movies) AS catalog_films
    FROM {MAPPED_RATINGS}"""

UNMAPPED_RATING_AUDIT = f"""
    SELECT movie_id,
        CASE WHEN movie_id NOT IN (SELECT movie_id FROM raw_links) THEN 'no_link'
            WHEN film_id IS NULL THEN 'empty_link' ELSE 'unknown_film' END AS reason,
        film_id, count(*) AS ratings, count(DISTINCT user_id) AS users
    FROM raw_ratings LEFT JOIN {LATEST_LINKS} USING (movie_id)
    WHERE movie_id IS NOT NULL
        AND (film_id IS NULL OR film_id NOT IN (SELECT film_id FROM raw_movies))
    GROUP BY movie_id, film_id"""

FILM_REPAIR_REPORT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) FILTER ({column} = 0) AS zero_rows,
        count(*) FILTER ({column} < 0) AS negative_rows,
        count(*) FILTER ({column} > 0) AS positive_rows,
        {count_column} AS filled_rows, {fill_expr} AS fill_value
    FROM raw_movies"""
    for column, count_column, fill_expr in [
        ("budget", "zero_rows", "avg(budget) FILTER (budget > 0)"),
        ("revenue", "zero_rows", "avg(revenue) FILTER (revenue > 0)"),
        ("popularity", "null_rows", "0"),
        ("vote_average", "null_rows", "0"),
        ("vote_count", "null_rows", "0"),
        ("runtime", "null_rows", "0"),
    ]
)

IMPUTED_LABEL_AUDIT = f"""
    WITH flagged AS (
        SELECT *, coalesce(budget = 0, false) AS budget_filled,
            coalesce(revenue = 0, false) AS revenue_filled
        FROM raw_movies)
    SELECT budget_filled, revenue_filled, count(*) AS films,
        count(*) FILTER ({IS_REVENUE_EXAMPLE}) AS revenue_rows,
        count(*) FILTER ({IS_PROFIT_EXAMPLE}) AS profit_rows,
        count(*) FILTER ({IS_PROFIT_EXAMPLE} AND revenue > budget) AS profitable_rows
    FROM {with_imputed_amounts("flagged")}
    GROUP BY ALL"""
