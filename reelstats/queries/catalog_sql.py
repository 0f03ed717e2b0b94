"""DuckDB reference SQL for the catalogue queries."""

from reelstats.queries.inputs_sql import (
    CLEAN_FILMS,
    DISPLAYED_FILMS,
    LIKED_FILMS,
    MAPPED_RATINGS,
    SEGMENT_LABEL,
    NORMALIZED_FILMS,
    main_genres,
)


def build_catalog_upsert(films: str) -> str:
    """Build a query that returns the catalogue with the attributes of ``films`` upserted."""
    return f"""
        SELECT film_id, fresh.title, fresh.genres, fresh.budget, fresh.revenue, cluster_id,
            cluster_name
        FROM {films} AS fresh LEFT JOIN movie_info USING (film_id)
        UNION ALL FROM movie_info WHERE film_id NOT IN (SELECT film_id FROM raw_movies)"""


def _genre_counts(films: str) -> str:
    return f"SELECT genre, count(*) AS films FROM {main_genres(films)} GROUP BY 1"


_BROWSE_REQUESTS = "(SELECT DISTINCT * FROM browse_requests)"

SYNC_CATALOG = build_catalog_upsert(CLEAN_FILMS)

CATALOG_DRIFT = f"""
    WITH compared AS (
        SELECT film_id, fresh.film_id IS NULL AS gone, kept.film_id IS NULL AS added,
            concat_ws(',',
                if(fresh.title IS DISTINCT FROM kept.title, 'title', NULL),
                if(fresh.genres IS DISTINCT FROM kept.genres, 'genres', NULL),
                if(abs(fresh.budget - kept.budget) > 0.01
                    OR (fresh.budget IS NULL) <> (kept.budget IS NULL), 'budget', NULL),
                if(abs(fresh.revenue - kept.revenue) > 0.01
                    OR (fresh.revenue IS NULL) <> (kept.revenue IS NULL), 'revenue', NULL)
            ) AS differing
        FROM {CLEAN_FILMS} AS fresh FULL JOIN movie_info AS kept USING (film_id))
    SELECT film_id,
        CASE WHEN added THEN 'new' WHEN gone THEN 'lingering' WHEN differing = '' THEN 'same'
            ELSE 'changed' END AS status,
        if(status = 'changed', differing, '') AS changed_columns
    FROM compared"""

CATALOG_LISTING = f"""
    SELECT film_id, title, genres, budget_text, segment,
        CASE WHEN regexp_matches(segment, '超级|高投资') THEN 'red'
            WHEN regexp_matches(segment, '商业|高成本') THEN 'orange'
            WHEN regexp_matches(segment, '数据缺失|小众低分') THEN 'secondary'
            WHEN regexp_matches(segment, '中等') THEN 'yellow'
            WHEN regexp_matches(segment, '中小') THEN 'purple'
            WHEN regexp_matches(segment, '热门|网络') THEN 'blue'
            WHEN regexp_matches(segment, '口碑|佳片|佳作|精品') THEN 'green'
            WHEN regexp_matches(segment, '独立|文艺') THEN 'teal'
            WHEN regexp_matches(segment, '小成本') THEN 'purple'
            ELSE 'secondary' END AS family
    FROM {DISPLAYED_FILMS}"""

LOOKUP_MOVIE = f"""
    SELECT request_id, film_id, title, genres, budget_text, segment
    FROM {_BROWSE_REQUESTS} JOIN {DISPLAYED_FILMS} ON film_key = film_id::VARCHAR
    WHERE tab = 'database'"""

MOVIE_DETAIL = f"""
    SELECT request_id, film_id, title, genres, budget_text, revenue_text,
        coalesce(cluster_id::VARCHAR, '-') AS cluster_text,
        coalesce(cluster_name, 'Unknown') AS cluster_name
    FROM {_BROWSE_REQUESTS} JOIN {DISPLAYED_FILMS} ON film_key = film_id::VARCHAR
    WHERE tab = 'cluster'"""


def _page_index(genre_filters: str) -> str:
    return f"""
        SELECT genre, film_id, (row_number() OVER in_order - 1) // 20 + 1 AS page_no,
            ((row_number() OVER in_order - 1) % 20 + 1)::INT AS slot,
            (count(*) OVER (PARTITION BY genre) + 19) // 20 AS total_pages
        FROM (SELECT genre FROM {genre_filters} UNION SELECT 'all')
            JOIN movie_info ON genre = 'all' OR contains(genres, genre)
        WINDOW in_order AS (PARTITION BY genre ORDER BY film_id)"""


CATALOG_PAGE_INDEX = _page_index("genre_names")

GENRE_PAGE_COUNTS = f"""
    SELECT genre, count(*) AS films, max(page_no) AS total_pages
    FROM ({CATALOG_PAGE_INDEX}) GROUP BY genre"""

BROWSE_CATALOG = f"""
    WITH wanted AS (
        SELECT request_id, coalesce(nullif(genre, ''), 'all') AS genre,
            if(regexp_full_match(page, ' *[+-]?[0-9]+ *'), try_cast(trim(page) AS DOUBLE), 1)
                AS asked
        FROM {_BROWSE_REQUESTS} WHERE tab = 'database' AND coalesce(film_key, '') = '')
    SELECT request_id, slot, page_no, total_pages, film_id, title, genres, budget_text, segment
    FROM wanted JOIN ({_page_index("wanted")}) USING (genre) JOIN {DISPLAYED_FILMS} USING (film_id)
    WHERE page_no = greatest(1, least(asked, total_pages))"""

FETCH_LIKED_MOVIES = f"""
    SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY position))::INT AS place,
        film_id, coalesce(title, 'Unknown') AS title
    FROM {LIKED_FILMS} JOIN movie_info USING (film_id)"""

MAIN_GENRE_COUNTS = _genre_counts("movie_info")

TOP_GENRES = f"""
    SELECT *, (row_number() OVER (ORDER BY films DESC, genre))::INT AS place
    FROM ({_genre_counts(NORMALIZED_FILMS)}) QUALIFY place <= 10"""

SEGMENT_SIZES = """
    SELECT cluster_name, count(*) AS films, count(DISTINCT cluster_id) AS clusters,
        count(*) / sum(count(*)) OVER () AS share
    FROM movie_info WHERE cluster_name <> '' GROUP BY cluster_name"""

SEGMENT_AVG_BUDGET = """
    SELECT cluster_name, count(*) AS films,
        floor(avg(budget) FILTER (budget > 0))::BIGINT AS avg_budget
    FROM movie_info WHERE cluster_name <> '' GROUP BY cluster_name"""

BUDGET_REVENUE_POINTS = """
    SELECT film_id, budget, revenue FROM movie_info
    WHERE budget > 10000 AND revenue > 10000 AND revenue < 100 * budget"""

BAR_CHARTS = f"""
    (SELECT 'genres' AS chart, genre AS item, films AS amount
        FROM ({MAIN_GENRE_COUNTS}) ORDER BY films DESC, genre LIMIT 10)
    UNION ALL SELECT 'segment_sizes', cluster_name, films FROM ({SEGMENT_AVG_BUDGET})
    UNION ALL SELECT 'segment_budgets', cluster_name, avg_budget FROM ({SEGMENT_AVG_BUDGET})
        WHERE avg_budget IS NOT NULL"""

CATALOG_DASHBOARD = f"""
    {BAR_CHARTS}
    UNION ALL SELECT 'points', 'sampled', least(count(*), 2000) FROM ({BUDGET_REVENUE_POINTS})"""

SEGMENT_RATING_SUMMARY = f"""
    SELECT {SEGMENT_LABEL} AS segment, count(*) AS ratings, count(DISTINCT user_id) AS users,
        count(DISTINCT film_id) AS films, avg(rating) AS avg_rating
    FROM {MAPPED_RATINGS} LEFT JOIN movie_info USING (film_id)
    GROUP BY 1"""

GET_MOVIE_BY_ID = f"FROM ({CATALOG_LISTING}) WHERE film_id = 7"
