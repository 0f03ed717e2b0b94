"""DuckDB reference SQL for the final output of the streaming queries."""

from reelstats.queries import catalog_sql, curation_sql, operations_sql, recommender_sql
from reelstats.queries.inputs_sql import FILM_MAPPING, NORMALIZED_FILMS, main_genres


def _chart_items(films: str) -> str:
    return f"""(
        SELECT film_id, 'genres' AS chart, genre AS item, budget
        FROM {main_genres(films)} JOIN {films} USING (film_id)
        UNION ALL
        SELECT film_id, 'segments', cluster_name, budget FROM {films} WHERE cluster_name <> '')"""


STREAM_CURATE_RATINGS = curation_sql.CURATE_RATINGS

STREAM_RATING_COVERAGE = f"""
    SELECT rated_at::DATE AS rated_on, count(*) AS raw_rows, count(film_id) AS mapped_rows,
        count(DISTINCT user_id) FILTER (film_id IS NOT NULL) AS users,
        count(DISTINCT film_id) AS films
    FROM raw_ratings LEFT JOIN {FILM_MAPPING} USING (movie_id)
    WHERE rated_at IS NOT NULL
    GROUP BY 1"""

STREAM_LATEST_LINK = curation_sql.LATEST_LINK

STREAM_SYNC_CATALOG = catalog_sql.build_catalog_upsert(NORMALIZED_FILMS)

STREAM_DASHBOARD = catalog_sql.BAR_CHARTS

STREAM_RECORD_METRICS = operations_sql.RECORD_METRICS

STREAM_LIKE_RECOMMENDATIONS = f"""
    SELECT request_id, pick_no, film_id, cosine, title
    FROM ({recommender_sql.RECOMMEND_FROM_LIKES})"""

STREAM_CATALOG_REVISIONS = f"""
    SELECT chart, item, count(final.film_id) AS films,
        count(*) FILTER (initial.film_id IS NULL) AS films_gained,
        count(*) FILTER (final.film_id IS NULL) AS films_lost,
        avg(final.budget) FILTER (final.budget > 0) AS avg_budget
    FROM {_chart_items("movie_info")} AS initial
        FULL JOIN {_chart_items(f"({STREAM_SYNC_CATALOG})")} AS final USING (film_id, chart, item)
    GROUP BY 1, 2"""
