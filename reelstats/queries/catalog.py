"""Queries that maintain, search, paginate and chart the serving catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelstats.operators import audits, catalog, dashboard, paging, requests
from reelstats.operators.films import normalize_films
from reelstats.plans import catalog as jobs
from reelstats.queries.inputs import (
    load_clean_films,
    load_film_mapping,
    create_catalog_workspace,
)
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.workspace import Workspace


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current film attributes, preserving segments, and return the updated catalogue."""
    workspace = create_catalog_workspace(spark, data_dir)
    jobs.sync_catalog(workspace, load_clean_films(spark, data_dir))
    return workspace.catalog.read()


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync by classifying films as new, changed, unchanged or missing from the source."""
    source_films = catalog.catalog_facts(load_clean_films(spark, data_dir))
    return audits.catalog_drift(source_films, read_table(spark, data_dir, "movie_info"))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every film with its translated genres, formatted budget, segment and colour family."""
    return catalog.listing(*_read_catalog_and_genre_names(spark, data_dir))


def get_movie_by_id(spark: SparkSession, data_dir: str, film_id: int = 7) -> DataFrame:
    """Return a film's listing row with its colour family, or no rows if it is not in the catalogue."""
    films, genre_names = _read_catalog_and_genre_names(spark, data_dir)
    return catalog.film_by_id(films, film_id, genre_names)


def lookup_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing row for each lookup request that exactly matches a film id."""
    lookup_requests = _read_browse_requests(spark, data_dir, requests.LOOKUP)
    return catalog.lookup_films(
        lookup_requests, *_read_catalog_and_genre_names(spark, data_dir)
    ).drop("family")


def movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display fields and stored segment for each film detail request."""
    detail_requests = _read_browse_requests(spark, data_dir, requests.DETAIL)
    return catalog.film_details(
        detail_requests, *_read_catalog_and_genre_names(spark, data_dir)
    )


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 films for each page request, applying its genre filter."""
    page_requests = _read_browse_requests(spark, data_dir, requests.PAGE)
    return paging.get_requested_pages(
        page_requests, *_read_catalog_and_genre_names(spark, data_dir)
    ).drop("family")


def catalog_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's page number and position, in the full catalogue and per listed genre."""
    films, genre_names = _read_catalog_and_genre_names(spark, data_dir)
    return paging.build_page_index(
        films, paging.match_genre_filters(films, genre_names)
    )


def genre_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and pages, in the full catalogue and per listed genre."""
    films, genre_names = _read_catalog_and_genre_names(spark, data_dir)
    return paging.count_pages(films, paging.match_genre_filters(films, genre_names))


def fetch_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up catalogue titles for the film ids in each like request, preserving their order."""
    like_requests, films = read_tables(spark, data_dir, "like_requests", "movie_info")
    return catalog.fetch_in_order(requests.parse_liked_films(like_requests), films)


def catalog_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return the data for its three bar charts and its scatter sample size."""
    published = jobs.publish_dashboard(
        Workspace.scratch(spark), *_read_catalog_and_genre_names(spark, data_dir)
    )
    return published.charts.union(
        published.points.agg(lit("points"), lit("sampled"), count("*"))
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common main genres in the raw film export."""
    raw_movies, genre_names = read_tables(spark, data_dir, "raw_movies", "genre_names")
    return dashboard.top_genres(
        dashboard.main_genre_counts(normalize_films(raw_movies), genre_names)
    )


def main_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue films per main genre, including genres outside the chart's top ten."""
    return dashboard.main_genre_counts(*_read_catalog_and_genre_names(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named segment's film count and share of the catalogue."""
    return dashboard.segment_sizes(read_table(spark, data_dir, "movie_info"))


def segment_avg_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named segment's film count and the mean of its known budgets."""
    totals = dashboard.chart_totals(read_table(spark, data_dir, "movie_info"))
    return dashboard.segment_budgets(totals).orderBy("cluster_name")


def budget_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plausible budget/revenue pairs, from which the scatter chart is sampled."""
    return dashboard.filter_plottable_films(read_table(spark, data_dir, "movie_info"))


def budget_revenue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of up to 2000 plausible budget/revenue pairs."""
    return dashboard.scatter_sample(read_table(spark, data_dir, "movie_info"))


def segment_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and rated film counts and the mean rating per named segment."""
    raw_ratings, films = read_tables(spark, data_dir, "raw_ratings", "movie_info")
    return dashboard.segment_rating_summary(
        raw_ratings, load_film_mapping(spark, data_dir), films
    )


def _read_catalog_and_genre_names(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "movie_info", "genre_names")


def _read_browse_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return requests.filter_by_kind(read_table(spark, data_dir, "browse_requests"), kind)
