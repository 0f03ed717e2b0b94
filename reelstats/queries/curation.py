"""Queries that clean the raw exports and audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.functions.parsing import iso_date
from reelstats.functions.text import clean_text
from reelstats.operators import audits, films, ratings
from reelstats.plans.ingest import export_text, load_text
from reelstats.queries.inputs import load_film_mapping, load_mapped_ratings
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.workspace import Workspace

_RATING_SOURCES = ("raw_ratings", "raw_links", "raw_movies")


def curate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned twelve-column ``movies`` table from the film and credit exports."""
    movies = films.curate_movies(
        *read_tables(spark, data_dir, "raw_movies", "raw_credits")
    )
    return Workspace.scratch(spark).warehouse.replace("movies", movies)


def curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``ratings`` table from the ratings of known films, keyed by film id."""
    return Workspace.scratch(spark).warehouse.replace(
        "ratings", load_mapped_ratings(spark, data_dir)
    )


def export_movies_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export film attributes as tab-separated text and load them back into a typed table."""
    film_facts = read_table(spark, data_dir, "raw_movies").select(
        "film_id",
        clean_text(col("title")).alias("title"),
        *films.AMOUNT_COLUMNS,
        *films.MEASURE_COLUMNS,
        iso_date(col("release_date")).alias("release_date"),
    )
    workspace = Workspace.scratch(spark)
    export_dir = export_text(workspace, "film_facts", film_facts, "\t")
    return load_text(workspace, "film_facts", export_dir, film_facts.schema, "\t")


def latest_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest link to a film for each rating-site movie id."""
    return ratings.latest_links(read_table(spark, data_dir, "raw_links"))


def top_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five cast names from each credit row."""
    return films.extract_leading_cast(read_table(spark, data_dir, "raw_credits"))


def film_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the director from each credit row."""
    return films.extract_directors(read_table(spark, data_dir, "raw_credits"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from the raw tables to the inputs of the four models."""
    raw_tables = read_tables(
        spark, data_dir, "raw_movies", "raw_credits", "raw_links", "raw_ratings"
    )
    return audits.stage_counts(*raw_tables)


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and films retained after id mapping."""
    return ratings.compute_rating_coverage(
        *read_tables(spark, data_dir, *_RATING_SOURCES)
    )


def approx_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per film and overall, for rating logs too large to count exactly."""
    raw_ratings = read_table(spark, data_dir, "raw_ratings")
    return ratings.estimate_rating_coverage(
        raw_ratings, load_film_mapping(spark, data_dir)
    )


def unmapped_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unmapped movie id with the reason and the number of ratings dropped."""
    return audits.unmapped_ratings(*read_tables(spark, data_dir, *_RATING_SOURCES))


def film_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputed row count and fill value for each numeric film column."""
    return audits.imputation_report(read_table(spark, data_dir, "raw_movies"))


def imputed_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the random forest training data uses imputed budgets and revenues."""
    return audits.imputed_label_audit(read_table(spark, data_dir, "raw_movies"))
