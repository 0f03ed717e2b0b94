"""Input loaders and workspace setup shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import films, ratings
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.workspace import Workspace


def load_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one cleaned row per film from the raw export, with unknown amounts imputed."""
    return films.clean_films(read_table(spark, data_dir, "raw_movies"))


def load_film_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mapping from rating-site movie ids to known film ids."""
    return ratings.build_film_mapping(
        *read_tables(spark, data_dir, "raw_links", "raw_movies")
    )


def load_mapped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings of known films, keyed by film id."""
    raw_ratings = read_table(spark, data_dir, "raw_ratings")
    return ratings.map_ratings(raw_ratings, load_film_mapping(spark, data_dir))


def create_catalog_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace with its catalogue seeded from ``movie_info``."""
    workspace = Workspace.scratch(spark)
    workspace.catalog.create_if_absent(read_table(spark, data_dir, "movie_info"))
    return workspace
