"""Streaming jobs that process the rating site's logs.

Each job takes a streaming DataFrame and returns the started query; see ``runtime.start`` for
``interval``. ``mapping`` comes from ``operators.ratings.build_film_mapping`` and is snapshotted
when the query starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.joins import join_stream_lookup
from reelstats.operators.ratings import latest_links, map_ratings
from reelstats.scratch import scratch_table
from reelstats.sources.keyed_table import KeyedTable
from reelstats.sources.workspace import Workspace
from reelstats.streaming import runtime

_RATINGS_TABLE = "ratings"
_LINKS_TABLE = "latest_links"
_COVERAGE_TABLE = "daily_coverage"


def curate_ratings(
    workspace: Workspace,
    raw_ratings: DataFrame,
    mapping: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Map incoming ratings to films and append the results; see :func:`read_streamed_ratings`."""
    mapped_df = map_ratings(raw_ratings, scratch_table(mapping))
    writer = runtime.build_append_sink(mapped_df, workspace.table_path(_RATINGS_TABLE))
    return runtime.start(writer, workspace, _RATINGS_TABLE, interval)


def read_streamed_ratings(workspace: Workspace) -> DataFrame:
    """Read all ratings written by :func:`curate_ratings`."""
    schema = "user_id bigint, film_id bigint, rating double"
    return workspace.spark.read.schema(schema).parquet(
        workspace.table_path(_RATINGS_TABLE)
    )


def track_links(
    workspace: Workspace, raw_links: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each movie's latest link into :func:`get_link_table`. Input may be out of order."""
    writer = runtime.build_upsert_sink(
        latest_links(raw_links), get_link_table(workspace)
    )
    return runtime.start(writer, workspace, _LINKS_TABLE, interval)


def get_link_table(workspace: Workspace) -> KeyedTable:
    """Return the table that stores the latest link for each movie."""
    schema = "movie_id bigint, film_id bigint, line_no bigint, links bigint"
    return workspace.keyed_table(_LINKS_TABLE, schema, ["movie_id"])


def track_coverage(
    workspace: Workspace,
    raw_ratings: DataFrame,
    mapping: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily counts into :func:`get_coverage_table`.

    Late ratings count toward their event date. Distinct counts are exact without collecting a day's
    users in one task: each user and film has its own state entry per day, and increments that day's
    count when first seen.
    """
    dated_df = raw_ratings.filter(isnotnull("rated_at")).withColumn(
        "rated_on", to_date("rated_at")
    )
    joined_df = join_stream_lookup(dated_df, scratch_table(mapping), "movie_id", "left")
    is_mapped = isnotnull("film_id")

    entities_df = (
        joined_df.filter(is_mapped)
        .unpivot("rated_on", ["user_id", "film_id"], "kind", "member")
        .filter(isnotnull("member"))
    )
    first_seen_df = (
        runtime.deduplicate_within_batches(entities_df)
        .distinct()
        .select("rated_on", "kind")
    )
    events_df = joined_df.select(
        "rated_on", when(is_mapped, "mapped").otherwise("unmapped").alias("kind")
    )
    kind = col("kind")
    daily_counts_df = (
        events_df.union(first_seen_df)
        .groupBy("rated_on")
        .agg(
            count_if(kind.isin("mapped", "unmapped")).alias("raw_rows"),
            count_if(kind == "mapped").alias("mapped_rows"),
            count_if(kind == "user_id").alias("users"),
            count_if(kind == "film_id").alias("films"),
        )
    )
    writer = runtime.build_upsert_sink(daily_counts_df, get_coverage_table(workspace))
    return runtime.start(writer, workspace, _COVERAGE_TABLE, interval)


def get_coverage_table(workspace: Workspace) -> KeyedTable:
    """Return the table of daily raw and mapped rating counts and distinct mapped users and films."""
    schema = (
        "rated_on date, raw_rows bigint, mapped_rows bigint, users bigint, films bigint"
    )
    return workspace.keyed_table(_COVERAGE_TABLE, schema, ["rated_on"])
