"""Streaming jobs that update the catalog, its dashboard and the model metrics.

Each takes a streaming DataFrame and returns the started query; see ``runtime.start`` for
``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators import dashboard, revisions
from reelstats.operators.catalog import FACT_COLUMNS, catalog_facts
from reelstats.operators.films import normalize_films
from reelstats.operators.model_metrics import filter_non_null_cells
from reelstats.plans.catalog import CHARTS_TABLE
from reelstats.scratch import staging_area
from reelstats.sources.workspace import Workspace
from reelstats.streaming import runtime

_REVISION_TOTALS_TABLE = "revision_totals"
_REVISION_BASELINE_TABLE = "revision_origin"


def sync_catalog(
    workspace: Workspace, raw_movies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert film facts from a file stream, keeping each film's record from the latest file.

    Missing amounts stay zero, because imputing a running mean would depend on arrival order.
    """
    writer = runtime.build_upsert_sink(
        _prepare_film_updates(raw_movies), workspace.catalog, _get_latest_facts
    )
    return runtime.start(writer, workspace, "sync_catalog", interval)


def track_revisions(
    workspace: Workspace,
    raw_movies: DataFrame,
    genre_names: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert films like :func:`sync_catalog` and update totals for :func:`build_revision_report`.

    This job must be the catalog's only writer. Each batch updates the totals first, while the
    catalog still has the values to retract. The totals store the batch ID, so replays skip them.
    """
    catalog = workspace.catalog
    totals_table = workspace.snapshot_table(_REVISION_TOTALS_TABLE)
    baseline_table = workspace.snapshot_table(_REVISION_BASELINE_TABLE)
    catalog.create_if_absent()
    if not totals_table.current():
        initial_df = baseline_table.replace(
            revisions.build_chart_items(catalog.read(), genre_names)
        )
        totals_table.replace(
            revisions.compute_initial_totals(initial_df).withColumn("batch_id", lit(-1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_area(workspace.spark) as stage:
            facts_df = stage(_get_latest_facts(batch_df))
            totals_df = totals_table.read()
            if totals_df.filter(col("batch_id") == batch_id).isEmpty():
                previous_df = stage(
                    catalog.read().join(facts_df, "film_id", "left_semi")
                )
                baseline_df = baseline_table.read()
                updated_df = revisions.update_totals(
                    totals_df, previous_df, facts_df, baseline_df, genre_names
                )
                totals_table.replace(updated_df.withColumn("batch_id", lit(batch_id)))
            catalog.upsert_small(facts_df)

    writer = _prepare_film_updates(raw_movies).writeStream.foreachBatch(process_batch)
    return runtime.start(writer, workspace, _REVISION_TOTALS_TABLE, interval)


def build_revision_report(workspace: Workspace) -> DataFrame:
    """Summarize chart changes since :func:`track_revisions` first started."""
    return revisions.summarize_changes(
        workspace.snapshot_table(_REVISION_TOTALS_TABLE).read()
    )


def refresh_dashboard(
    workspace: Workspace,
    new_films: DataFrame,
    genre_names: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Replace the stored charts after each batch of new catalog rows.

    The streaming state holds totals for every genre, so any genre can later enter the top ten.
    """
    charts_table = workspace.snapshot_table(CHARTS_TABLE)

    def publish_charts(totals_df: DataFrame, _batch_id: int) -> None:
        with staging_area(workspace.spark) as stage:
            charts_table.replace(dashboard.charts(stage(totals_df), genre_names))

    writer = dashboard.chart_totals(new_films).writeStream.outputMode("complete")
    return runtime.start(
        writer.foreachBatch(publish_charts), workspace, CHARTS_TABLE, interval
    )


def record_metrics(
    workspace: Workspace, cells: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming metric cells. The table orders writes by time, so the stream is stateless."""
    writer = runtime.build_upsert_sink(
        filter_non_null_cells(cells), workspace.model_metrics
    )
    return runtime.start(writer, workspace, "record_metrics", interval)


def _prepare_film_updates(raw_movies: DataFrame) -> DataFrame:
    file_metadata = struct("_metadata.file_modification_time", "_metadata.file_path")
    films_df = normalize_films(raw_movies.withColumn("delivery", file_metadata))
    return films_df.select(*FACT_COLUMNS, "delivery")


def _get_latest_facts(updates_df: DataFrame) -> DataFrame:
    latest_record = max_by(struct(*FACT_COLUMNS), "delivery").alias("newest")
    return catalog_facts(
        updates_df.groupBy("film_id").agg(latest_record).select("newest.*")
    )
