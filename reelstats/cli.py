"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.display import GENRE_LABELS
from reelstats.operators.catalog import film_by_id
from reelstats.operators.model_metrics import metrics_report
from reelstats.operators.ratings import build_film_mapping
from reelstats.plans import box_office, catalog, ingest, rebuild, recommender, serving
from reelstats.queries import get_all_queries
from reelstats.session import build_session, create_local_df
from reelstats.sources.files import exists
from reelstats.sources.tables import (
    SCHEMAS,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from reelstats.sources.workspace import Workspace
from reelstats.streaming import catalog as catalog_streams
from reelstats.streaming import ratings as rating_streams
from reelstats.streaming import requests as request_streams


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelstats").setLevel(logging.INFO)
    workspace = Workspace(
        spark or build_session(args.master), args.workspace, args.database
    )
    try:
        args.job(workspace, args)
    except FileNotFoundError as exc:
        raise SystemExit(f"reelstats {args.command}: {exc}") from None


def _run_ingest(workspace: Workspace, args: argparse.Namespace) -> None:
    """Load the four raw CSV exports into the warehouse."""
    ingest.ingest_warehouse(workspace, _get_raw_exports(args))
    ingest.warehouse_summary(workspace).show()


def _run_refresh(workspace: Workspace, args: argparse.Namespace) -> None:
    """From the warehouse, train the recommender, sync the catalogue and segment the films."""
    table = workspace.warehouse.table
    ratings = (
        rating_streams.read_streamed_ratings(workspace)
        if args.streamed
        else table("ratings")
    )
    rebuild.refresh_serving_tables(
        workspace, table("movies"), ratings, approximate=args.approx
    )


def _run_train(workspace: Workspace, _args: argparse.Namespace) -> None:
    """Tune and train the revenue and profit random forests on the warehouse data."""
    box_office.train_box_office_models(workspace, workspace.warehouse.table("movies"))


def _run_sync(workspace: Workspace, _args: argparse.Namespace) -> None:
    """Sync the catalogue from the warehouse and assign new films to the existing segments."""
    movies = workspace.warehouse.table("movies")
    catalog.sync_catalog(workspace, movies)
    catalog.place_new_films(workspace, movies)


def _run_rebuild(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run ingest, refresh and train; reuse the run id to resume an interrupted run."""
    rebuild.rebuild_all(workspace, _get_raw_exports(args), args.run_id)


def _run_serve(workspace: Workspace, args: argparse.Namespace) -> None:
    """Process the three request logs and write one response table per request type."""
    data = serving.ServingData.load(
        workspace, _build_genre_names(workspace.spark, args.data)
    )
    table_names = "like_requests", "score_requests", "browse_requests"
    request_logs = read_tables(workspace.spark, args.data, *table_names)
    serving.serve_all_requests(workspace, data, *request_logs).show()


def _print_report(workspace: Workspace, _args: argparse.Namespace) -> None:
    """Print the current metrics and hyperparameters of each model."""
    metrics_report(workspace.model_metrics.read()).orderBy("model_id").show(
        truncate=False
    )


def _list_superseded_versions(workspace: Workspace, _args: argparse.Namespace) -> None:
    """List directories of superseded table and model versions, which reelstats never deletes."""
    for path in workspace.superseded():
        print(path)


# Streaming job name -> (start function, source table, required static inputs).
_STREAMS = {
    "ratings": (rating_streams.curate_ratings, "raw_ratings", ["mapping"]),
    "coverage": (rating_streams.track_coverage, "raw_ratings", ["mapping"]),
    "links": (rating_streams.track_links, "raw_links", []),
    "catalog": (catalog_streams.sync_catalog, "raw_movies", []),
    "revisions": (catalog_streams.track_revisions, "raw_movies", ["genre_names"]),
    "dashboard": (catalog_streams.refresh_dashboard, "movie_info", ["genre_names"]),
    "metrics": (catalog_streams.record_metrics, "metric_cells", []),
    "likes": (
        request_streams.answer_likes,
        "like_requests",
        ["film_vectors", "catalog"],
    ),
    "scores": (request_streams.answer_scores, "score_requests", []),
}


def _run_stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Stream an input table, resuming from the job's last checkpoint."""
    spark = workspace.spark
    static_loaders = {
        "mapping": lambda: build_film_mapping(
            *read_tables(spark, args.data, "raw_links", "raw_movies")
        ),
        "genre_names": lambda: _build_genre_names(spark, args.data),
        "film_vectors": lambda: recommender.load_recommender(workspace).films,
        "catalog": workspace.catalog.read,
    }
    start_stream, source, required = _STREAMS[args.name]
    inputs = [
        stream_table(spark, args.data, source),
        *[static_loaders[name]() for name in required],
    ]
    start_stream(workspace, *inputs, interval=args.interval).awaitTermination()


def _run_query(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run a predefined query and write its result to the table query_<name>."""
    result = get_all_queries()[args.name](workspace.spark, args.data)
    workspace.snapshot_table(f"query_{args.name}").replace(result).show()


def _print_film(workspace: Workspace, args: argparse.Namespace) -> None:
    """Print one film from the stored catalogue."""
    labels = create_local_df(
        workspace.spark, GENRE_LABELS.items(), SCHEMAS["genre_names"]
    )
    film_by_id(workspace.catalog.read(), args.film_id, labels).show(truncate=False)


def _get_raw_exports(args: argparse.Namespace) -> ingest.RawExports:
    return ingest.RawExports(args.films, args.credits, args.links, args.ratings)


def _build_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    if exists(spark, table_path(data_dir, "genre_names")):
        return read_table(spark, data_dir, "genre_names")
    return create_local_df(spark, GENRE_LABELS.items(), SCHEMAS["genre_names"])


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--workspace", required=True, help="shared folder for all stored results"
    )
    common.add_argument(
        "--database", default="reelstats", help="name of the warehouse database"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    exports_parser = argparse.ArgumentParser(add_help=False)
    for name in ingest.RawExports._fields:
        exports_parser.add_argument(
            f"--{name}", required=True, help="header CSV file or folder"
        )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of the input Parquet tables"
    )

    parser = argparse.ArgumentParser(
        prog="reelstats", description="Film analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=[common, *parents]
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("ingest", _run_ingest, exports_parser)
    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--streamed", action="store_true", help="learn from the streamed ratings"
    )
    refresh.add_argument(
        "--approx", action="store_true", help="find users' picks approximately"
    )
    add_command("train", _run_train)
    add_command("sync", _run_sync)
    add_command("rebuild", _run_rebuild, exports_parser).add_argument(
        "--run-id", required=True, help="names this run, for instance the exports' date"
    )
    add_command("serve", _run_serve, data_parser)
    add_command("report", _print_report)
    add_command("film", _print_film).add_argument("film_id", type=int)
    add_command("superseded", _list_superseded_versions)
    stream = add_command("stream", _run_stream, data_parser)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="like '1 minute'; without it, stop once caught up"
    )
    add_command("query", _run_query, data_parser).add_argument(
        "name", choices=get_all_queries(), metavar="name"
    )
    return parser
