"""Test each streaming job over multiple input files, with restarts and a replayed batch."""

import os
from pathlib import Path

import pytest

from reelstats.operators import vector_search
from reelstats.queries import streams, streams_sql
from reelstats.queries.inputs import load_clean_films, load_film_mapping
from reelstats.sources.tables import read_table, read_tables, stream_table
from reelstats.sources.workspace import Workspace
from reelstats.streaming import catalog, ratings, requests
from tests.odd_tables import EDGE_CASE_TABLES, names
from tests.support import assert_matches_sql, write_parquet


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    """Stream an edge-case table in reverse row order as three files, restarting the job for each.

    The second file's batch is replayed. The last file has a much older modification time
    than the others.
    """

    def run(job, table_name, *static_inputs):
        def process_available():
            stream_df = stream_table(spark, str(tmp_path), table_name)
            job(workspace, stream_df, *static_inputs).awaitTermination()

        for part in range(3):
            rows = EDGE_CASE_TABLES[table_name][::-1][part::3]
            path = tmp_path / f"{table_name}.parquet" / f"{part}.parquet"
            write_parquet(path, table_name, rows)
            if part == 2:
                os.utime(path, (1000, 1000))
            process_available()
            if part == 1:
                delete_last_commit(workspace)
                process_available()

    return run


def delete_last_commit(workspace):
    """Simulate a crash after the sink writes a batch but before Spark commits it."""
    (commits_dir,) = Path(workspace.root).glob("streams/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ratings_are_appended_exactly_once(spark, odd_dir, workspace, deliver):
    deliver(ratings.curate_ratings, "raw_ratings", load_film_mapping(spark, odd_dir))
    actual = ratings.read_streamed_ratings(workspace)
    assert_matches_sql(actual, odd_dir, streams_sql.STREAM_CURATE_RATINGS)


def test_late_ratings_are_aggregated_by_event_date(spark, odd_dir, workspace, deliver):
    deliver(ratings.track_coverage, "raw_ratings", load_film_mapping(spark, odd_dir))
    actual = ratings.get_coverage_table(workspace).read()
    assert_matches_sql(actual, odd_dir, streams_sql.STREAM_RATING_COVERAGE)


def test_track_links_keeps_highest_line_number_regardless_of_arrival_order(
    odd_dir, workspace, deliver
):
    deliver(ratings.track_links, "raw_links")
    actual = ratings.get_link_table(workspace).read()
    assert_matches_sql(actual, odd_dir, streams_sql.STREAM_LATEST_LINK)


def test_sync_catalog_preserves_existing_segments(spark, odd_dir, workspace, deliver):
    workspace.catalog.create_if_absent(read_table(spark, odd_dir, "movie_info"))
    deliver(catalog.sync_catalog, "raw_movies")
    assert_matches_sql(
        workspace.catalog.read(), odd_dir, streams_sql.STREAM_SYNC_CATALOG
    )


@pytest.mark.parametrize(
    "bytes_per_batch", [1, 2**30], ids=["two batches", "one batch"]
)
def test_sync_catalog_keeps_record_from_latest_file(
    spark, workspace, tmp_path, bytes_per_batch
):
    for name, modified_at in (("revised", 2000), ("stale", 1000)):
        path = tmp_path / "raw_movies.parquet" / f"{name}.parquet"
        write_parquet(
            path, "raw_movies", [(1, name, *EDGE_CASE_TABLES["raw_movies"][0][2:])]
        )
        os.utime(path, (modified_at, modified_at))
    stream_df = stream_table(spark, str(tmp_path), "raw_movies", bytes_per_batch)
    catalog.sync_catalog(workspace, stream_df).awaitTermination()
    assert [film.title for film in workspace.catalog.read().collect()] == ["revised"]


def test_revised_films_are_retracted_exactly_once(
    spark, odd_dir, workspace, deliver, tmp_path
):
    workspace.catalog.create_if_absent(read_table(spark, odd_dir, "movie_info"))
    genre_names = read_table(spark, odd_dir, "genre_names")
    # Ingest a draft of every film first, so each final record triggers a retraction.
    films = EDGE_CASE_TABLES["raw_movies"]
    drafts = [(*row[:2], 1e17, *row[3:8], names("Draft"), *row[9:]) for row in films]
    write_parquet(
        tmp_path / "raw_movies.parquet" / "drafts.parquet", "raw_movies", drafts
    )
    stream_df = stream_table(spark, str(tmp_path), "raw_movies")
    catalog.track_revisions(workspace, stream_df, genre_names).awaitTermination()

    deliver(catalog.track_revisions, "raw_movies", genre_names)
    report = catalog.build_revision_report(workspace)
    assert_matches_sql(report, odd_dir, streams_sql.STREAM_CATALOG_REVISIONS)
    assert_matches_sql(
        workspace.catalog.read(), odd_dir, streams_sql.STREAM_SYNC_CATALOG
    )


def test_film_vectors_are_prepared_once(
    spark, odd_dir, workspace, tmp_path, monkeypatch
):
    calls = []
    original_measure = vector_search._measure
    monkeypatch.setattr(
        vector_search, "_measure", lambda df: calls.append(df) or original_measure(df)
    )
    for part in range(3):
        path = tmp_path / "like_requests.parquet" / f"{part}.parquet"
        write_parquet(path, "like_requests", [(part, "1")])
    stream_df = stream_table(spark, str(tmp_path), "like_requests", bytes_per_batch=1)
    static_inputs = read_tables(spark, odd_dir, "item_factors", "movie_info")
    query = requests.answer_likes(workspace, stream_df, *static_inputs)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2 and len(calls) == 1
    assert (
        requests.like_answers(workspace).read().select("request_id").distinct().count()
        == 3
    )


def test_record_metrics_handles_late_and_duplicate_writes(odd_dir, workspace, deliver):
    deliver(catalog.record_metrics, "metric_cells")
    actual = workspace.model_metrics.read().drop("written_at")
    assert_matches_sql(actual, odd_dir, streams_sql.STREAM_RECORD_METRICS)


def test_like_requests_are_answered_exactly_once(spark, odd_dir, workspace, deliver):
    static_inputs = read_tables(spark, odd_dir, "item_factors", "movie_info")
    deliver(requests.answer_likes, "like_requests", *static_inputs)
    actual = requests.like_answers(workspace).read()
    assert_matches_sql(actual, odd_dir, streams_sql.STREAM_LIKE_RECOMMENDATIONS)


def test_scoring_fails_to_start_without_trained_models(spark, odd_dir, workspace):
    with pytest.raises(FileNotFoundError, match="revenue"):
        requests.answer_scores(
            workspace, stream_table(spark, odd_dir, "score_requests")
        )


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, workspace, tmp_path
):
    source_dir = tmp_path / "raw_links.parquet"
    write_parquet(source_dir / "first.parquet", "raw_links", [(2, 7, 70)])
    stream_df = stream_table(spark, str(tmp_path), "raw_links")
    query = ratings.track_links(workspace, stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        # Hard-link a fully written file so it appears in the source directory atomically.
        write_parquet(tmp_path / "second", "raw_links", [(1, 7, 71)])
        os.link(tmp_path / "second", source_dir / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert ratings.get_link_table(workspace).read().collect() == [(7, 70, 2, 2)]
