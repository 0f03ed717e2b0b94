import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from reelstats.scratch import scratch_table, get_shared_dir, staging_area
from reelstats.session import create_local_df
from reelstats.sources import keyed_table, versions
from reelstats.sources.files import exists, list_names
from reelstats.sources.versions import FULL_SNAPSHOT_LABEL
from reelstats.sources.workspace import Workspace
from tests.odd_tables import make_timestamp
from tests.support import assert_same_rows, create_input_df

SCHEMA = "id bigint, name string, score double"


@pytest.fixture
def table(spark, workspace):
    table = workspace.keyed_table("things", SCHEMA, ["id"])
    table.create_if_absent(
        create_local_df(spark, [(1, "one", 1.0), (2, "two", 2.0)], SCHEMA)
    )
    return table


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through a write."""
    name = when(col("id") == 5, raise_error("lost")).otherwise("new")
    return spark.range(8, numPartitions=4).select("id", name.alias("name"))


@pytest.mark.parametrize("method", ["upsert", "upsert_small"])
def test_upsert_overwrites_supplied_columns_only_and_deletes_nothing(
    spark, table, method
):
    upsert = getattr(table, method)
    for _ in range(2):
        upsert(
            create_local_df(spark, [(None, 2), ("three", 3)], "name string, id bigint")
        )
        upsert(create_local_df(spark, [(3, 3.0)], "id bigint, score double"))
        expected = [(1, "one", 1.0), (2, None, 2.0), (3, "three", 3.0)]
        assert_same_rows(table.read().collect(), expected)


@pytest.mark.parametrize("method", ["upsert", "upsert_small"])
def test_upsert_leaves_table_unchanged_on_failure_or_duplicate_keys(
    spark, table, method
):
    before = table.read().collect()
    with pytest.raises(Exception, match="lost"):
        getattr(table, method)(make_failing_df(spark))
    with pytest.raises(Exception, match="More than one update for key 7"):
        getattr(table, method)(
            create_local_df(spark, [(7, "a"), (7, "b")], "id bigint, name string")
        )
    assert_same_rows(table.read().collect(), before)


def test_small_upserts_are_compacted_when_pending_limit_is_exceeded(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    labels = []
    for score in (10.0, 11.0, 12.0):
        table.upsert_small(
            create_local_df(spark, [(1, score)], "id bigint, score double")
        )
        labels.append([version.label for version in table.versions.current()])
    assert labels == [
        [FULL_SNAPSHOT_LABEL, "changes"],
        [FULL_SNAPSHOT_LABEL, "changes", "changes"],
        [FULL_SNAPSHOT_LABEL],
    ]
    assert_same_rows(table.read().collect(), [(1, "one", 12.0), (2, "two", 2.0)])


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.upsert(create_local_df(spark, [(3, "three", 3.0)], SCHEMA))
    table.create_if_absent()
    assert (snapshot_df.count(), table.read().count()) == (2, 3)


def test_out_of_order_upsert_does_not_overwrite_newer_record(spark, workspace):
    newer = ("model_a", "rmse", "new", make_timestamp(2), 1)
    older = ("model_a", "rmse", "old", make_timestamp(1), 2)
    for record in (newer, older):
        workspace.model_metrics.upsert(create_input_df(spark, "metric_cells", [record]))
    assert workspace.model_metrics.read().collect() == [newer]


def test_publish_raises_on_concurrent_write(spark, workspace):
    report = workspace.snapshot_table("report")

    def write_with_conflict(path):
        report.replace(spark.range(1))
        spark.range(2).write.parquet(path)

    with pytest.raises(RuntimeError, match="Another job"):
        report.publish(write_with_conflict)
    assert report.read().count() == 1


def test_concurrent_upserts_preserve_both_writes(spark, workspace, table, monkeypatch):
    concurrent_writer = workspace.keyed_table("things", SCHEMA, ["id"])
    original_write = table._write

    def write_with_conflict(df, path):
        monkeypatch.undo()
        concurrent_writer.upsert(create_local_df(spark, [(3, "rival", 3.0)], SCHEMA))
        original_write(df, path)

    monkeypatch.setattr(table, "_write", write_with_conflict)
    table.upsert(create_local_df(spark, [(4, "own", 4.0)], SCHEMA))
    assert sorted(row.id for row in table.read().collect()) == [1, 2, 3, 4]


def test_only_replaced_versions_are_listed_as_superseded(spark, workspace, table):
    update = create_local_df(spark, [(3, "three", 3.0)], SCHEMA)
    table.upsert_small(update)
    assert workspace.superseded() == []
    replaced_paths = [version.folder for version in table.versions.current()]
    table.upsert(update)
    assert workspace.superseded() == replaced_paths


def test_staging_area_cleans_up_only_its_own_tables(spark):
    scratch_df = scratch_table(spark.range(3))
    with staging_area(spark) as stage:
        staged_df = stage(spark.range(5))
        assert staged_df.count() == 5
    assert not exists(spark, staged_df.inputFiles()[0]) and scratch_df.count() == 3


def test_reading_missing_table_or_model_raises(workspace):
    for read in (
        workspace.catalog.read,
        workspace.snapshot_table("report").read,
        workspace.model("recommender").latest,
        lambda: workspace.warehouse.table("movies"),
    ):
        with pytest.raises(FileNotFoundError):
            read()


def test_warehouse_replace_is_atomic_and_visible_to_sql(spark, workspace):
    warehouse = workspace.warehouse
    schema = "id bigint, name string"
    warehouse.replace("films", create_local_df(spark, [(1, "old"), (2, "old")], schema))
    warehouse.replace("films", create_local_df(spark, [(3, "new")], schema))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("films", make_failing_df(spark))
    assert spark.sql(f"SELECT * FROM {workspace.database}.films").collect() == [
        (3, "new")
    ]
    assert warehouse.table_names() == ["films"]


def test_warehouse_replace_supports_schema_changes(spark, workspace):
    warehouse = workspace.warehouse
    old_df = warehouse.replace(
        "films", create_local_df(spark, [(1, 2)], "id int, old int")
    )
    old_files = old_df.inputFiles()
    new_df = warehouse.replace(
        "films", create_local_df(spark, [("b", 0.5)], "id string, new double")
    )
    for df in (new_df, spark.sql(f"SELECT * FROM {workspace.database}.films")):
        assert [row.asDict() for row in df.collect()] == [{"id": "b", "new": 0.5}]
    assert all(exists(spark, file) for file in old_files)


def test_append_once_does_not_list_other_batches(spark, workspace, monkeypatch):
    log = versions.BatchLog(spark, workspace.table_path("log"))
    listings = []
    log.append_once(0, lambda: spark.range(1))

    def capture_listing(*args):
        listings.append(list_names(*args))
        return listings[-1]

    monkeypatch.setattr(versions, "list_names", capture_listing)
    for batch_id in (1, 1, 2):
        log.append_once(batch_id, lambda: spark.range(1))
    assert list(map(len, listings)) == [0, 1, 0] and log.read().count() == 3


def test_warehouse_finds_table_not_registered_in_catalog(spark, workspace):
    workspace.warehouse.replace("films", spark.range(3))
    reopened = Workspace(spark, workspace.root, f"{workspace.database}_again")
    assert reopened.warehouse.table("films").count() == 3


def test_workspace_supports_relative_path_with_spaces(spark, workspace, tmp_path):
    relative_workspace = Workspace(
        spark, os.path.relpath(tmp_path / "my films"), workspace.database
    )
    assert [
        relative_workspace.warehouse.replace("films", spark.range(n)).count()
        for n in (1, 2)
    ] == [1, 2]


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [get_shared_dir(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {})[0])
