"""Storage layout for a deployment's tables, models, exports and streaming checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelstats.scratch import new_scratch_path
from reelstats.sources.files import list_names
from reelstats.sources.keyed_table import KeyedTable
from reelstats.sources.tables import SCHEMAS
from reelstats.sources.versions import SnapshotTable, VersionStore
from reelstats.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """The data stores under one ``root`` directory, which must be accessible to all executors."""

    spark: SparkSession
    root: str
    database: str = "reelstats"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace with its own database in the cluster's shared directory."""
        root = new_scratch_path(spark)
        return cls(spark, root, f"reelstats_{root[-12:]}")

    @property
    def warehouse(self) -> Warehouse:
        """The curated ``movies`` and ``ratings`` tables."""
        return Warehouse(self.spark, f"{self.root}/warehouse", self.database)

    @property
    def catalog(self) -> KeyedTable:
        """The table of display attributes and market segment for each film."""
        return self.keyed_table("movie_info", SCHEMAS["movie_info"], ["film_id"])

    @property
    def user_recs(self) -> KeyedTable:
        """The table of recommendations, serialized as one string per user."""
        return self.keyed_table(
            "user_recs", "user_id bigint, picks string", ["user_id"]
        )

    @property
    def model_metrics(self) -> KeyedTable:
        """The table holding the latest value of each metric cell recorded by training runs."""
        return KeyedTable(
            self.spark,
            self.table_path("model_metrics"),
            SCHEMAS["metric_cells"],
            key=["model_id", "cell"],
            newest_by=["written_at", "write_id"],
        )

    def keyed_table(self, name: str, schema: str, key: list[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.table_path(name), schema, key)

    def snapshot_table(self, name: str) -> SnapshotTable:
        """Return a full-refresh table, such as a report or the responses to a request log."""
        return SnapshotTable(self.spark, self.table_path(name))

    def model(self, name: str) -> VersionStore:
        """Return the version store for a model."""
        return VersionStore(self.spark, f"{self.root}/models/{name}")

    def export(self, name: str) -> VersionStore:
        """Return the version store for a table's text export."""
        return VersionStore(self.spark, f"{self.root}/exports/{name}")

    def superseded(self) -> list[str]:
        """Return the paths of all superseded versions, for a retention job to delete."""
        return [
            path
            for subdir in ("warehouse", "tables", "models", "exports")
            for name in list_names(self.spark, f"{self.root}/{subdir}")
            for path in VersionStore(
                self.spark, f"{self.root}/{subdir}/{name}"
            ).superseded()
        ]

    def table_path(self, name: str) -> str:
        """Return the directory of a table outside the warehouse."""
        return f"{self.root}/tables/{name}"

    def stream_path(self, name: str) -> str:
        """Return the checkpoint directory for a streaming job's offsets and state."""
        return f"{self.root}/streams/{name}"

    def run_path(self, run_id: str) -> str:
        """Return the directory where a rebuild records its completed stages."""
        return f"{self.root}/runs/{run_id}"
