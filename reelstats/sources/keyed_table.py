"""Parquet tables with one row per key and upsert support."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstats.operators.upsert import upsert_by_key
from reelstats.session import create_local_df
from reelstats.sources.versions import ConcurrentWriteError, VersionStore

CHANGES_LABEL = "changes"
MAX_PENDING_CHANGES = 16
MAX_RETRIES = 2


class KeyedTable:
    """A stored table whose upserts insert keys and overwrite supplied columns, but never delete.

    Upserts are atomic and idempotent. If ``newest_by`` is set, those columns determine the latest
    row for each key; otherwise the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionStore(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.newest_by = list(newest_by)

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if not self.versions.current():
            self.versions.publish(
                partial(self._write, self._empty() if df is None else df)
            )

    def read(self) -> DataFrame:
        """Read the table. Raise ``FileNotFoundError`` if it has not been created."""
        version_dfs = self._layers()
        if not version_dfs:
            raise FileNotFoundError(f"No table at {self.versions.path}")
        return self._merge(version_dfs)

    def upsert(self, updates_df: DataFrame) -> None:
        """Merge ``updates_df`` into the table, creating it if absent, and write a full snapshot.

        On a concurrent write conflict, the merge is retried against the latest version.
        """

        def write_merged(path: str) -> None:
            version_dfs = self._layers() or [self._empty()]
            self._write(self._merge([*version_dfs, self._conform(updates_df)]), path)

        for _ in range(MAX_RETRIES):
            with suppress(ConcurrentWriteError):
                self.versions.publish(write_merged)
                return
        self.versions.publish(write_merged)

    def upsert_small(self, updates_df: DataFrame) -> None:
        """Upsert a micro-batch at a cost proportional to the updates rather than the table.

        Updates are written as deltas and merged on read. Once ``MAX_PENDING_CHANGES`` deltas have
        accumulated, the next upsert compacts them into a full snapshot.
        """
        if 0 < len(self.versions.current()) <= MAX_PENDING_CHANGES:
            conformed_df = self._conform(updates_df)
            deduplicated_df = self._merge([conformed_df.limit(0), conformed_df])
            self.versions.publish(deduplicated_df.write.parquet, CHANGES_LABEL)
        else:
            self.upsert(updates_df)

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _conform(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.to(
            StructType([self.schema[column] for column in updates_df.columns])
        )

    def _layers(self) -> list[DataFrame]:
        """Read the latest snapshot, then the pending deltas, each with the columns it supplies."""
        paths = [version.folder for version in self.versions.current()]
        snapshot_dfs = [
            self.spark.read.schema(self.schema).parquet(path) for path in paths[:1]
        ]
        return snapshot_dfs + [self.spark.read.parquet(path) for path in paths[1:]]

    def _merge(self, dfs: list[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = dfs
        return (
            upsert_by_key(base_df, delta_dfs, self.key, self.newest_by)
            if delta_dfs
            else base_df
        )

    def _write(self, df: DataFrame, path: str) -> None:
        # Sorting lets key lookups skip most row groups and pages.
        df.to(self.schema).sortWithinPartitions(*self.key).write.parquet(path)
