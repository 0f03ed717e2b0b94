"""Atomic publishing of tables, exports and models.

Overwriting a directory in place loses data if the job fails midway, and breaks concurrent readers.
Instead, each write goes to a new directory and is committed by creating a marker file.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.files import create_marker, list_names

FULL_SNAPSHOT_LABEL = "full"
_PUBLISH_MARKER_DIR = "_published"
_BATCH_MARKER_DIR = "_batches"


class ConcurrentWriteError(RuntimeError):
    """Raised when a write cannot be published because another write committed while it ran."""


class Version(NamedTuple):
    """A published directory. ``FULL_SNAPSHOT_LABEL`` means it supersedes all earlier versions."""

    folder: str
    label: str


@dataclass(frozen=True)
class VersionStore:
    """Versioned storage under one path. Assumes a single writer and never deletes data."""

    spark: SparkSession
    path: str

    def _names(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/{_PUBLISH_MARKER_DIR}")

    def publish(
        self, write_fn: Callable[[str], None], label: str = FULL_SNAPSHOT_LABEL
    ) -> str:
        """Call ``write_fn`` with a new path, commit it as the latest version and return it."""
        markers = self._names()
        next_version = int(markers[-1].split("-")[0]) + 1 if markers else 1
        name = f"{next_version:010d}-{uuid.uuid4().hex[:8]}-{label}"
        write_fn(f"{self.path}/{name}")
        if self._names() != markers:
            raise ConcurrentWriteError(
                f"Another job published to {self.path} meanwhile"
            )
        create_marker(self.spark, f"{self.path}/{_PUBLISH_MARKER_DIR}/{name}")
        return f"{self.path}/{name}"

    def current(self) -> list[Version]:
        """Return the versions not superseded by a full snapshot, oldest first."""
        versions = [
            Version(f"{self.path}/{name}", name.split("-", 2)[2])
            for name in self._names()
        ]
        snapshot_indices = [
            i
            for i, version in enumerate(versions)
            if version.label == FULL_SNAPSHOT_LABEL
        ]
        return versions[max(snapshot_indices, default=0) :]

    def superseded(self) -> list[str]:
        """Return superseded version paths, which are safe to delete once no job reads them."""
        paths = [f"{self.path}/{name}" for name in self._names()]
        current_paths = {version.folder for version in self.current()}
        return [path for path in paths if path not in current_paths]

    def latest(self) -> str:
        """Return the latest version's path. Raise ``FileNotFoundError`` if none is published."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published to {self.path}")
        return versions[-1].folder


class SnapshotTable(VersionStore):
    """A Parquet table that is always replaced in full."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new snapshot and return the stored rows."""
        return self.spark.read.schema(df.schema).parquet(self.publish(df.write.parquet))

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.spark.read.parquet(self.latest())


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table with one directory per micro-batch.

    Each batch has its own marker directory, so appending never lists earlier batches.
    """

    spark: SparkSession
    path: str

    def append_once(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> None:
        """Compute and append a batch's rows, unless that batch is already committed."""
        marker_dir = f"{self.path}/{_BATCH_MARKER_DIR}/{batch_id:010d}"
        if not list_names(self.spark, marker_dir):
            name = f"{batch_id:010d}-{uuid.uuid4().hex[:8]}"
            build_batch().write.parquet(f"{self.path}/{name}")
            create_marker(self.spark, f"{marker_dir}/{name}")

    def read(self) -> DataFrame:
        """Read all committed batches. Raise ``FileNotFoundError`` if there are none."""
        marker_root = f"{self.path}/{_BATCH_MARKER_DIR}"
        paths = [
            f"{self.path}/{name}"
            for batch_dir in list_names(self.spark, marker_root)
            for name in list_names(self.spark, f"{marker_root}/{batch_dir}")[:1]
        ]
        if not paths:
            raise FileNotFoundError(f"No batch has been appended to {self.path}")
        return self.spark.read.parquet(*paths)
