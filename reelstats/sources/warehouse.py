"""Curated tables registered in the Spark catalog for SQL access."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.files import qualify_path
from reelstats.sources.versions import VersionStore


@dataclass(frozen=True)
class Warehouse:
    """A database of external Parquet tables under ``path``, each refreshed in full."""

    spark: SparkSession
    path: str
    database: str

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's data and schema. The old version stays live until ``df`` is written."""
        self._versions(name).publish(df.write.parquet)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read the table's latest version. Raise ``FileNotFoundError`` if it was never loaded.

        The catalog entry is synced first, because a session without a metastore starts with an
        empty catalog and a load may have stopped before updating the entry.
        """
        # The catalog would resolve a relative path against its own warehouse directory.
        location = qualify_path(self.spark, self._versions(name).latest())
        qualified_name = f"{self.database}.{name}"
        latest_df = self.spark.read.parquet(location)
        is_registered = self.spark.catalog.tableExists(qualified_name)
        if (
            is_registered
            and self.spark.table(qualified_name).dtypes == latest_df.dtypes
        ):
            self._run(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                qualified_name,
                location,
            )
        else:
            self._run(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                self.database,
                qualify_path(self.spark, self.path),
            )
            # The table is external, so dropping it leaves the data files in place.
            self._run(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", qualified_name, location
            )
            self.spark.catalog.createTable(
                qualified_name, location, "parquet", latest_df.schema
            )
        return self.spark.table(qualified_name)

    def table_names(self) -> list[str]:
        """Return the database's table names in alphabetical order."""
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.database}
        )
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/{name}")

    def _run(self, statement: str, name: str, path: str) -> None:
        self.spark.sql(statement, {"name": name, "path": path})
