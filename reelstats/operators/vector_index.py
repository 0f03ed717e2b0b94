"""Film vectors partitioned into tiles so that they can be searched without a broadcast.

Films are assigned to cells, and each query is cogrouped with the films in the cells it is routed
to. Within a cell, films are salted by ``shard`` and queries by ``lane``. A tile pairs one shard
with one lane, which bounds the data a task holds regardless of skew. Exact search uses a single
cell; approximate search clusters the vectors by cosine distance.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.functions.draws import SEED, random_int_below
from reelstats.functions.vectors import unit_vector
from reelstats.operators import vector_tasks
from reelstats.operators.joins import join_lookup
from reelstats.scratch import checkpoint
from reelstats.session import get_target_parallelism

# Cell summaries are sent to every task, so the number of cells is capped.
MAX_CELLS = 4096
SAMPLED_FILMS_PER_CELL = 64
TILE_ROWS = 32_768

TileTask = Callable[[pa.Table, vector_tasks.FilmVectors], pa.Table]


def is_nonzero_vector() -> Column:
    """Return whether ``features`` has at least one non-zero element."""
    return exists("features", lambda x: x != 0)


class TiledFilms:
    """Film vectors split by ``cell`` into tiles of about ``tile_rows``, based on ``cell_sizes``."""

    def __init__(self, films: DataFrame, cell_sizes: np.ndarray, tile_rows: int):
        shard_counts = np.ceil(cell_sizes / tile_rows).clip(min=1).astype(np.int32)
        cores = films.sparkSession.sparkContext.defaultParallelism
        self.tile_rows = tile_rows
        self._least_lanes = math.ceil(cores / shard_counts.sum())
        self._shards = lit(shard_counts)[col("cell")]
        shard = random_int_below(self._shards, "shard", ["film_id"])
        self.films = films.select("film_id", "features", "cell", shard.alias("shard"))

    def scan(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        task: TileTask,
        schema: str,
    ) -> DataFrame:
        """Run ``task`` on each tile: one shard of a cell's films and a subset of its queries.

        ``queries`` must have ``query_id``, the ``cells`` array and any columns the task needs. It
        is read twice, so it should be checkpointed. Each query is replicated to every shard of
        its cells.
        """
        cell_queries = queries.withColumn("cell", explode("cells")).drop("cells")
        num_lanes = greatest(ceil(count("*") / self.tile_rows), lit(self._least_lanes))
        lane_counts = checkpoint(
            cell_queries.groupBy("cell").agg(num_lanes.cast("int").alias("lanes"))
        )
        num_tiles = lane_counts.agg(F.sum(col("lanes") * self._shards)).first()[0] or 1
        # Safe to broadcast: one row per cell, so at most MAX_CELLS rows.
        lane_counts = broadcast(lane_counts)

        films = self.films.join(lane_counts, "cell").withColumn(
            "lane", _explode_range(col("lanes"))
        )
        cell_queries = (
            cell_queries.join(lane_counts, "cell")
            .withColumn("lane", random_int_below(col("lanes"), "lane", ["query_id"]))
            .withColumn("shard", _explode_range(self._shards))
        )
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_tile(tile_queries: pa.Table, tile_films: pa.Table) -> pa.Table:
            if not tile_queries.num_rows or not tile_films.num_rows:
                return empty_result
            return task(tile_queries, vector_tasks.to_sorted_film_vectors(tile_films))

        # Tiles are small but compute-heavy, so partition by tile count rather than data size.
        num_partitions = 4 * min(
            num_tiles, get_target_parallelism(queries.sparkSession)
        )
        query_tiles = _group_by_tile(
            self._with_excluded(cell_queries, excluded), num_partitions
        )
        return query_tiles.cogroup(_group_by_tile(films, num_partitions)).applyInArrow(
            process_tile, schema
        )

    def _with_excluded(
        self, cell_queries: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Add each query's excluded film ids, collected per shard to bound the array size."""
        if excluded is None:
            return cell_queries.withColumn("excluded", lit(None).cast("array<bigint>"))
        join_keys = ["query_id", "cell", "shard"]
        shard_exclusions = (
            join_lookup(excluded, self.films.drop("features"), "film_id")
            .groupBy(join_keys)
            .agg(collect_set("film_id").alias("excluded"))
        )
        return cell_queries.join(shard_exclusions, join_keys, "left")


class VectorIndex(TiledFilms):
    """Index of ``film_count`` vectors, clustered by cosine distance into about ``cells`` cells."""

    def __init__(
        self, films: DataFrame, film_count: int, cells: int, tile_rows: int = TILE_ROWS
    ):
        axes = _fit_cell_axes(films, film_count, min(cells, MAX_CELLS))

        @arrow_udf("cell int, angle double, length double")
        def assign_cell(features: pa.Array) -> pa.Array:
            return vector_tasks.find_nearest_axes(
                vector_tasks.to_matrix(features), axes
            )

        assigned = films.withColumn("place", assign_cell("features"))
        assigned = checkpoint(assigned.select("film_id", "features", "place.*"))
        cell_stats = assigned.groupBy("cell").agg(
            count("*"), F.max("angle"), F.max("length")
        )
        ids, sizes, angles, norms = map(
            np.array, zip(*sorted(cell_stats.collect()), strict=True)
        )
        self.cones = vector_tasks.BoundingCones(
            ids.astype(np.int32), sizes, axes[ids], angles, norms
        )
        super().__init__(assigned, np.bincount(ids, sizes, len(axes)), tile_rows)

    def promising_cells(self, num_probes: int, min_films: int) -> Column:
        """Return a query's top ``num_probes`` cells, adding more until they hold ``min_films``."""
        cones = self.cones

        @arrow_udf("array<int>")
        def route(features: pa.Array) -> pa.Array:
            vectors = vector_tasks.to_matrix(features)
            return vector_tasks.promising_cells(vectors, cones, num_probes, min_films)

        return route("features")

    def reachable_cells(self) -> Column:
        """Return all cells in which a query could score above its ``floor`` threshold."""
        cones = self.cones

        @arrow_udf("array<int>")
        def route(features: pa.Array, thresholds: pa.Array) -> pa.Array:
            vectors = vector_tasks.to_matrix(features)
            return vector_tasks.reachable_cells(vectors, thresholds.to_numpy(), cones)

        return route("features", "floor")


def _group_by_tile(df: DataFrame, num_partitions: int) -> GroupedData:
    tile_keys = ("cell", "shard", "lane")
    # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
    aliased = df.select([col(name).alias(name) for name in df.drop("lanes").columns])
    return aliased.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)


def _explode_range(bound: Column) -> Column:
    return explode(sequence(lit(0), bound - 1))


def _fit_cell_axes(films: DataFrame, film_count: int, cells: int) -> np.ndarray:
    """Fit unit-length cell centroids. They affect search cost, so a sample is sufficient."""
    downsample_factor = math.ceil(film_count / (cells * SAMPLED_FILMS_PER_CELL))
    sample = films.where(
        (random_int_below(downsample_factor, "axes", ["film_id"]) == 0)
        & is_nonzero_vector()
    )
    normalized = array_to_vector(unit_vector(col("features")))
    sample = checkpoint(sample.select(normalized.alias("features")))
    if sample.isEmpty():
        return np.eye(1, len(films.first().features))
    k_means = KMeans(
        k=max(cells, 2),
        distanceMeasure="cosine",
        initMode="random",
        maxIter=5,
        seed=SEED,
    )
    centroids = np.array(k_means.fit(sample).clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
