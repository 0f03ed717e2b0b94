"""Dot-product similarity search between query vectors and film vectors.

Queries have ``query_id`` and ``features``; films have ``film_id`` and ``features``. For cosine
similarity, pass unit vectors. ``excluded`` lists ``(query_id, film_id)`` pairs that must not match.

Query-film pairs are never materialized as rows. Tasks multiply blocks of vectors and emit only each
query's top-k matches or aggregates. Film vectors are broadcast if their measured size is small
enough. Otherwise films and queries are both hash-partitioned into blocks and checkpointed once.
Each pair of a query block and a film block is one task, so larger inputs increase the number of
tasks rather than their size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_set,
    greatest,
    lit,
    rint,
    row_number,
    size,
    try_divide,
    zeroifnull,
)

from reelstats.functions.draws import random_int_below
from reelstats.operators import vector_tasks
from reelstats.operators.joins import join_lookup
from reelstats.operators.sampling import uniform_sample
from reelstats.operators.vector_index import (
    TILE_ROWS,
    TileTask,
    VectorIndex,
    is_nonzero_vector,
)
from reelstats.scratch import checkpoint
from reelstats.session import create_local_df, get_target_parallelism

TOP_K_SCHEMA = "query_id bigint, pick_no int, film_id bigint, score double"
MATCH_TOTALS_SCHEMA = "query_id bigint, matches bigint, best double, total double"

# Enough queries to measure recall to within about one percentage point.
NUM_PILOT_QUERIES = 1000

# With fewer cells than this, the index is too coarse for an approximate search.
MIN_APPROX_CELLS = 32


@dataclass(frozen=True)
class SearchLimits:
    """Memory limits for a search. They never affect the results of an exact search."""

    broadcast_bytes: int = 64 * 2**20
    films_per_cell: int = 4096
    tile_rows: int = TILE_ROWS
    block_bytes: int = 24 * 2**20


DEFAULT_LIMITS = SearchLimits()


class FilmSearch:
    """Exact search over film vectors that are broadcast or partitioned once and then reused.

    Set ``distinct_exclusions`` if the excluded pairs are already deduplicated, to avoid a shuffle
    of the queries. Duplicates would not change the results, but all of a query's duplicates would
    be shuffled to a single task.
    """

    def __init__(
        self,
        films: DataFrame,
        limits: SearchLimits = DEFAULT_LIMITS,
        distinct_exclusions: bool = False,
    ):
        self._films = films.select("film_id", "features")
        self._distinct_exclusions = distinct_exclusions
        film_count, size_bytes = _measure(films)
        block_bytes = limits.broadcast_bytes
        if size_bytes > block_bytes:
            # Serialization copies a block several times, so blocks are smaller than a broadcast.
            block_bytes = min(block_bytes, limits.block_bytes)
        self.blocks = min(math.ceil(size_bytes / block_bytes), film_count)
        if self.blocks == 1:
            vectors = tuple(vector_tasks.to_sorted_film_vectors(self._films.toArrow()))
            self._shared = films.sparkSession.sparkContext.broadcast(vectors)
        elif self.blocks:
            self._lane_rows = limits.tile_rows
            # Store blocks sorted and in double precision so tasks can search them without copying.
            cast_films = self._films.withColumn(
                "features", col("features").cast("array<double>")
            )
            self._blocks = _pack_partitions(
                _repartition_by_key(cast_films, "film_id", self.blocks),
                "film_id",
                "films",
            )

    def top_matches(
        self,
        queries: DataFrame,
        count: int,
        above: float = -math.inf,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """See :func:`top_matches`."""
        task = partial(vector_tasks.best_matches, count=count)
        matches = self.scan(
            _with_score_threshold(queries, above), excluded, task, TOP_K_SCHEMA
        )
        return _merge_top_k(matches, count) if self.blocks > 1 else matches

    def scan(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        task: TileTask,
        schema: str,
    ) -> DataFrame:
        """Run ``task`` so that each query is processed once against each film block."""
        if not self.blocks:
            return create_local_df(queries.sparkSession, [], schema)
        if self.blocks == 1:
            return self._scan_broadcast(queries, excluded, task, schema)
        return self._scan_blocks(checkpoint(queries), excluded, task, schema)

    def _with_excluded(
        self, queries: DataFrame, excluded: DataFrame | None, num_partitions: int
    ) -> DataFrame:
        """Add each query's array of ``excluded`` film ids and repartition by ``query_id``."""
        if excluded is None:
            with_exclusions = queries.withColumn(
                "excluded", lit(None).cast("array<bigint>")
            )
            return _repartition_by_key(with_exclusions, "query_id", num_partitions)
        # Semi-join to the searched films so each array holds at most one id per film vector.
        relevant_pairs = join_lookup(
            excluded, self._films.select("film_id"), "film_id", "left_semi"
        )
        film_ids = collect_set("film_id").alias("excluded")
        if not self._distinct_exclusions:
            exclusions = relevant_pairs.groupBy("query_id").agg(film_ids)
            return _repartition_by_key(
                queries.join(exclusions, "query_id", "left"), "query_id", num_partitions
            )
        # No deduplication is needed, so aggregate and join directly in the target partitions.
        # Force a sort-merge join: a broadcast join would not keep both sides partitioned this way.
        exclusions = (
            relevant_pairs.repartition(num_partitions, "query_id")
            .groupBy("query_id")
            .agg(film_ids)
        )
        return queries.repartition(num_partitions, "query_id").join(
            exclusions.hint("merge"), "query_id", "left"
        )

    def _scan_blocks(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        task: TileTask,
        schema: str,
    ) -> DataFrame:
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_query_blocks = math.ceil(
            max(queries.count() / self._lane_rows, num_cores / self.blocks)
        )
        query_blocks = _pack_partitions(
            self._with_excluded(queries, excluded, num_query_blocks),
            "query_id",
            "queries",
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_block, film_block in zip(
                    batch["queries"], batch["films"], strict=True
                ):
                    films = vector_tasks.to_film_vectors(
                        vector_tasks.unpack(film_block)
                    )
                    yield from task(
                        vector_tasks.unpack(query_block), films
                    ).to_batches()

        # This join reads each checkpointed block where it is needed instead of shuffling copies.
        return (
            self._blocks.hint("shuffle_replicate_nl")
            .crossJoin(query_blocks)
            .mapInArrow(scan_partition, schema)
        )

    def _scan_broadcast(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        task: TileTask,
        schema: str,
    ) -> DataFrame:
        broadcast_films = self._shared

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from task(
                    pa.table(batch), vector_tasks.FilmVectors(*broadcast_films.value)
                ).to_batches()

        # Queries are small but compute-heavy, so partition them by count rather than by size.
        repartitioned = self._with_excluded(
            queries, excluded, get_target_parallelism(queries.sparkSession)
        )
        return repartitioned.mapInArrow(scan_partition, schema)


def top_matches(
    queries: DataFrame,
    films: DataFrame,
    count: int,
    above: float = -math.inf,
    excluded: DataFrame | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
    distinct_exclusions: bool = False,
) -> DataFrame:
    """Return each query's exact top ``count`` matches that score strictly ``above`` a threshold.

    Returns ``query_id``, ``pick_no``, ``film_id`` and ``score``. Ranking uses scores rounded to
    nine decimals, with ties broken by lower film id. For ``distinct_exclusions``, see
    :class:`FilmSearch`.
    """
    search = FilmSearch(films, limits, distinct_exclusions)
    return search.top_matches(queries, count, above, excluded)


def approx_top_matches(
    queries: DataFrame,
    films: DataFrame,
    count: int,
    above: float = -math.inf,
    excluded: DataFrame | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
    target_recall: float = 0.97,
) -> DataFrame:
    """Approximate :func:`top_matches` by probing only each query's top-ranked index cells.

    The number of probes is tuned on the data so that a pilot sample of the queries reaches
    ``target_recall`` against its exact matches. The scores of the returned films are exact.
    """
    film_count, _ = _measure(films)
    if not film_count:
        return create_local_df(films.sparkSession, [], TOP_K_SCHEMA)
    queries = checkpoint(_with_score_threshold(queries, above))
    min_cells = min(MIN_APPROX_CELLS, math.isqrt(film_count))
    num_cells = max(math.ceil(film_count / limits.films_per_cell), min_cells)
    index = VectorIndex(films, film_count, num_cells, limits.tile_rows)
    pilot = uniform_sample(
        queries.filter(is_nonzero_vector()), ["query_id"], NUM_PILOT_QUERIES
    )
    pilot = checkpoint(pilot.withColumn("cells", lit(index.cones.cells)))
    exact_matches = (
        _scan_top_k(index, pilot, excluded, count)
        .join(index.films.select("film_id", "cell"), "film_id")
        .join(pilot, "query_id")
    )
    num_probes = _estimate_num_probes(exact_matches, index.cones, target_recall)
    return _search_index(index, queries, excluded, count, num_probes)


def compute_match_statistics(
    queries: DataFrame,
    films: DataFrame,
    above: float,
    excluded: DataFrame | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count each query's ``matches`` strictly ``above``, with their ``best`` and ``mean`` score."""
    queries = checkpoint(_with_score_threshold(queries, above))
    totals = FilmSearch(films, limits).scan(
        queries, excluded, vector_tasks.match_totals, MATCH_TOTALS_SCHEMA
    )
    zero_counts = queries.select("query_id", lit(0).alias("matches"))
    return (
        totals.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.sum("matches").alias("matches"),
            F.max("best").alias("best"),
            try_divide(F.sum("total"), F.sum("matches")).alias("mean"),
        )
    )


def _with_score_threshold(queries: DataFrame, floor: float) -> DataFrame:
    return queries.select("query_id", "features", lit(float(floor)).alias("floor"))


def _repartition_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Hash-partition by ``key`` into exactly ``num_partitions``, regardless of data size."""
    return df.repartitionById(
        num_partitions, random_int_below(num_partitions, "shard", [key])
    )


def _pack_partitions(df: DataFrame, key: str, name: str) -> DataFrame:
    """Sort each partition by ``key``, serialize it to one binary value and checkpoint it."""
    sorted_df = df.sortWithinPartitions(key)
    return checkpoint(
        sorted_df.mapInArrow(partial(vector_tasks.pack, name=name), f"{name} binary")
    )


def _measure(films: DataFrame) -> tuple[int, int]:
    """Return the film count and the in-memory size of the ids and vectors in bytes."""
    return films.agg(
        F.count("*"), zeroifnull(F.sum(8 * (size("features") + 1)))
    ).first()


def _search_index(
    index: VectorIndex,
    queries: DataFrame,
    excluded: DataFrame | None,
    count: int,
    num_probes: int,
) -> DataFrame:
    """Search each query's top-ranked cell, then the cells that could improve on those matches.

    Only the top ``num_probes`` cells are considered.
    """
    routed_queries = checkpoint(
        queries.withColumn("cells", index.promising_cells(1, count))
    )
    initial_matches = checkpoint(_scan_top_k(index, routed_queries, excluded, count))
    tie_margin = (
        2 * 10.0**-vector_tasks.RANKED_DECIMALS * greatest(F.abs("score"), lit(1))
    )
    cutoffs = initial_matches.filter(col("pick_no") == count).select(
        "query_id", (col("score") - tie_margin).alias("bar")
    )
    cells = array_except(index.reachable_cells(), "cells")
    cells = array_intersect(cells, index.promising_cells(num_probes, count))
    with_cutoffs = routed_queries.join(cutoffs, "query_id", "left").withColumn(
        "floor", greatest("floor", "bar")
    )
    remaining = checkpoint(with_cutoffs.withColumn("cells", cells))
    return _merge_top_k(
        initial_matches.union(_scan_top_k(index, remaining, excluded, count)), count
    )


def _scan_top_k(
    index: VectorIndex,
    routed_queries: DataFrame,
    excluded: DataFrame | None,
    count: int,
) -> DataFrame:
    task = partial(vector_tasks.best_matches, count=count)
    return _merge_top_k(index.scan(routed_queries, excluded, task, TOP_K_SCHEMA), count)


def _merge_top_k(matches: DataFrame, count: int) -> DataFrame:
    """Merge per-tile matches into each query's overall top ``count``."""
    rounded_score = rint(col("score") * 10.0**vector_tasks.RANKED_DECIMALS)
    window = Window.partitionBy("query_id").orderBy(rounded_score.desc(), "film_id")
    return matches.withColumn("pick_no", row_number().over(window)).filter(
        col("pick_no") <= count
    )


def _estimate_num_probes(
    exact_matches: DataFrame, cones: vector_tasks.BoundingCones, target_recall: float
) -> int:
    """Return the number of cells the pilot queries must probe to reach ``target_recall``."""
    matches = exact_matches.select("features", "cell").toArrow()
    if not matches.num_rows:
        return len(cones.cells)
    ranked_cells = cones.cells[
        vector_tasks.rank_cones(vector_tasks.to_matrix(matches["features"]), cones)
    ]
    probe_depths = (ranked_cells == matches["cell"].to_numpy()[:, None]).argmax(
        axis=1
    ) + 1
    return int(np.quantile(probe_depths, target_recall, method="higher"))
