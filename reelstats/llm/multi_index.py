"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each half of a unit vector is quantised with its own codebook, and the two codes identify the
vector's cell (Babenko and Lempitsky 2012). A query probes cells in order of the summed distances to
their two centroids until it reaches its candidate budget. The candidates are then scored exactly.

Entries are partitioned into slabs of adjacent cells, and a large cell spans several slabs. Queries
are routed to the slabs that contain their cells, and each slab returns only its top-k results.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reelstats.functions.draws import SEED, random_int_below
from reelstats.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    flatten_list_array,
    map_batches,
    index_within_run,
    run_start_mask,
)
from reelstats.llm.corpus import sample_by_key_hash, size_aware_join
from reelstats.scratch import scratch_table

NEIGHBOURS = 5
RECALL = 0.97
SAMPLE_ROWS = 20_000
PILOT_QUERIES = 256
KMEANS_STEPS = 12
# Maximum centroids per codebook, which caps the table of cell sizes at 8 MB.
MAX_CENTROIDS = 1024
CELL_ROWS = 32
SLAB_ROWS = 1024
QUERY_BATCH_SIZE = 1024

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer: two codebooks, and each cell's offset in the entries sorted by cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    bounds: np.ndarray | None = None

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distance from each vector to each centroid, one matrix per half."""
        return list(map(_squared_distances, _split_subvectors(vectors), self.codebooks))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        row_dists, col_dists = self.distances(vectors)
        return row_dists.argmin(axis=1) * col_dists.shape[1] + col_dists.argmin(axis=1)

    def visits(self, vectors: np.ndarray) -> Iterator[Iterator[tuple[int, int]]]:
        """For each vector, yield non-empty cells nearest first, with the preceding entry count."""
        sizes = np.diff(self.bounds).tolist()

        def probe_cells(row_dists: np.ndarray, col_dists: np.ndarray):
            num_scanned = 0
            for cell in cells_by_distance(row_dists, col_dists):
                if sizes[cell]:
                    yield cell, num_scanned
                    num_scanned += sizes[cell]

        return map(probe_cells, *self.distances(vectors))


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``entries`` for top-``k`` search with a per-query candidate ``budget``."""

    quantizer: Quantizer
    entries: DataFrame
    k: int
    budget: int
    slab_rows: int

    def search(
        self, queries: DataFrame, queries_per_task: int = QUERY_BATCH_SIZE
    ) -> DataFrame:
        """Return approximate nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``vec_id`` and ``embedding``; queries that would be invalid as index entries
        return no rows. An entry with the query's own id is skipped. The score is the cosine
        similarity of the original vectors in double precision, and ties go to the smaller id.
        """
        probes = scratch_table(
            self._probes(_clean_vectors(queries, self.quantizer.width))
        )
        # Salt hot slabs: replicate a slab per salt ("lane") and spread its queries across replicas.
        num_salts = ceil(F.count("*") / queries_per_task).cast("int").alias("lanes")
        salt_counts = scratch_table(probes.groupBy("slab").agg(num_salts))
        probes = size_aware_join(probes, salt_counts, "slab").withColumn(
            "lane", random_int_below(col("lanes"), "lane", ["vec_id"])
        )
        entries = size_aware_join(self.entries, salt_counts, "slab").withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        k = self.k
        candidates = (
            probes.drop("lanes")
            .groupBy("slab", "lane")
            .cogroup(entries.drop("lanes").groupBy("slab", "lane"))
            .applyInArrow(
                lambda slab_probes, slab_entries: _rerank(slab_probes, slab_entries, k),
                _RESULT_SCHEMA,
            )
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and slab, with the cells to probe in that slab."""
        get_quantizer = _shared(queries, self.quantizer)
        budget, slab_rows = self.budget, self.slab_rows

        def route_queries(batch: pa.RecordBatch):
            bounds = get_quantizer().bounds
            for row, probe_order in enumerate(
                get_quantizer().visits(_to_normalized_matrix(batch))
            ):
                cells = np.array(
                    sorted(_cells_within_budget(probe_order, budget)), np.int64
                )
                first_slab = bounds[cells] // slab_rows
                last_slab = (bounds[cells + 1] - 1) // slab_rows
                cells, first_slab = np.repeat(
                    [cells, first_slab], last_slab - first_slab + 1, axis=1
                )
                slabs = first_slab + index_within_run(cells)
                starts = np.flatnonzero(run_start_mask(slabs))
                probes = batch.take(np.full(len(starts), row))
                probes = probes.append_column("slab", pa.array(slabs[starts]))
                yield probes.append_column(
                    "cells", build_list_array(cells, np.append(starts, len(cells)))
                )

        return map_batches(
            queries, route_queries, f"{_VECTOR_SCHEMA}, slab long, cells array<long>"
        )


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    slab_rows: int = SLAB_ROWS,
) -> MultiIndex:
    """Build an index over ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    The codebooks are fitted on at most ``sample_rows`` rows. ``PILOT_QUERIES`` held-out rows (at
    most half the table) are searched by brute force, and the budget is set to the smallest value
    that achieves the target ``recall`` on them.

    A row is dropped if its id is null, or if its vector is null, zero, not of the most common
    dimension, or contains a null or non-finite value. Rows are deduplicated by id, keeping the
    greatest vector. For identical vectors only the ``k + 1`` smallest ids are stored, since the
    rest can never be returned.
    """
    width_counts = (
        _clean_vectors(vectors).groupBy(size("embedding").alias("width")).count()
    )
    most_common = width_counts.orderBy(desc("count"), "width").first()
    width, count = most_common or (0, 0)

    dup_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = (
        _clean_vectors(vectors, width)
        .withColumn("copy", dup_rank)
        .filter(col("copy") <= k + 1)
    )
    rows = scratch_table(rows.drop("copy"))
    pilot, sample = _split_pilot_and_sample(rows, sample_rows)

    num_centroids = min(math.isqrt(count // CELL_ROWS) + 1, MAX_CENTROIDS)
    quantizer = Quantizer(
        tuple(
            _kmeans(half, num_centroids)
            for half in _split_subvectors(_to_normalized_matrix(sample))
        )
    )
    quantizer, entries = _assign_cells_and_slabs(rows, quantizer, slab_rows)
    budget = _calibrate_search_budget(quantizer, entries, pilot, k, recall)
    return MultiIndex(quantizer, entries, k, budget, slab_rows)


def cells_by_distance(row_dists: np.ndarray, col_dists: np.ndarray) -> Iterator[int]:
    """Yield all cells ``i * len(col_dists) + j`` in order of ``row_dists[i] + col_dists[j]``.

    With both inputs sorted, ``(i, j)`` never precedes ``(i, j - 1)``, so the heap only needs to
    hold one pair per row.
    """
    rows = np.argsort(row_dists, kind="stable")
    columns = np.argsort(col_dists, kind="stable")
    sorted_row_dists = row_dists[rows].tolist()
    sorted_col_dists = col_dists[columns].tolist()
    rows = (rows * len(col_dists)).tolist()
    columns = columns.tolist()
    heap = [(sorted_row_dists[0] + sorted_col_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(sorted_col_dists):
            heapq.heappush(
                heap, (sorted_row_dists[i] + sorted_col_dists[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(sorted_row_dists):
            heapq.heappush(
                heap, (sorted_row_dists[i + 1] + sorted_col_dists[0], i + 1, 0)
            )


def _clean_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so the upper bound below also filters out NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    no_nulls = forall("embedding", lambda value: value.isNotNull())
    rows = rows.filter(
        col("vec_id").isNotNull() & no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    if width is None:
        return rows
    rows = rows.filter(size("embedding") == width)
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _split_pilot_and_sample(
    rows: DataFrame, sample_rows: int
) -> tuple[pa.Table, pa.Table]:
    """Return held-out pilot queries and a shuffled sample of the other rows to fit the codebooks.

    A training row finds its neighbours sooner than an unseen query does, so using it as a pilot
    query would underestimate the budget.
    """
    num_pilots = min(PILOT_QUERIES, rows.count() // 2)
    pilot = (
        sample_by_key_hash(rows, "vec_id", num_pilots, "pilot")
        .toArrow()
        .sort_by("vec_id")
    )
    remaining = rows.filter(~col("vec_id").isin(pilot["vec_id"].to_pylist()))
    sample = (
        sample_by_key_hash(remaining, "vec_id", sample_rows, "codebook")
        .toArrow()
        .sort_by("vec_id")
    )
    return pilot, sample.take(np.random.default_rng(SEED).permutation(sample.num_rows))


def _assign_cells_and_slabs(
    rows: DataFrame, quantizer: Quantizer, slab_rows: int
) -> tuple[Quantizer, DataFrame]:
    """Return the quantizer with its cell offsets set, and the rows with their cell and slab."""
    get_quantizer = _shared(rows, quantizer)

    def assign_cells(batch: pa.RecordBatch):
        yield batch.append_column(
            "cell", pa.array(get_quantizer().cells(_to_normalized_matrix(batch)))
        )

    assigned = scratch_table(
        map_batches(rows, assign_cells, f"{_VECTOR_SCHEMA}, cell long")
    )
    counts = assigned.groupBy("cell").count().toArrow()
    cells = counts["cell"].to_numpy()
    sizes = np.zeros(math.prod(map(len, quantizer.codebooks)), np.int64)
    sizes[cells] = counts["count"].to_numpy()
    bounds = lengths_to_offsets(sizes)

    cell_offsets = rows.sparkSession.createDataFrame(
        counts.append_column("start", [bounds[cells]])
    )
    position = col("start") + pmod(xxhash64("vec_id"), col("count"))
    slab = floor(position / slab_rows).alias("slab")
    entries = assigned.join(F.broadcast(cell_offsets), "cell").select(
        "vec_id", "embedding", "cell", slab
    )
    return replace(quantizer, bounds=bounds), entries


def _calibrate_search_budget(
    quantizer: Quantizer, entries: DataFrame, pilot: pa.Table, k: int, recall: float
) -> int:
    """Return how many entries each pilot query must scan to reach the target ``recall`` overall."""
    if not pilot.num_rows:
        return k + 1
    query_ids = pilot["vec_id"].to_numpy()
    vectors = _to_normalized_matrix(pilot)

    def brute_force_search(batch: pa.RecordBatch):
        yield _top_k_batch(
            query_ids, batch, vectors @ _to_normalized_matrix(batch).T, k
        )

    true_cells = {query_id: [] for query_id in query_ids.tolist()}
    for row in _top_k_per_query(
        map_batches(entries, brute_force_search, _RESULT_SCHEMA), k
    ).collect():
        true_cells[row.query_id].append(row.cell)

    required_budgets = []
    for cells, probe_order in zip(
        true_cells.values(), quantizer.visits(vectors), strict=True
    ):
        while cells:
            cell, num_scanned = next(probe_order)
            required_budgets += [num_scanned + 1] * cells.count(cell)
            cells = [other for other in cells if other != cell]
    # At least k + 1, because the query itself may be among the entries.
    return max(
        k + 1, int(np.quantile(required_budgets or [0], recall, method="higher"))
    )


def _cells_within_budget(
    probe_order: Iterator[tuple[int, int]], budget: int
) -> Iterator[int]:
    for cell, num_scanned in probe_order:
        if num_scanned >= budget:
            return
        yield cell


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each query against the entries of its probed cells in one slab; keep the top ``k``."""
    scores = np.full((probes.num_rows, entries.num_rows), -np.inf)
    entries = entries.sort_by("cell")
    if scores.size:
        queries = _to_normalized_matrix(probes)
        vectors = _to_normalized_matrix(entries)
        entry_cells = entries["cell"].to_numpy()
        cells, bounds = flatten_list_array(probes["cells"].combine_chunks())
        cells = cells.to_numpy()
        query_indices = np.repeat(np.arange(len(queries)), np.diff(bounds))
        for cell in np.unique(cells):
            rows = query_indices[cells == cell]
            columns = slice(*np.searchsorted(entry_cells, [cell, cell + 1]))
            # Unlike a matrix product, vecdot gives identical vectors bitwise-identical scores.
            scores[rows, columns] = np.vecdot(queries[rows, None], vectors[columns])
    return pa.Table.from_batches(
        [_top_k_batch(probes["vec_id"].to_numpy(), entries, scores, k)]
    )


def _top_k_batch(
    query_ids: np.ndarray, entries, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` finite scores for each query, excluding self-matches."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    scores[query_ids[:, None] == ids] = -np.inf
    threshold = np.partition(scores, -k, axis=1)[:, [-k]] if len(ids) > k else -np.inf
    rows, columns = np.nonzero((scores >= threshold) & (scores > -np.inf))
    order = np.lexsort([ids[columns], -scores[rows, columns], rows])
    order = order[index_within_run(rows[order]) < k]
    rows, columns = rows[order], columns[order]
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
            "cell": cells[columns],
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _shared(df: DataFrame, quantizer: Quantizer):
    broadcast = df.sparkSession.sparkContext.broadcast(
        (quantizer.codebooks, quantizer.bounds)
    )
    return lambda: Quantizer(*broadcast.value)


def _to_normalized_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix of L2-normalised rows."""
    if not rows.num_rows:
        return np.empty((0, 0))
    values = pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.vecdot(values, values))[:, None]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.vecdot(points, points)[:, None] + np.vecdot(centroids, centroids)
    return squared_norms - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm on pre-shuffled points, initialised with the first ``count``."""
    centroids = points[:count].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids))
        for start in range(0, len(points), SLAB_ROWS):
            batch = points[start : start + SLAB_ROWS]
            labels = _squared_distances(batch, centroids).argmin(axis=1)
            membership = labels == np.arange(len(centroids))[:, None]
            sums = sums + membership @ batch
            sizes = sizes + membership.sum(axis=1)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
