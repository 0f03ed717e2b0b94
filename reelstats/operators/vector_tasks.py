"""NumPy kernels that vector search tasks run on their Arrow batches."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module with the task closure, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are rounded to this many decimals for ranking, with ties broken by lower film id.
RANKED_DECIMALS = 9

# A score matrix of this size fits in the CPU cache.
QUERY_BLOCK_SIZE = 512
FILM_BLOCK_SIZE = 256

# Keeps each matrix product small enough that BLAS does not copy its operands.
MAXIMA_QUERY_BLOCK_SIZE = 192

# Totals take several passes over a score matrix, so their blocks are smaller. Counts fit in uint8.
TOTALS_QUERY_BLOCK_SIZE = 256
TOTALS_FILM_BLOCK_SIZE = 128

# A search stores one maximum per query and film block, for QUERY_CHUNK_SIZE queries at a time.
# With many films, the chunk shrinks so that it holds at most BLOCK_MAXIMA_PER_CHUNK maxima.
QUERY_CHUNK_SIZE = 4096
BLOCK_MAXIMA_PER_CHUNK = 2**22


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow column of lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def pack(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Serialize the batches, if any, to a single Arrow IPC binary value in the column ``name``."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        sink = pa.BufferOutputStream()
        # Release each copy of the data once the next exists, so at most two are in memory.
        del batches
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        del table
        packed = sink.getvalue()
        offsets = pa.py_buffer(np.array([0, packed.size], dtype=np.int32))
        yield pa.record_batch(
            {name: pa.Array.from_buffers(pa.binary(), 1, [None, offsets, packed])}
        )


def unpack(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize a value written by :func:`pack` without copying the data."""
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


class FilmVectors(NamedTuple):
    """Film ids and their vectors, sorted by ascending id."""

    ids: np.ndarray
    vectors: np.ndarray


def to_sorted_film_vectors(table: pa.Table) -> FilmVectors:
    """Extract ``film_id`` and ``features`` from an Arrow table, sorted by id."""
    return to_film_vectors(table.sort_by("film_id"))


def to_film_vectors(table: pa.Table) -> FilmVectors:
    """Like :func:`to_sorted_film_vectors`, for a table already sorted by ``film_id``."""
    return FilmVectors(table["film_id"].to_numpy(), to_matrix(table["features"]))


class _QueryBatch:
    """Queries with ``query_id``, ``features``, a score threshold ``floor`` and ``excluded`` ids."""

    def __init__(self, table: pa.Table | pa.RecordBatch, films: FilmVectors):
        self.ids = table["query_id"].to_numpy()
        self.floors = table["floor"].to_numpy()
        self.vectors = to_matrix(table["features"])
        self.films = films
        excluded_ids = np.asarray(pc.list_flatten(table["excluded"]))
        positions = np.searchsorted(films.ids, excluded_ids).clip(
            max=len(films.ids) - 1
        )
        matched = np.flatnonzero(films.ids[positions] == excluded_ids)
        film_order = matched[np.argsort(positions[matched])]
        self.excluded_rows = np.asarray(pc.list_parent_indices(table["excluded"]))[
            film_order
        ]
        self.excluded_films = positions[film_order]

    def scores(self, rows: np.ndarray, offset: int) -> np.ndarray:
        """Score sorted query ``rows`` against the film block at ``offset``; -inf where excluded."""
        scores = (
            self.vectors[rows] @ self.films.vectors[offset : offset + FILM_BLOCK_SIZE].T
        )
        block = slice(
            *np.searchsorted(self.excluded_films, [offset, offset + FILM_BLOCK_SIZE])
        )
        positions = np.searchsorted(rows, self.excluded_rows[block]).clip(
            max=len(rows) - 1
        )
        is_selected = rows[positions] == self.excluded_rows[block]
        scores[
            positions[is_selected], self.excluded_films[block][is_selected] - offset
        ] = -np.inf
        return scores


class _Float32FilmBlocks:
    """Blocks of film vectors in float32, for fast prefiltering before exact scoring.

    Vectors are scaled to a norm of at most 1, so scores cannot overflow and share one error bound.
    """

    def __init__(self, films: FilmVectors):
        blocks = _blocks(films.vectors, FILM_BLOCK_SIZE)
        squared_norms = np.einsum("ij,ij->i", films.vectors, films.vectors)
        self.longest = max(np.sqrt(squared_norms.max()), 1e-100)
        self.blocks = [(block / self.longest).astype(np.float32) for block in blocks]

    def scaled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries' unit vectors, score scale factors and scaled-score error bounds."""
        norms = np.linalg.norm(vectors, axis=1).clip(min=1e-100)
        scale = norms * self.longest
        eps = np.finfo(np.float32).eps
        error = 2 * (vectors.shape[1] + 2) * eps + 10.0**-RANKED_DECIMALS / scale
        return (vectors / norms[:, None]).astype(np.float32), scale, error

    def peaks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's maximum score in each film block."""
        maxima = np.empty((len(unit_vectors), len(self.blocks)), dtype=np.float32)
        for offset in range(0, len(unit_vectors), MAXIMA_QUERY_BLOCK_SIZE):
            query_matrix = unit_vectors[
                offset : offset + MAXIMA_QUERY_BLOCK_SIZE
            ].T.copy()
            batch_maxima = np.empty(
                (len(self.blocks), query_matrix.shape[1]), dtype=np.float32
            )
            scores = np.empty(
                (FILM_BLOCK_SIZE, query_matrix.shape[1]), dtype=np.float32
            )
            # NumPy reductions have per-row overhead, so first reduce the block as a few wide rows.
            wide_rows = scores.reshape(16, -1)
            for block, block_max in zip(self.blocks[:-1], batch_maxima):
                np.matmul(block, query_matrix, out=scores)
                wide_rows.max(axis=0).reshape(-1, len(block_max)).max(
                    axis=0, out=block_max
                )
            batch_maxima[-1] = (self.blocks[-1] @ query_matrix).max(axis=0)
            maxima[offset : offset + MAXIMA_QUERY_BLOCK_SIZE] = batch_maxima.T
        return maxima


def best_matches(queries: pa.Table, films: FilmVectors, count: int) -> pa.Table:
    """Return each query's top ``count`` films among those that score above its threshold."""
    float32_films = _Float32FilmBlocks(films)
    chunk_size = min(
        QUERY_CHUNK_SIZE, max(BLOCK_MAXIMA_PER_CHUNK // len(float32_films.blocks), 1)
    )
    chunks = (
        _QueryBatch(chunk, films)
        for chunk in queries.combine_chunks().to_batches(chunk_size)
    )
    return pa.concat_tables(
        [_top_k_for_chunk(chunk, float32_films, count) for chunk in chunks]
    )


def _top_k_for_chunk(
    queries: _QueryBatch, float32_films: _Float32FilmBlocks, count: int
) -> pa.Table:
    best_scores = np.full((len(queries.ids), count), -np.inf)
    best_films = np.zeros((len(queries.ids), count), dtype=np.int64)
    for block_idx, is_candidate in enumerate(
        _find_candidate_queries(queries, float32_films, count)
    ):
        if not is_candidate.any():
            continue
        rows = np.flatnonzero(is_candidate)
        offset = block_idx * FILM_BLOCK_SIZE
        scores = queries.scores(rows, offset)
        improved = scores.max(axis=1) > best_scores[rows, -1]
        rows, scores = rows[improved], scores[improved]
        scores[scores <= queries.floors[rows, None]] = -np.inf
        # Earlier films come first and argmax takes the first maximum, so ties go to the lower id.
        merged_scores = np.hstack([best_scores[rows], scores.round(RANKED_DECIMALS)])
        row_idx = np.arange(len(rows))
        previous_films = best_films[rows]
        for rank in range(count):
            max_idx = merged_scores.argmax(axis=1)
            previous_film = previous_films[row_idx, np.minimum(max_idx, count - 1)]
            best_films[rows, rank] = np.where(
                max_idx < count, previous_film, offset + max_idx - count
            )
            best_scores[rows, rank] = merged_scores[row_idx, max_idx]
            merged_scores[row_idx, max_idx] = -np.inf

    rows, ranks = np.nonzero(np.isfinite(best_scores))
    film_idx = best_films[rows, ranks]
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "pick_no": (ranks + 1).astype(np.int32),
            "film_id": queries.films.ids[film_idx],
            # A matrix product's last bit depends on the position in the block; this sum's does not.
            "score": (queries.vectors[rows] * queries.films.vectors[film_idx]).sum(
                axis=1
            ),
        }
    )


def _find_candidate_queries(
    queries: _QueryBatch, float32_films: _Float32FilmBlocks, count: int
) -> np.ndarray:
    """Return, for each film block, a mask of the queries that may have a top-k match in it.

    A fast float32 pass finds each block's maximum score. A query's top matches score at least its
    ``count``-th highest block maximum, so a block whose maximum is below that by more than the
    rounding error can be pruned.
    """
    as_bytes = queries.vectors.view(f"V{queries.vectors[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    unit_vectors, scale, error = float32_films.scaled(queries.vectors)
    unique_maxima = float32_films.peaks(unit_vectors[unique_idx])

    # A block's maximum may come from an excluded film, so such blocks cannot set the cutoff.
    has_exclusion = np.zeros((len(inverse_idx), len(float32_films.blocks)), dtype=bool)
    has_exclusion[queries.excluded_rows, queries.excluded_films // FILM_BLOCK_SIZE] = (
        True
    )
    is_candidate = np.empty(has_exclusion.T.shape, dtype=bool)
    for rows in _blocks(np.arange(len(inverse_idx))):
        maxima = unique_maxima[inverse_idx[rows]]
        valid_maxima = np.where(has_exclusion[rows], -np.inf, maxima)
        valid_maxima = np.pad(
            valid_maxima, [(0, 0), (0, count)], constant_values=-np.inf
        )
        valid_maxima.partition(-count, axis=1)
        cutoffs = np.maximum(
            valid_maxima[:, -count], queries.floors[rows] / scale[rows]
        )
        is_candidate[:, rows] = maxima.T >= cutoffs - error[rows]
    return is_candidate


def match_totals(queries: pa.Table, films: FilmVectors) -> pa.Table:
    """Return the count, maximum and sum of the scores above each query's threshold."""
    max_film_norm = np.sqrt(np.einsum("ij,ij->i", films.vectors, films.vectors).max())
    blocks = queries.combine_chunks().to_batches(TOTALS_QUERY_BLOCK_SIZE)
    return pa.concat_tables(
        [
            _compute_block_totals(_QueryBatch(block, films), max_film_norm)
            for block in blocks
        ]
    )


def _compute_block_totals(queries: _QueryBatch, max_film_norm: float) -> pa.Table:
    """Compute totals by summing margins over the threshold, which avoids masking the scores."""
    # Clamp the thresholds: one far below any possible score would cost the sum its precision.
    score_bounds = (
        2 * max_film_norm * np.linalg.norm(queries.vectors, axis=1) + 2.0**-500
    )
    thresholds = np.fmax(queries.floors, -score_bounds)
    query_matrix = queries.vectors.T.copy()
    # NumPy is fastest on operands of equal shape.
    tiled_thresholds = np.tile(thresholds, (TOTALS_FILM_BLOCK_SIZE, 1))
    scores = np.empty_like(tiled_thresholds)
    zeros = np.zeros_like(tiled_thresholds)
    ones = np.ones(TOTALS_FILM_BLOCK_SIZE)
    match_counts = np.zeros(len(thresholds), dtype=np.int64)
    total = np.zeros(len(thresholds))
    best = np.full(len(thresholds), -np.inf)
    offsets = range(
        0, len(queries.films.ids) + TOTALS_FILM_BLOCK_SIZE, TOTALS_FILM_BLOCK_SIZE
    )
    exclusion_bounds = np.searchsorted(queries.excluded_films, offsets).tolist()
    for offset, start, stop in zip(offsets, exclusion_bounds, exclusion_bounds[1:]):
        block = queries.films.vectors[offset : offset + TOTALS_FILM_BLOCK_SIZE]
        if (size := len(block)) < TOTALS_FILM_BLOCK_SIZE:
            scores = scores[:size]
            tiled_thresholds = tiled_thresholds[:size]
            zeros = zeros[:size]
            ones = ones[:size]
        np.matmul(block, query_matrix, out=scores)
        if start < stop:
            excluded = (
                queries.excluded_films[start:stop] - offset,
                queries.excluded_rows[start:stop],
            )
            scores[excluded] = -np.inf
        np.maximum(best, scores.max(axis=0), out=best)
        margins = np.subtract(scores, tiled_thresholds, out=scores)
        match_counts += (margins > 0).view(np.uint8).sum(axis=0, dtype=np.uint8)
        total += ones @ np.maximum(margins, zeros, out=margins)
    total += np.where(match_counts > 0, thresholds, 0) * match_counts
    best = pa.array(best, mask=match_counts == 0)
    return pa.table(
        {"query_id": queries.ids, "matches": match_counts, "best": best, "total": total}
    )


def films_ahead(queries: pa.Table, films: FilmVectors) -> pa.Table:
    """Count the films above each query's threshold that outrank ``rival_id``, by score then id."""
    float32_films = _Float32FilmBlocks(films)
    counts = []
    for block in queries.combine_chunks().to_batches(QUERY_BLOCK_SIZE):
        query_batch = _QueryBatch(block, films)
        target_ids = block["rival_id"].to_numpy()[:, None]
        target_scores = block["rival_score"].to_numpy().round(RANKED_DECIMALS)[:, None]
        thresholds = np.maximum(target_scores[:, 0], query_batch.floors)
        batch_counts, ambiguous = _count_definite_matches(
            query_batch, float32_films, thresholds
        )
        for offset, rows in ambiguous:
            scores = query_batch.scores(rows, offset)
            ids = films.ids[offset : offset + FILM_BLOCK_SIZE]
            rounded = scores.round(RANKED_DECIMALS)
            ahead = (rounded > target_scores[rows]) | (
                rounded == target_scores[rows]
            ) & (ids < target_ids[rows])
            batch_counts[rows] += (
                ahead & (scores > query_batch.floors[rows, None])
            ).sum(axis=1)
        counts.append(batch_counts)
    return pa.table({"query_id": queries["query_id"], "ahead": np.concatenate(counts)})


def _count_definite_matches(
    queries: _QueryBatch, float32_films: _Float32FilmBlocks, thresholds: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Count the scores above each query's threshold in a fast float32 pass.

    A film block is skipped for a query if any of its scores is within the rounding error of the
    threshold. These ambiguous cases are also returned, as pairs of block offset and query rows.
    """
    unit_vectors, scale, error = float32_films.scaled(queries.vectors)
    # Append the negated threshold as a bias term, so the product is the score minus the threshold.
    query_matrix = np.vstack([unit_vectors.T, -thresholds / scale]).astype(np.float32)
    tolerances = (error * np.maximum(np.abs(query_matrix[-1]), 1) * 2).astype(
        np.float32
    )
    counts = np.zeros(len(thresholds), dtype=np.int64)
    ambiguous = []
    films = np.ones((FILM_BLOCK_SIZE, len(query_matrix)), dtype=np.float32)
    offsets = np.arange(len(float32_films.blocks) + 1) * FILM_BLOCK_SIZE
    exclusion_bounds = np.searchsorted(queries.excluded_films, offsets)
    for block, offset, start, stop in zip(
        float32_films.blocks, offsets, exclusion_bounds, exclusion_bounds[1:]
    ):
        films[: len(block), :-1] = block
        margins = films[: len(block)] @ query_matrix
        excluded = (
            queries.excluded_films[start:stop] - offset,
            queries.excluded_rows[start:stop],
        )
        margins[excluded] = -np.inf
        num_above = (margins > 0).view(np.uint8).sum(axis=0, dtype=np.uint16)
        is_definite = np.abs(margins, out=margins).min(axis=0) > tolerances
        counts += num_above * is_definite
        if not is_definite.all():
            ambiguous.append((offset, np.flatnonzero(~is_definite)))
    return counts, ambiguous


def find_nearest_centroids(points: pa.Table, centroids: FilmVectors) -> pa.Table:
    """Find the centroid that minimizes squared distance plus variance for each point.

    The variance is the last element of the centroid's vector. Distances are not rounded, and ties
    are broken by lower id. Points that exclude every centroid are omitted.
    """
    results = []
    for block in points.combine_chunks().to_batches(
        max(2**20 // len(centroids.ids), 1)
    ):
        query_batch = _QueryBatch(block, centroids)
        coordinates = zip(query_batch.vectors.T, centroids.vectors.T[:-1], strict=True)
        distances = (
            sum((x[:, None] - c) ** 2 for x, c in coordinates)
            + centroids.vectors[:, -1]
        )
        distances[query_batch.excluded_rows, query_batch.excluded_films] = np.inf
        min_distances = distances.min(axis=1)
        nearest_ids = centroids.ids[distances.argmin(axis=1)]
        assignments = pa.table(
            {
                "query_id": query_batch.ids,
                "distance": min_distances,
                "centre_id": nearest_ids,
            }
        )
        results.append(assignments.filter(min_distances < np.inf))
    return pa.concat_tables(results)


def find_nearest_axes(vectors: np.ndarray, axes: np.ndarray) -> pa.Array:
    """Return each vector's nearest-axis ``cell``, its ``angle`` to that axis and its ``length``."""
    cells = np.concatenate(
        [(block @ axes.T).argmax(axis=1) for block in _blocks(vectors)]
    )
    norms = np.linalg.norm(vectors, axis=1)
    angles = _angles((vectors * axes[cells]).sum(axis=1), norms)
    fields = [cells.astype(np.int32), angles, norms]
    return pa.StructArray.from_arrays(fields, names=["cell", "angle", "length"])


class BoundingCones(NamedTuple):
    """The axis, half-angle and length of the cone that bounds each cell's film vectors."""

    cells: np.ndarray
    films: np.ndarray
    axes: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray


def rank_cones(vectors: np.ndarray, cones: BoundingCones) -> np.ndarray:
    """Return cone indices for each vector, from most to least likely to hold its top matches."""
    return np.argsort(-(vectors @ cones.axes.T) * cones.lengths, axis=1, kind="stable")


def promising_cells(
    vectors: np.ndarray, cones: BoundingCones, num_probes: int, min_films: int
) -> pa.Array:
    """Return each vector's top ``num_probes`` cells, adding more until they hold ``min_films``."""
    cells, counts = [], []
    for block in _blocks(vectors):
        order = rank_cones(block, cones)
        films_before = np.cumsum(cones.films[order], axis=1) - cones.films[order]
        is_selected = (np.arange(order.shape[1]) < num_probes) | (
            films_before < min_films
        )
        cells.append(cones.cells[order[is_selected]])
        counts.append(is_selected.sum(axis=1))
    return to_list_array(np.concatenate(cells), np.concatenate(counts))


def reachable_cells(
    vectors: np.ndarray, thresholds: np.ndarray, cones: BoundingCones
) -> pa.Array:
    """Return, for each vector, the cells whose score upper bound reaches its threshold."""
    cells, counts = [], []
    for block, block_thresholds in zip(
        _blocks(vectors), _blocks(thresholds), strict=True
    ):
        norms = np.linalg.norm(block, axis=1, keepdims=True)
        # The small tolerance covers the imprecision of arccos at angles near zero.
        angle_gap = _angles(block @ cones.axes.T, norms) - cones.angles - 1e-6
        upper_bound = (
            norms
            * cones.lengths
            * np.cos(np.clip(angle_gap, 0, np.pi / 2))
            * (1 + 1e-12)
        )
        reachable = upper_bound >= block_thresholds[:, None]
        cells.append(cones.cells[np.nonzero(reachable)[1]])
        counts.append(reachable.sum(axis=1))
    return to_list_array(np.concatenate(cells), np.concatenate(counts))


def _angles(projections: np.ndarray, norms: np.ndarray) -> np.ndarray:
    cosines = np.divide(
        projections, norms, out=np.ones_like(projections), where=norms > 0
    )
    return np.arccos(np.clip(cosines, -1, 1))


def _blocks(rows: np.ndarray, size: int = QUERY_BLOCK_SIZE) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))
