"""Fit user vectors to ratings while holding the film vectors fixed.

A user's least-squares problem depends only on a small matrix of sufficient statistics. These are
aggregated from partial sums, so a user with very many ratings is spread across many tasks.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reelstats.operators.joins import join_narrow_lookup
from reelstats.operators.ratings import estimate_rating_partitions, repartition_ratings
from reelstats.operators.recommend import get_vector_dimension
from reelstats.operators.vector_tasks import to_list_array, to_matrix
from reelstats.session import get_target_parallelism

# Serialize this module with the task closure so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGULARIZATION = 0.1

# Each row expands into hundreds of products, so batches are processed in slices.
_SLICE_ROWS = 1024


def refit_users(
    ratings: DataFrame, film_vectors: DataFrame, regularization: float = REGULARIZATION
) -> DataFrame:
    """Return each user's count of usable ``ratings``, minimum ``loss`` and fitted ``features``.

    Vectors are constrained to be non-negative. The loss is the squared error on the user's ratings
    of films with a vector, plus ``regularization`` times that rating count times the squared norm.
    """
    if regularization <= 0:
        raise ValueError(
            "Without regularization, few ratings do not determine a vector"
        )
    min_partitions = estimate_rating_partitions(ratings)
    num_partitions = max(get_target_parallelism(ratings.sparkSession), min_partitions)
    valid_ratings = repartition_ratings(
        ratings.dropna(subset=["user_id", "rating"]), min_partitions
    )
    rating_counts = valid_ratings.groupBy("user_id", "film_id", "rating").count()
    solve = partial(
        _solve_user_factors,
        width=get_vector_dimension(film_vectors),
        regularization=regularization,
    )
    return (
        join_narrow_lookup(
            rating_counts, film_vectors.select("film_id", "features"), "film_id"
        )
        .repartitionByRange(num_partitions, "user_id", "film_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(_compute_partial_sums, "user_id bigint, sums array<double>")
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(
            solve, "user_id bigint, ratings bigint, loss double, features array<double>"
        )
    )


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each user's rating count and summed pairwise products of film features and rating."""

    def sum_products(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        users, offsets = np.unique(batch["user_id"], return_index=True)
        counts = batch["count"].to_numpy()
        values = np.array([*to_matrix(batch["features"]).T, batch["rating"].to_numpy()])
        upper_triangle = (
            values[row:] * (values[row] * counts) for row in range(len(values))
        )
        sums = [np.add.reduceat(terms, offsets, axis=1) for terms in upper_triangle]
        return users, np.vstack([np.add.reduceat(counts, offsets), *sums]).T

    for users, sums in _sum_by_user(map(sum_products, _slice_batches(batches))):
        yield pa.record_batch({"user_id": users, "sums": _matrix_to_list_array(sums)})


def _solve_user_factors(
    batches: Iterable[pa.RecordBatch], width: int, regularization: float
) -> Iterator[pa.RecordBatch]:
    """Merge each user's partial sums and solve the resulting non-negative least-squares problem."""
    row_idx, col_idx = np.triu_indices(width + 1)
    partial_sums = (
        (batch["user_id"].to_numpy(), to_matrix(batch["sums"]))
        for batch in _slice_batches(batches)
    )
    for users, sums in _sum_by_user(partial_sums):
        counts = sums[:, 0]
        products = np.empty((len(users), width + 1, width + 1))
        products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = sums[:, 1:]
        gram = products[:, :-1, :-1] + regularization * counts[:, None, None] * np.eye(
            width
        )
        target = products[:, :-1, -1]
        sum_squares = products[:, -1, -1]
        vectors = solve_non_negative(gram, target)
        loss = sum_squares + (
            vectors * (np.einsum("uij,uj->ui", gram, vectors) - 2 * target)
        ).sum(1)
        yield pa.record_batch(
            {
                "user_id": users,
                "ratings": counts.astype(np.int64),
                "loss": loss,
                "features": _matrix_to_list_array(vectors),
            }
        )


def solve_non_negative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``x'Gx - 2t'x`` over ``x >= 0`` for a stack of positive definite matrices ``G``.

    Uses block principal pivoting (Judice and Pires, 1994): choose a set of free variables, solve
    for them, and pivot the variables that violate an optimality (KKT) condition.
    """
    num_problems, width = target.shape
    solutions = np.zeros_like(target)
    free = target > 0
    min_violations = np.full(num_problems, width + 1)
    tolerance = 1e-12 * np.abs(target).max(axis=1, keepdims=True)
    pending = np.arange(num_problems)
    while len(pending):
        grams = gram[pending]
        targets = target[pending]
        free_mask = free[pending]
        system = np.where(
            free_mask[:, :, None] & free_mask[:, None, :], grams, np.eye(width)
        )
        candidate = np.linalg.solve(system, (targets * free_mask)[:, :, None])
        solutions[pending] = candidate[:, :, 0]
        gradient = (grams @ candidate)[:, :, 0] - targets
        violations = np.where(
            free_mask, candidate[:, :, 0] < 0, gradient < -tolerance[pending]
        )
        violation_count = violations.sum(axis=1)
        # Pivoting on all violations is fast but can cycle; using only the first always terminates.
        improved = violation_count < min_violations[pending]
        free[pending] ^= violations & (
            improved[:, None] | (violations.cumsum(axis=1) == 1)
        )
        min_violations[pending] = np.minimum(min_violations[pending], violation_count)
        pending = pending[violation_count > 0]
    return solutions


def _sum_by_user(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum rows that are sorted by user, carrying each chunk's last user over to the next chunk."""
    carry = None
    for users, rows in chunks:
        if carry is not None:
            users = np.concatenate([carry[0], users])
            rows = np.concatenate([carry[1], rows])
        users, offsets = np.unique(users, return_index=True)
        sums = np.add.reduceat(rows, offsets)
        carry = users[-1:], sums[-1:]
        if len(users) > 1:
            yield users[:-1], sums[:-1]
    if carry is not None:
        yield carry


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
