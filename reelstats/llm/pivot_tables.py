"""Hamming-distance similarity join on 64-bit fingerprints, using pivot-based filtering.

The pivot table stores each fingerprint's Hamming distance to each of ``PIVOTS``. By the triangle
inequality, the maximum difference between two rows is a lower bound on the distance between their
fingerprints. Candidate pairs that pass this filter are verified with the exact Hamming distance.

Pivot distances also provide the blocking keys. The first pivot is zero, and each of the next 32
sets a disjoint pair of bits. The distance to one of these pivots minus the distance to zero is a
grid coordinate that depends only on those two bits. Fingerprints ``d`` bits apart therefore differ
in at most ``d`` coordinate groups, and share a cell in one of the grids that omit ``d`` groups.
"""

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from reelstats.functions.draws import SEED, random_int_below
from reelstats.llm.components import STAR_EDGE_SCHEMA, build_star_edges
from reelstats.llm.corpus import size_aware_join
from reelstats.scratch import scratch_table

GRID_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
RANDOM_PIVOTS = [random.Random(SEED + i).getrandbits(64) for i in range(31)]
PIVOTS = np.array([0, *GRID_PIVOTS, *RANDOM_PIVOTS], np.uint64)

# Probability that two unrelated fingerprints match on a single grid coordinate.
COLLISION_PROBABILITY = 3 / 8
CELL_ROWS = 32
TILE_ROWS = 512


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return star edges connecting all node pairs within Hamming distance ``max_distance``.

    ``fingerprints`` must be a materialised table of distinct ``fingerprint`` and ``node`` values.
    To limit skew, cells with more than ``tile_rows`` rows are split into tiles, and each pair of
    tiles is compared independently.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    cells = _assign_grid_cells(fingerprints, max_distance)
    tile_counts = cells.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
    )
    cells_with_counts = size_aware_join(
        cells, scratch_table(tile_counts.filter("tiles > 1")), "cell", "left"
    )

    num_tiles = coalesce("tiles", lit(1))
    tile = random_int_below(num_tiles, "tile", ["node"])
    other_tile = col("other")
    group_key = xxhash64(
        "cell", least(tile, other_tile), greatest(tile, other_tile)
    ).alias("meeting")
    return (
        cells_with_counts.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(group_key, "node", "fingerprint")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            lambda batches: _link_sorted_batches(batches, max_distance),
            STAR_EDGE_SCHEMA,
        )
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)


def choose_group_count(count: int, max_distance: int) -> int:
    """Choose the number of coordinate groups that keeps cells small for ``count`` fingerprints.

    This only affects performance; the search is exact for any group count.
    """
    num_groups = max_distance + 2
    while num_groups < max_distance + 8:
        num_coordinates = len(GRID_PIVOTS) * (num_groups - max_distance) / num_groups
        if count * COLLISION_PROBABILITY**num_coordinates <= CELL_ROWS:
            break
        num_groups += 1
    return num_groups


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    num_groups = choose_group_count(fingerprints.count(), max_distance)
    coordinates = [
        _hamming_distance(pivot) - _hamming_distance(0) for pivot in GRID_PIVOTS
    ]
    group_columns = [f"group_{group}" for group in range(num_groups)]
    hashed = fingerprints.withColumns(
        {
            name: xxhash64(lit(i), *coordinates[i::num_groups])
            for i, name in enumerate(group_columns)
        }
    )
    cell_keys = [
        xxhash64(*subset)
        for subset in combinations(group_columns, num_groups - max_distance)
    ]
    return hashed.select(
        "node", "fingerprint", explode(array(*cell_keys)).alias("cell")
    )


def _hamming_distance(pivot: int) -> Column:
    signed_pivot = lit(int(np.uint64(pivot).view(np.int64))).cast("long")
    return bit_count(col("fingerprint").bitwiseXOR(signed_pivot))


def _link_sorted_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per sorted batch, buffering the last group since it may span batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_groups, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield _link_candidate_groups(*complete_groups, max_distance)
    yield _link_candidate_groups(*buffer, max_distance)


def _link_candidate_groups(
    group_keys: np.ndarray,
    nodes: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Link matches within each group, comparing only rows with similar first-pivot distances."""
    fingerprints = fingerprints.astype(np.uint64)
    order = np.lexsort([np.bitwise_count(fingerprints ^ PIVOTS[0]), group_keys])
    group_keys = group_keys[order]
    nodes = nodes[order]
    fingerprints = fingerprints[order]
    distances = compute_pivot_distances(fingerprints)

    edges = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(nodes))
    for offset in range(1, len(nodes)):
        rows = rows[rows + offset < len(nodes)]
        in_range = distances[rows + offset, 0] - distances[rows, 0] <= max_distance
        rows = rows[in_range & (group_keys[rows + offset] == group_keys[rows])]
        if not len(rows):
            break
        left = rows[
            np.abs(distances[rows + offset] - distances[rows]).max(axis=1)
            <= max_distance
        ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        edges.append(np.stack([nodes[left], nodes[left + offset]]))
    return build_star_edges(*np.hstack(edges))
