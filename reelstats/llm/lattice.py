"""Exact forward-backward inference over all segmentations of words into subword pieces.

A position that no piece spans is a cut point: every segmentation splits there, so the likelihood
factorises over the spans between cut points. All spans are processed together, one byte per step.

Memory is bounded by processing one window of bytes at a time. A span longer than a window, such as
one letter repeated for megabytes, carries its partial forward sums over to the next window.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    run_start_mask,
)

WINDOW_BYTES = 2**16


class PieceTrie:
    """A trie that matches pieces at all positions at once. Must include all 256 single bytes."""

    def __init__(self, pieces: list[bytes]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self._levels, parents = [], {b"": 0}
        for length in range(1, self.longest + 1):
            pieces = [piece for piece in pieces if len(piece) >= length]
            prefixes = sorted({piece[:length] for piece in pieces})
            transitions = [
                parents[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes
            ]
            # The last entry is a sentinel for node -1, which means that no prefix matched.
            node_to_piece = [piece_to_id.get(prefix, -1) for prefix in prefixes] + [-1]
            self._levels.append(
                (pa.array(transitions, pa.int32()), np.array(node_to_piece, np.int32))
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}

    def find(self, text: np.ndarray, has_next: np.ndarray) -> list[np.ndarray]:
        """Return match starts, ends and piece ids. ``has_next`` is false at a word's last byte."""
        starts = np.arange(len(text), dtype=np.int32)
        nodes = np.zeros(len(text), np.int32)
        matches = []
        for depth, (transitions, node_to_piece) in enumerate(self._levels):
            lookup_keys = pa.array(nodes << 8 | text[depth:].take(starts))
            nodes = pc.index_in(lookup_keys, transitions).fill_null(-1).to_numpy()
            piece_ids = node_to_piece.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], starts[matched] + depth + 1, piece_ids[matched])
            )
            active = np.flatnonzero((nodes >= 0) & has_next[depth:].take(starts))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """A segmentation lattice whose edges are the pieces that start in ``data[low:high]``.

    Positions are relative to ``low``, and ``bounds`` holds the word offsets in ``data``. ``piece``
    and ``word`` hold each edge's piece id and word index. Weights are log probabilities: one per
    edge, or one row per edge to evaluate several models at once.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray, low: int, high: int
    ):
        self._size, self._margin = size, margin = high - low, trie.longest
        # Include surrounding bytes: pieces that overlap the window also determine its cut points.
        left_pad = min(margin, low)
        text = data[low - left_pad : high + 2 * margin]
        word = (
            np.searchsorted(bounds, low - left_pad + np.arange(len(text)), "right") - 1
        )
        start, end, piece = trie.find(text, np.diff(word, append=-1) == 0)

        max_end = np.zeros(len(text) + 1, end.dtype)
        np.maximum.at(max_end, start + 1, end)
        is_cut_point = np.maximum.accumulate(max_end) <= np.arange(len(max_end))
        is_cut_point = is_cut_point[left_pad : left_pad + size + margin]
        self._word_at = word[left_pad:]
        self._joints = np.flatnonzero(is_cut_point)

        positions = np.arange(size)
        depth = positions - np.maximum.accumulate(positions * is_cut_point[:size])
        edge_ids = np.flatnonzero((start >= left_pad) & (start < left_pad + size))
        step = depth.astype(np.min_scalar_type(depth.max())).take(
            start[edge_ids] - left_pad
        )
        edge_ids = edge_ids[np.argsort(step, kind="stable")]
        self._steps = [
            slice(*edges)
            for edges in pairwise(lengths_to_offsets(np.bincount(step)).tolist())
        ]
        self._start = start[edge_ids] - np.intp(left_pad)
        self._end = end[edge_ids] - np.intp(left_pad)
        # Paths restart at each cut point; the last row of the forward sums is that initial state.
        self._source = np.where(is_cut_point[self._start], -1, self._start)
        self.piece, self.word = piece[edge_ids], self._word_at[self._start]

    def forward(
        self, weights: np.ndarray, forward_state: np.ndarray | float
    ) -> np.ndarray:
        """Return the log-sum-exp over all paths to each position from the preceding cut point."""
        log_alpha = np.full(
            (self._size + self._margin + 1, *weights.shape[1:]), -np.inf
        )
        log_alpha[: self._margin], log_alpha[-1] = forward_state, 0
        for edges in self._steps:
            # Edges that start at the same offset from their cut points have distinct end positions.
            ends = self._end[edges]
            incoming = log_alpha.take(self._source[edges], axis=0) + weights[edges]
            log_alpha[ends] = np.logaddexp(log_alpha.take(ends, axis=0), incoming)
        return log_alpha

    def open_sums(self, log_alpha: np.ndarray) -> np.ndarray:
        """Return the part of :meth:`forward`'s result that carries over to the next window."""
        return log_alpha[self._size : -1].copy()

    def closed_sums(self, log_alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and per-word log likelihoods of the spans that end in this window."""
        ends = self._joints[(self._joints > 0) & (self._joints <= self._size)]
        word_indices = self._word_at[ends - 1]
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        return word_indices[run_starts], np.add.reduceat(
            log_alpha.take(ends, axis=0), run_starts
        )

    def backward(
        self,
        weights: np.ndarray,
        log_alpha: np.ndarray,
        backward_state: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's posterior probability and the previous window's ``backward_state``.

        The state holds the final forward sums and split probabilities at this window's first
        positions.
        """
        split_probs = np.zeros(self._size + self._margin)
        if backward_state is not None:
            log_alpha = log_alpha.copy()
            log_alpha[self._size : -1], split_probs[self._size :] = backward_state
        split_probs[self._joints] = 1
        edge_probs = np.exp(log_alpha[self._source] + weights - log_alpha[self._end])
        for edges in reversed(self._steps):
            edge_probs[edges] *= split_probs[self._end[edges]]
            np.add.at(split_probs, self._start[edges], edge_probs[edges])
        return edge_probs, np.stack(
            [log_alpha[: self._margin], split_probs[: self._margin]]
        )


def log_likelihoods(
    trie: PieceTrie,
    words: pa.Array,
    log_probabilities: np.ndarray,
    window_bytes: int = WINDOW_BYTES,
) -> np.ndarray:
    """Return the log likelihood per word and model, marginalised over all segmentations.

    ``log_probabilities`` has a row per piece and a column per model.
    """
    data, bounds = flatten_binary_array(words)
    totals = np.zeros((len(words), log_probabilities.shape[1]))
    forward_state = -np.inf
    for window in _split_windows(0, len(data), window_bytes):
        lattice = Lattice(trie, data, bounds, *window)
        log_alpha = lattice.forward(
            log_probabilities.take(lattice.piece, axis=0), forward_state
        )
        forward_state = lattice.open_sums(log_alpha)
        word_indices, window_totals = lattice.closed_sums(log_alpha)
        totals[word_indices] += window_totals
    return totals


def edge_probabilities(
    trie: PieceTrie,
    words: pa.Array,
    weight_fn: Callable[[Lattice], np.ndarray],
    window_bytes: int = WINDOW_BYTES,
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield lattices that cover the words, with the posterior probability of each edge.

    ``weight_fn`` returns the log probabilities of a lattice's edges.
    """
    data, bounds = flatten_binary_array(words)
    # Chunks of whole words are independent of each other, and nearly always fit in one window.
    split_offsets = [*range(0, len(data), -(-window_bytes * 3 // 4)), len(data)]
    for chunk in pairwise(
        np.unique(bounds[np.searchsorted(bounds, split_offsets)]).tolist()
    ):
        windows = _split_windows(*chunk, window_bytes)
        forward_states = [-np.inf]
        backward_state = None
        for window in windows[:-1]:
            lattice = Lattice(trie, data, bounds, *window)
            forward_states.append(
                lattice.open_sums(
                    lattice.forward(weight_fn(lattice), forward_states[-1])
                )
            )
        for window in reversed(windows):
            lattice = Lattice(trie, data, bounds, *window)
            weights = weight_fn(lattice)
            log_alpha = lattice.forward(weights, forward_states.pop())
            edge_probs, backward_state = lattice.backward(
                weights, log_alpha, backward_state
            )
            yield lattice, edge_probs


def _split_windows(low: int, high: int, window_bytes: int) -> list[tuple[int, int]]:
    return list(pairwise([*range(low, high, window_bytes), high]))
