"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence


def find_common_blocks(
    source: Sequence, target: Sequence, weights: Sequence[int] | None = None
) -> list[tuple[int, int, int]]:
    """Return the matching blocks as (start in ``source``, start in ``target``, length).

    The common prefix and suffix are matched first. The rest is anchored on the longest common
    subsequence of unique items, and the gaps between anchors are aligned in the same way.
    ``weights`` gives each ``target`` item's contribution to the subsequence length (default 1).
    """
    weights = weights or [1] * len(target)
    matches = []
    gaps = [(0, len(source), 0, len(target))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and source[a] == target[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and source[a_end - 1] == target[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        candidates = _find_anchors(_places(source, a, a_end), _places(target, b, b_end))
        if anchors := _longest_increasing_subsequence(candidates, weights):
            matches += anchors
            boundaries = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [
                (p + 1, r, q + 1, s)
                for (p, q), (r, s) in zip(boundaries, boundaries[1:])
            ]

    blocks = []
    for a, b in sorted(matches):
        if blocks and a - blocks[-1][0] == b - blocks[-1][1] == blocks[-1][2]:
            blocks[-1][2] += 1
        else:
            blocks.append([a, b, 1])
    return [tuple(block) for block in blocks]


def _places(items: Sequence, start: int, end: int) -> dict[object, list[int]]:
    positions = defaultdict(list)
    for i in range(start, end):
        positions[items[i]].append(i)
    return positions


def _find_anchors(source: dict, target: dict) -> list[tuple[int, int]]:
    """Return position pairs of unique common items, or pair n-th occurrences if there are none."""
    common = [
        (positions, target[item])
        for item, positions in source.items()
        if item in target
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    return sorted(pair for left, right in unique or common for pair in zip(left, right))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]], weights: Sequence[int]
) -> list[tuple[int, int]]:
    """Find the maximum-weight subsequence with increasing target positions, by patience sorting."""
    pile_tops, scores, nodes = [-1], [0], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        score = scores[pile - 1] + weights[pair[1]]
        node = (pair, nodes[pile - 1])
        dominated = slice(pile, bisect_right(scores, score))
        pile_tops[dominated], scores[dominated], nodes[dominated] = (
            [pair[1]],
            [score],
            [node],
        )
    subsequence, node = [], nodes[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
