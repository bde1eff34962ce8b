"""One group's partition of a word-level suffix tree, built breadth-first from the root.

A level is a pair of arrays: the suffixes that still share a path with another suffix, and the
current node of each. A suffix with a unique path is a leaf and is pruned from later levels.
"""

import numpy as np

Level = tuple[np.ndarray, np.ndarray]


def _internal_nodes(
    suffixes: np.ndarray, parents: np.ndarray, edges: np.ndarray
) -> Level:
    """Advance each suffix along its edge and keep the child nodes shared by multiple suffixes."""
    _, nodes, counts = np.unique(
        parents << 32 | edges, return_inverse=True, return_counts=True
    )
    is_shared = counts[nodes] > 1
    return suffixes[is_shared], nodes[is_shared]


def _build_levels(
    root: Level,
    word_ids: np.ndarray,
    origins: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> list[Level]:
    """Build all levels from ``root``. Suffix ``i`` has ``lengths[i]`` words from ``origins[i]``."""
    levels = []
    suffixes, nodes = root
    while len(suffixes):
        depth = len(levels)
        levels.append((suffixes, nodes))
        has_next = lengths[suffixes] > depth
        suffixes = suffixes[has_next]
        nodes = nodes[has_next]
        edges = word_ids[origins[suffixes] + direction * depth]
        suffixes, nodes = _internal_nodes(suffixes, nodes, edges)
    return levels


def maximal_repeats(
    word_ids: np.ndarray,
    origins: np.ndarray,
    n_before: np.ndarray,
    n_after: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least ``min_length`` words extend left and right of each origin.

    ``word_ids`` holds dictionary-encoded words. Suffix ``i`` starts at ``origins[i]``, spans
    ``n_after[i]`` words and has ``n_before[i]`` words of left context. An internal node at depth
    ``d`` is a repeat of ``d`` words. It meets the minimum length for the suffixes that also share
    the preceding ``min_length - d`` words. A second tree, built backwards, finds these without
    pairwise comparison. Both extents are 0 for a suffix that is not part of such a repeat.
    """
    count = len(origins)
    left = np.zeros(count, np.int64)
    right = np.zeros(count, np.int64)
    forward = _build_levels(
        (np.arange(count), np.zeros(count, np.int64)), word_ids, origins, n_after, 1
    )
    min_depth = min_length - int(n_before.max(initial=0))
    if len(forward) <= min_depth:
        return left, right
    backward = _build_levels(forward[min_depth], word_ids, origins - 1, n_before, -1)
    for depth in range(max(min_depth, min_length + 1 - len(backward)), len(forward)):
        contexts = np.full(count, -1)
        context_suffixes, context_nodes = backward[min_length - depth]
        contexts[context_suffixes] = context_nodes
        suffixes, nodes = forward[depth]
        has_context = contexts[suffixes] >= 0
        suffixes = suffixes[has_context]
        nodes = nodes[has_context]
        repeated, _ = _internal_nodes(suffixes, nodes, contexts[suffixes])
        left[repeated] = np.maximum(left[repeated], min_length - depth)
        right[repeated] = depth
    return left, right
