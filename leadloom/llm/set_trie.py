"""A trie of sorted sets that supports batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from leadloom.llm.arrays import lengths_to_offsets, parent_indices

# Edges are traversed in strides within these bounds, so that probes can be pruned early.
_SHORTEST_STRIDE, _LONGEST_STRIDE = 128, 4096


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class _ProbeIndex:
    """An inverted index of sorted probe sets, for vectorised overlap counts with a path segment."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        self._bounds = lengths_to_offsets(self.sizes)
        self._known, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._entries = parent_indices(self._bounds) * len(self._known) + ranks
        # Membership bitmap with one bit per (value, probe) pair.
        self._holders = np.zeros((len(self._known), len(sets) // 8 + 1), np.uint8)
        for probe, probe_ranks in enumerate(np.split(ranks, self._bounds[1:-1])):
            self._holders[probe_ranks, probe // 8] |= 0x80 >> probe % 8

    def follow(
        self, values: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with sorted ``values`` and its count of larger elements."""
        positions = self._known.searchsorted(values, "right")
        ranks = positions[self._known[positions - 1] == values] - 1
        overlap = np.unpackbits(self._holders[ranks], axis=1).sum(
            axis=0, dtype=np.uint16
        )[probes]
        suffix_starts = self._entries.searchsorted(
            probes * len(self._known) + positions[-1]
        )
        return overlap, self._bounds[probes + 1] - suffix_starts


class SetTrie:
    """A path-compressed trie of non-empty sorted sets.

    Paths are stored in lexicographic order, so each node is a contiguous range of paths.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._numbers = sorted(range(len(sets)), key=lambda idx: sets[idx].tobytes())
        self._paths = [sets[idx] for idx in self._numbers]
        self._sizes = [len(path) for path in self._paths]
        self._forks = [
            _common_prefix_length(*pair) for pair in zip(self._paths, self._paths[1:])
        ]

    def search(
        self, sets: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the probes of Jaccard similarity >= ``threshold``.

        All probes traverse the trie together, and the overlap accumulated up to a node is reused
        for every set below it. A probe is pruned from a subtree once its overlap upper bound, given
        the rest of the probe and of the longest path, is below what the shortest path requires.
        """
        num, denom = threshold.as_integer_ratio()
        probes = _ProbeIndex(sets)
        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(sets)),
                np.zeros(len(sets), np.int64),
            )
        ]
        while stack:
            first, stop, depth, active, overlap = stack.pop()
            min_size = min(self._sizes[first:stop])
            max_size = max(self._sizes[first:stop])
            branch_depth = min(self._forks[first : stop - 1], default=max_size)
            stride = min(max(min_size // 4, _SHORTEST_STRIDE), _LONGEST_STRIDE)
            while depth < branch_depth and len(active):
                segment = self._paths[first][depth : min(branch_depth, depth + stride)]
                segment_overlap, remaining = probes.follow(segment, active)
                depth, overlap = depth + len(segment), overlap + segment_overlap
                max_overlap = overlap + np.minimum(remaining, max_size - depth)
                can_match = max_overlap * (num + denom) >= num * (
                    probes.sizes[active] + min_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            if stop - first == 1:
                is_similar = overlap * (num + denom) >= num * (
                    probes.sizes[active] + min_size
                )
                yield self._numbers[first], active[is_similar]
                continue
            splits = [
                idx
                for idx in range(first + 1, stop)
                if self._forks[idx - 1] == branch_depth
            ]
            children = zip([first, *splits], [*splits, stop])
            stack += [(start, end, depth, active, overlap) for start, end in children]
