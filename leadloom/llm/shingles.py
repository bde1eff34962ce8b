"""Globally ordered word shingle sets, and blocking keys that similar sets are guaranteed to share.

Shingles are ordered by their 64-bit hash. Splitting the hash range into equal buckets (*stretches*)
partitions every set the same way. Two sets that differ in ``d`` shingles differ in at most ``d``
buckets, so under any ranking shared by all sets, ``k`` of their first ``d + k`` buckets are
identical. A bucket of several shingles is far rarer than any one of them, so it is a selective key.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    parent_indices,
    concat_ranges,
)
from leadloom.llm.words import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    ngram_hashes,
    split_words,
)

# A key's low bits hold log2 of the bucket count, and flag buckets with no rare shingle.
# Similar sets are guaranteed to share one key for every STRETCHES_PER_MATCH buckets.
LEVEL_MASK = 0b011111
CROWDED_FLAG = 0b100000
STRETCHES_PER_MATCH = 16

# Size of the common-shingle lookup table, which is indexed by a hash's low bits.
COMMON_SLOTS = 1 << 24

_SPARE_STRETCHES = 32


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words; fewer words form a single shingle."""
        data, text_bounds = byte_view(pc.ascii_lower(texts))
        starts, ends, word_bounds = split_words(data, text_bounds)
        hashes = hash_spans(data, starts, ends)
        word_counts = np.diff(word_bounds)
        ngrams = np.append(ngram_hashes(hashes, width), np.zeros(width, np.uint64))
        for n_words in range(1, width):
            short_text_starts = word_bounds[:-1][word_counts == n_words]
            ngrams[short_text_starts] = ngram_hashes(hashes, n_words, short_text_starts)
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        values = ngrams[concat_ranges(word_bounds[:-1], counts)]
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[bounds] = True
        distinct_indices = np.flatnonzero(is_new[:-1])
        return cls(values[distinct_indices], np.searchsorted(distinct_indices, bounds))

    def meeting_keys(
        self, threshold: Fraction, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and blocking keys.

        Sets with similarity >= ``threshold`` share several keys. Buckets with the most rare
        shingles rank first. The bucket count is a power of two that grows with set size; each set
        also uses the bucket counts of the smaller sets it could match.
        """
        num, denom = threshold.as_integer_ratio()

        def get_max_diff(sizes: np.ndarray) -> np.ndarray:
            return sizes * (denom - num) // num

        def get_level(sizes: np.ndarray) -> np.ndarray:
            return np.ceil(
                np.log2(1.5 * get_max_diff(sizes) + _SPARE_STRETCHES)
            ).astype(np.int64)

        # A group holds the buckets of one set at one level.
        sizes = np.diff(self.bounds)
        min_levels = get_level(-(-sizes * num // denom))
        n_levels = np.where(sizes > 0, get_level(sizes) - min_levels + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), n_levels)
        levels = concat_ranges(min_levels, n_levels)
        sizes, n_buckets = sizes[set_ids], 1 << levels
        group_bounds = lengths_to_offsets(n_buckets)

        values = self.values[concat_ranges(self.bounds[set_ids], sizes)]
        bucket_ids = (values >> np.repeat(64 - levels, sizes).view(np.uint64)).view(
            np.int64
        )
        bucket_ids += np.repeat(group_bounds[:-1], sizes)
        hash_sums = np.zeros(group_bounds[-1], np.uint64)
        np.add.at(hash_sums, bucket_ids, values)
        is_rare = ~is_common[(values % COMMON_SLOTS).view(np.int64)]
        bucket_sizes = np.bincount(bucket_ids, minlength=len(hash_sums))
        rare_counts = np.bincount(bucket_ids[is_rare], minlength=len(hash_sums))

        # Rank all buckets in one sort: by group, most rare shingles, most shingles, then position.
        penalty = (15 - np.minimum(rare_counts, 15)) << 4 | (
            15 - np.minimum(bucket_sizes, 15)
        )
        ranked = np.sort(
            (parent_indices(group_bounds) << 8 | penalty) << 32
            | np.arange(len(hash_sums))
        )
        max_diff = np.minimum(
            get_max_diff(sizes), (n_buckets - _SPARE_STRETCHES) * 2 // 3
        )
        n_keys = max_diff + n_buckets // STRETCHES_PER_MATCH
        selected = ranked[concat_ranges(group_bounds[:-1], n_keys)] & 0xFFFFFFFF
        positions = (selected - np.repeat(group_bounds[:-1], n_keys) + 1).view(
            np.uint64
        )
        keys = (
            mix64(hash_sums[selected] + positions * GOLDEN_RATIO_64).view(np.int64) << 6
        )
        flags = np.repeat(levels, n_keys) | np.where(
            rare_counts[selected] == 0, CROWDED_FLAG, 0
        )
        return np.repeat(set_ids, n_keys), keys | flags
