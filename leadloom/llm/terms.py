"""Feature hashing for text: words, stems, and character n-grams for text without spaces."""

import numpy as np
import pyarrow as pa

from leadloom.llm.arrays import concat_ranges
from leadloom.llm.words import (
    GOLDEN_RATIO_64,
    LetterWindow,
    count_values,
    letter_windows,
    mix64,
)

# Width of the term hash space in bits, which bounds model size regardless of the vocabulary.
TERM_BITS = 20

# Word prefixes of these lengths also count as terms, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6)
# Longer letter runs are treated as concatenated words, where a stem may start at any position.
MAX_WORD_LENGTH = 32

# Code point ranges of scripts written without spaces, and the n-gram lengths used for them:
# Thai to Myanmar, Khmer, kana and ideographs, their compatibility forms, and rare ideographs.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x2E80, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)
_UNSPACED_LENGTHS = (1, 2, 3)

_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_POWERS_PER_BLOCK = 1024


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo 2 ** 64.

    Recomputed for each window, because a cached table would stay in worker memory for later jobs.
    """
    low = np.full(_POWERS_PER_BLOCK, base).cumprod()
    high = np.append(
        np.uint64(1), np.full(count // _POWERS_PER_BLOCK, low[-1]).cumprod()
    )
    return np.outer(high, low).ravel()[:count]


def _term_spans(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each term."""
    boundaries = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    is_word = ends - starts <= MAX_WORD_LENGTH
    spans = [(starts[is_word], ends[is_word])]
    for length in STEM_LENGTHS:
        stem_starts = starts[is_word & (ends - starts > length)]
        spans.append((stem_starts, stem_starts + length))

    long_runs = concat_ranges(starts[~is_word], (ends - starts)[~is_word])
    candidates = np.flatnonzero(letters >= _UNSPACED_SCRIPTS[0][0])
    unspaced = candidates[
        np.ravel(_UNSPACED_SCRIPTS).searchsorted(letters[candidates], "right") % 2 == 1
    ]
    for positions, lengths in (long_runs, STEM_LENGTHS), (unspaced, _UNSPACED_LENGTHS):
        remaining = ends[np.searchsorted(ends, positions, "right")] - positions
        spans += [
            (positions[remaining >= n], positions[remaining >= n] + n) for n in lengths
        ]
    return tuple(map(np.concatenate, zip(*spans)))


def _term_occurrences(window: LetterWindow, wanted: np.ndarray | None) -> np.ndarray:
    """Return a packed (text index, term hash) key for each term that starts in the window."""
    starts, ends = _term_spans(window.letters)
    in_window = (starts >= window.own.start) & (starts < window.own.stop)
    starts, ends = starts[in_window], ends[in_window]
    # Two prefix sums give the polynomial hash of any span. No term starts at a window's edge.
    inverse_powers = _powers(_INVERSE, len(window.letters))[starts]
    prefix_sums = _powers(GOLDEN_RATIO_64, len(window.letters))
    prefix_sums *= window.letters
    prefix_sums.cumsum(out=prefix_sums)
    hashes = mix64((prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers)
    terms = (hashes >> (64 - TERM_BITS)).view(np.int64)
    keys = window.rows[starts].astype(np.int64) << TERM_BITS | terms
    return keys if wanted is None else keys[wanted[terms]]


def count_terms(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct case-insensitive terms, their counts and per-text offsets.

    ``wanted`` is an optional boolean mask of the term hashes to include. Texts are processed in
    full, and working memory does not grow with the number of terms in a text.
    """
    windows = letter_windows(texts, context=MAX_WORD_LENGTH + 1)
    keys, counts = count_values(_term_occurrences(window, wanted) for window in windows)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << TERM_BITS)
    return (keys & (1 << TERM_BITS) - 1).astype(np.int32), counts, offsets
