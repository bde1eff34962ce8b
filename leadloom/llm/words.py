"""Vectorised tokenisation and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from leadloom.llm.arrays import lengths_to_offsets, parent_indices

# SplitMix64 multipliers and increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_WINDOW_LETTERS = 1_100_000


class WordSpans(NamedTuple):
    """Start and end positions of each word, with the offsets of each text's words in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_runs(in_word: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs where ``in_word`` is true, splitting them at text boundaries."""
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(in_word))]
    is_start[boundaries], is_end[boundaries - 1] = (
        in_word[boundaries],
        in_word[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, text_offsets)
    )


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Split UTF-8 texts into words on ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time across all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_chunk = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def ngram_hashes(
    hashes: np.ndarray, width: int, at: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-grams of ``width`` words starting at every position, or only those in ``at``."""
    count = max(0, len(hashes) - width + 1) if at is None else len(at)
    ngrams = np.full(count, width, np.uint64)
    for offset in range(width):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count] if at is None else hashes[at + offset]
    return mix64(ngrams)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters, keeps combining marks and zeroes the rest."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


class LetterWindow(NamedTuple):
    """Lowercase code points (0 for non-word characters) and the text index of each.

    Every letter is in the ``own`` slice of exactly one window. The rest is overlapping context.
    """

    letters: np.ndarray
    rows: np.ndarray
    own: slice


def letter_windows(texts: pa.Array, context: int) -> Iterator[LetterWindow]:
    """Yield the texts' letters in windows of bounded size, with ``context`` overlap on each side.

    Each text is padded with a 0 at both ends, so its first and last words need no special handling.
    """
    strings = texts.to_pylist()
    joined = f" {'  '.join(strings)} "
    offsets = lengths_to_offsets([len(text) + 2 for text in strings])
    del strings
    for start in range(0, offsets[-1], _WINDOW_LETTERS):
        context_start = max(0, start - context)
        chunk = joined[context_start : start + _WINDOW_LETTERS + context]
        letters = _case_fold_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        )
        rows = parent_indices(
            np.clip(offsets - context_start, 0, len(letters)), np.uint32
        )
        yield LetterWindow(
            letters,
            rows,
            slice(start - context_start, start - context_start + _WINDOW_LETTERS),
        )


def count_values(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values across all arrays in ascending order, and their counts."""
    values, counts = np.zeros((2, 0), np.int64)
    for part in parts:
        new_values, new_counts = np.unique(part, return_counts=True)
        if len(values):
            new_values, inverse = np.unique(
                np.append(values, new_values), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        values = new_values.astype(np.int64)
        counts = new_counts.astype(np.int64)
    return values, counts
