"""Exact substring deduplication using a prefix-partitioned suffix tree.

As in ERA (Mansour et al., 2011), the full tree is never built. Each suffix is partitioned by its
shortest prefix that is rare enough to fit in memory, prefixes are assigned to groups, and each
task builds the subtrees of one group. Deep internal nodes correspond to repeated passages.

The tree is sparse, which keeps the shuffle size close to the corpus size. Each window stores only
its minimizer (the suffix whose leading n-gram has the lowest hash) and that suffix's left context.
Identical windows select the same suffix, so no repeat is missed, and adjacent windows usually
share one. Hashes are only used to route suffixes; the tree compares the actual words.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    flatten_values,
    list_array,
    concat_ranges,
    run_offsets,
    split_text_batches,
)
from leadloom.llm.frames import (
    pack_and_join,
    eager_shuffle_cleanup,
    group_round_robin,
    get_shuffle_partitions,
    total_text_bytes,
    make_text_udf,
    unpack,
    sanitized_text,
)
from leadloom.llm.suffix_tree import maximal_repeats
from leadloom.llm.words import hash_spans, ngram_hashes, split_words
from leadloom.workspace import materialize

# Returns the spans of each text as (start, exclusive end) offsets in code points.
SpanFinder = Callable[[pa.Array], list[list[tuple[int, int]]]]

# A block holds one document batch's suffixes for one group. Each suffix begins ``lead`` words into
# a passage of ``length`` words at word offset ``start`` of its document. ``words`` is the
# compressed text of the passages, or null if they are already known to be repeats.
_BLOCKS_SCHEMA = (
    "group long, doc array<long>, checksum array<int>, start array<int>, lead array<int>, "
    "length array<int>, words binary"
)
_SPANS_SCHEMA = "doc long, checksum int, start long, end long"

_SLICE_BYTES = 4 << 20
_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 16
# Caps the number of hot prefixes per length, which limits the collect and broadcast size.
_MAX_PREFIXES = 1 << 22
_MAX_CACHED_WINDOWS = 100_000


def _prefix_lengths(window: int) -> list[int]:
    """Return the candidate prefix lengths: powers of two up to about a quarter of the window."""
    return [1 << power for power in range(max(1, window // 4).bit_length())]


class _Suffixes:
    """The minimizer suffixes of all windows in a batch of texts. Positions are word offsets.

    Suffix ``i`` starts at ``origins[i]`` and represents ``sharing[i]`` windows from ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.data, text_offsets = byte_view(texts)
        self.words = split_words(self.data, text_offsets)
        self.hashes = hash_spans(self.data, self.words.starts, self.words.ends)
        offsets = self.words.bounds
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )

        # Take a sliding minimum over the hashes, with each position packed into the low 32 bits.
        max_prefix = _prefix_lengths(window)[-1]
        minima = ngram_hashes(self.hashes, max_prefix) << 32
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - max_prefix + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizers = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
        runs = run_offsets(minimizers)
        self.origins = minimizers[runs[:-1]]
        self.firsts = window_starts[runs[:-1]]
        self.sharing = np.diff(runs)

    def passages(
        self, first_words: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the text of each passage, given its first word index and length in words."""
        text = self.data.tobytes()
        starts = self.words.starts[first_words]
        ends = self.words.ends[first_words + lengths - 1]
        return (text[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _find_hot_prefixes(
    texts: DataFrame, window: int, n_bytes: int, n_groups: int
) -> np.ndarray:
    """Sample the texts and return the hashes of prefixes frequent enough to skew a group.

    These affect only load balancing, never the result.
    """
    rate = (
        min(n_groups * _PREFIXES_PER_GROUP, _MAX_PREFIXES)
        * _SAMPLES_PER_PREFIX
        / max(n_bytes, 1)
    )

    def sample_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            suffixes = _Suffixes(batch["text"], window)
            # Weight each suffix by the number of words shuffled with it.
            weights = suffixes.sharing + window - 1
            draws = np.random.default_rng(batch["doc"][0].as_py() % (1 << 64)).random(
                len(weights)
            )
            origins = suffixes.origins[
                draws * weights.sum() < weights * rate * len(suffixes.data)
            ]
            for length in _prefix_lengths(window):
                prefixes = ngram_hashes(suffixes.hashes, length, origins).view(np.int64)
                yield pa.record_batch({"prefix": prefixes})

    counts = texts.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    hot_prefixes = (
        counts.filter(F.col("count") >= _SAMPLES_PER_PREFIX).select("prefix").toArrow()
    )
    return np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Routes each suffix to the group that owns its subtree, acting as the top of the tree."""

    window: int
    groups: int
    overfull: Broadcast

    def _group(self, prefixes: np.ndarray) -> np.ndarray:
        return (prefixes % self.groups).astype(np.int64)

    def _prefixes(
        self, hashes: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix and the indices of suffixes without one."""
        hot_keys = self.overfull.value
        prefixes = np.zeros(len(origins), np.uint64)
        pending = np.arange(len(origins))
        for length in _prefix_lengths(self.window):
            prefixes[pending] = keys = ngram_hashes(hashes, length, origins[pending])
            pending = pending[
                hot_keys.searchsorted(keys) < hot_keys.searchsorted(keys, "right")
            ]
        return prefixes, pending

    def _deal(self, batch: pa.RecordBatch, window_counts: Counter) -> pa.RecordBatch:
        """Partition a batch into blocks. ``window_counts`` tracks the task's hot windows so far."""
        window = self.window
        suffixes = _Suffixes(batch["text"], self.window)
        starts = suffixes.firsts
        origins = suffixes.origins
        n_windows = suffixes.sharing
        prefixes, hot_indices = self._prefixes(suffixes.hashes, origins)
        prefix_entries = [
            self._group(prefixes),
            starts,
            origins - starts,
            n_windows + window - 1,
        ]

        # If the longest prefix is still hot, treat each window as a suffix keyed by all its words.
        # Two copies prove a repeat, so the task marks any further copies as repeats locally.
        hot_starts = concat_ranges(starts[hot_indices], n_windows[hot_indices])
        is_repeat = np.zeros(len(hot_starts), bool)
        for i, passage in enumerate(suffixes.passages(hot_starts, window)):
            if len(window_counts) >= _MAX_CACHED_WINDOWS:
                window_counts.clear()
            window_counts[passage] = copies = window_counts[passage] + 1
            is_repeat[i] = copies > 2
        hot_starts, repeat_starts = hot_starts[~is_repeat], hot_starts[is_repeat]
        hot_groups = self._group(ngram_hashes(suffixes.hashes, window, hot_starts))
        runs = run_offsets(repeat_starts - np.arange(len(repeat_starts)))
        entries = np.hstack(
            [
                np.delete(prefix_entries, hot_indices, axis=1),
                np.broadcast_arrays(hot_groups, hot_starts, 0, window),
                np.broadcast_arrays(
                    -1, repeat_starts[runs[:-1]], 0, np.diff(runs) + window - 1
                ),
            ]
        )
        return self._as_blocks(
            batch, suffixes, *entries[:, np.argsort(entries[0], kind="stable")]
        )

    def _as_blocks(
        self,
        batch: pa.RecordBatch,
        suffixes: _Suffixes,
        groups: np.ndarray,
        first_words: np.ndarray,
        leads: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack suffixes, sorted by group, into one row per group. Group -1 marks known repeats."""
        block_offsets = run_offsets(groups)
        passages = list(suffixes.passages(first_words, lengths))
        compress = zstandard.ZstdCompressor(level=3).compress
        payloads = [
            compress(b" ".join(passages[start:end])) if groups[start] >= 0 else None
            for start, end in zip(block_offsets, block_offsets[1:])
        ]
        rows = np.searchsorted(suffixes.words.bounds, first_words, "right") - 1
        list_columns = {
            "doc": batch["doc"].to_numpy()[rows],
            "checksum": batch["checksum"].to_numpy()[rows],
            "start": (first_words - suffixes.words.bounds[rows]).astype(np.int32),
            "lead": leads.astype(np.int32),
            "length": lengths.astype(np.int32),
        }
        fallback_group = batch["doc"][0].as_py() % self.groups
        return pa.record_batch(
            {
                "group": np.where(groups < 0, fallback_group, groups)[
                    block_offsets[:-1]
                ],
                **{
                    name: list_array(values, block_offsets)
                    for name, values in list_columns.items()
                },
                "words": pa.array(payloads, pa.binary()),
            }
        )

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition document batches into blocks of suffixes."""
        counts: Counter = Counter()
        return (
            self._deal(batch, counts)
            for batch in split_text_batches(batches, _SLICE_BYTES)
        )


def _find_group_repeats(window: int, group: pa.Table) -> pa.Table:
    """Build the subtrees of one group and return the word spans covered by repeats."""
    docs, checksums, starts, leads, lengths = (
        flatten_values(group[name])
        for name in ("doc", "checksum", "start", "lead", "length")
    )
    block_sizes = pc.list_value_length(group["doc"]).to_numpy()
    in_tree = np.repeat(group["words"].is_valid().to_numpy(), block_sizes)
    blocks = [
        zstandard.decompress(block) for block in group["words"].drop_null().to_pylist()
    ]
    texts = pa.array(blocks, pa.large_binary()).view(pa.large_string())
    word_ids = (
        pc.ascii_split_whitespace(texts)
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )

    left = leads.astype(np.int64)
    right = (lengths - leads).astype(np.int64)
    origins = lengths_to_offsets(lengths[in_tree])[:-1] + leads[in_tree]
    extents = maximal_repeats(word_ids, origins, left[in_tree], right[in_tree], window)
    left[in_tree], right[in_tree] = extents
    spans = [docs, checksums, starts + leads - left, starts + leads + right]
    return pa.table(spans, ["doc", "checksum", "start", "end"]).filter(right > 0)


def _document_key() -> dict[str, Column]:
    """Return the document join key. The checksum separates the spans of rows that share an id."""
    checksum = F.hash(sanitized_text())
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(sanitized_text()))
    return {"doc": doc, "checksum": checksum}


def _find_repeated_spans(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return the sorted, possibly overlapping word ``spans`` of each document with repeats."""
    key_cols = [column.alias(name) for name, column in _document_key().items()]
    texts = docs.select(*key_cols, sanitized_text().alias("text"))
    n_bytes = total_text_bytes(docs)
    n_partitions = get_shuffle_partitions(docs)
    n_groups = n_partitions * max(1, math.ceil(n_bytes / group_bytes / n_partitions))
    hot_keys = _find_hot_prefixes(texts, window, n_bytes, n_groups)
    partitioner = _SuffixPartitioner(
        window, n_groups, docs.sparkSession.sparkContext.broadcast(hot_keys)
    )

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_repeats(window, group)

    # Sort so retries are deterministic: row order decides which windows a task resolves locally.
    blocks = texts.sortWithinPartitions("doc", "checksum").mapInArrow(
        partitioner.deal, _BLOCKS_SCHEMA
    )
    spans = group_round_robin(blocks, "group").applyInArrow(find_repeats, _SPANS_SCHEMA)
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize(spans.groupBy("doc", "checksum").agg(sorted_spans))


def _cut_boundaries(
    text: np.ndarray, word_starts: np.ndarray, atomic_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the word indices where a cut can start or end without splitting an atomic span."""
    char_offsets = np.flatnonzero(np.append(text & 0xC0 != 0x80, True))
    is_boundary = np.ones(len(word_starts) + 1, bool)
    for start, end in char_offsets[np.array(atomic_spans)]:
        is_boundary[
            word_starts.searchsorted(start, "right") : word_starts.searchsorted(end)
        ] = False
    return np.flatnonzero(is_boundary)


def _remove_spans(
    inseparable: SpanFinder | None, texts: pa.Array, spans: pa.Array
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return texts with spans removed (null if none), word counts and removed word counts."""
    data, text_offsets = byte_view(texts)
    word_starts, _, word_offsets = split_words(data, text_offsets)
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    rows = np.flatnonzero(spans.is_valid())
    for row, atomic_spans in zip(
        rows, inseparable(texts.take(rows)) if inseparable else repeat([])
    ):
        starts, ends = (
            field.to_numpy() + word_offsets[row]
            for field in spans[row].values.flatten()
        )
        if atomic_spans:
            local_starts = (
                word_starts[word_offsets[row] : word_offsets[row + 1]]
                - text_offsets[row]
            )
            boundaries = word_offsets[row] + _cut_boundaries(
                data[text_offsets[row] : text_offsets[row + 1]],
                local_starts,
                atomic_spans,
            )
            starts = boundaries[boundaries.searchsorted(starts, "right") - 1]
            ends = boundaries[boundaries.searchsorted(ends)]
        ends = np.maximum.accumulate(ends)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        n_removed[row] = (ends - starts).sum()
        # Also remove the whitespace after a passage, or before it if the passage ends the text.
        kept_starts = word_starts[ends[ends < word_offsets[row + 1]]]
        kept_ranges = zip(
            [text_offsets[row], *kept_starts],
            [*word_starts[starts], text_offsets[row + 1]],
        )
        text = b"".join(data[start:end].tobytes() for start, end in kept_ranges)
        cleaned_texts[row] = (
            text.rstrip() if ends[-1] == word_offsets[row + 1] else text
        )
    return cleaned_texts, np.diff(word_offsets), n_removed


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    group_bytes: int = 2 << 20,
    inseparable: SpanFinder | None = None,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within one document, and matching is done against
    the original input. Words are split on ASCII whitespace and compared without normalization;
    whitespace between the remaining words is preserved. Adds ``n_words`` (the input word count)
    and ``n_removed``. Each task holds the suffixes of about ``group_bytes`` of text, regardless of
    how frequent a passage is.

    ``inseparable`` finds spans that must not be split, such as a password and the label that
    identifies it. A removal that overlaps such a span is extended to cover all of its words.

    No rows are dropped. Texts that are null, empty or shorter than the window are unchanged, and
    fully duplicated texts become empty. Rows with null or duplicate ids are treated as ordinary
    documents, so a duplicate row counts as a repeat. Long texts are searched in full, and empty
    input produces no rows.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    joined = pack_and_join(
        docs, _find_repeated_spans(docs, window, group_bytes), **_document_key()
    )
    remove_udf = make_text_udf(
        partial(_remove_spans, inseparable), "text string, n_words long, n_removed long"
    )
    return unpack(
        joined.withColumn("cut", remove_udf(sanitized_text("row.text"), "spans")),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )
