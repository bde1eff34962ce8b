"""Batch tokenization with caching, so that each distinct word is only encoded once."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadloom.llm.arrays import binary_array, byte_view, run_offsets
from leadloom.llm.words import hash_spans

# Larger batches contain more repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 4 << 20

_CACHED_CHUNKS = 700_000
_CACHED_CHUNK_BYTES = 40
_CHUNKS_PER_BATCH = 256

# UTF-8 lead bytes that can start non-ASCII whitespace, and punctuation that ends a word.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_TRAILING_PUNCTUATION = b".,"
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in _SPACE_LEAD_BYTES for byte in range(256)]
)

_PROBE_TEXT = "It's a probe, of  42 words.\nNew line,\n\n  two;\tdéjà vu... 'twas (so), 3.14 世界. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where pre-tokenization would split the texts regardless of context.

    Splits fall before the last space or newline preceding a word, after such a newline, and
    between a letter and a period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[_STARTS_WORD[data[separators + 1]]]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True
    for punctuation in _TRAILING_PUNCTUATION:
        before = np.flatnonzero(data[1:] == punctuation)
        is_boundary[
            before[(data[before] >= ord("a")) & (data[before] <= ord("z"))] + 1
        ] = True
    return np.flatnonzero(is_boundary)


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = byte_view(chunks)
    return hash_spans(data, offsets[:-1], offsets[1:])


class _ChunkCache:
    """A bounded cache of token ids for short chunks.

    Each worker has its own cache, so entries are stored in flat arrays, which use far less memory
    than Python objects. Lookups find an entry by hash, then compare bytes to rule out collisions.
    """

    def __init__(self):
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        # Chunk hashes in ascending order, and the entry index for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def find(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, or null on a cache miss."""
        if not len(self._entries):
            return pa.nulls(len(chunks), pa.binary())
        entries = self._entries.take(
            self._hashes.searchsorted(_hash_chunks(chunks)), mode="clip"
        )
        is_hit = pc.equal(self._chunks.take(entries), chunks)
        return self._ids.take(pc.if_else(is_hit, entries, None))

    def add(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Cache the token ids of new chunks, skipping chunks over the size limit."""
        is_short = pc.binary_length(chunks).to_numpy() <= _CACHED_CHUNK_BYTES
        to_cache = np.flatnonzero(is_short)[:_CACHED_CHUNKS]
        if not len(to_cache):
            return
        # Evict the newest entries first, since frequent words tend to be cached early.
        n_retained = min(len(self._entries), _CACHED_CHUNKS - len(to_cache))
        self._chunks = pa.concat_arrays(
            [self._chunks[:n_retained], chunks.take(to_cache)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:n_retained], ids.take(to_cache).cast(pa.binary())]
        )
        is_retained = self._entries < n_retained
        self._hashes, self._entries = (
            self._hashes[is_retained],
            self._entries[is_retained],
        )

        hashes = _hash_chunks(self._chunks[n_retained:])
        order = np.argsort(hashes)
        insert_positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(self._entries, insert_positions, n_retained + order)


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of token ids for short chunks.

    ``encode_chunks`` returns the token ids of each string in a list. If chunking changes how a
    probe text is encoded, tokens can span words, so chunking is disabled.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        self._known = _ChunkCache()
        self.chunked = True
        (expected_ids,) = encode_chunks([_PROBE_TEXT])
        self.chunked = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == list(
            expected_ids
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        cached_ids = self._known.find(chunks).cast(pa.large_binary())
        misses = chunks.filter(cached_ids.is_null())
        words = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = [array("I", ids).tobytes() for ids in self._encode_chunks(words)]
        new_ids = pa.array(encoded, pa.large_binary())
        self._known.add(misses, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        data, text_offsets = byte_view(texts)
        splits = (
            _chunk_offsets(data, text_offsets)
            if self.chunked
            else np.unique(text_offsets)
        )
        chunks = binary_array(data, splits).dictionary_encode()
        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        raw, byte_offsets = byte_view(encoded)
        ids = raw.view(np.uint32)
        offsets = byte_offsets[np.searchsorted(splits, text_offsets)] // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _encode_each(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = chunks[start : start + _CHUNKS_PER_BATCH]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Encode space-prefixed words as one text, or separately if any is not a single pre-token."""
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    ids = encoding.ids
    offsets = run_offsets(np.array(encoding.word_ids))
    if len(offsets) != len(words) + 1:
        return _encode_each(tokenizer, words)
    return (ids[start:end] for start, end in pairwise(offsets.tolist()))


def _encode_batched(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[list[int]]:
    """Like :func:`_encode_each`, but encode plain words in one call, which halves their cost."""
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = chunks[start : start + _CHUNKS_PER_BATCH]
        word_mask = [chunk[:1] == " " and chunk[1:].isalpha() for chunk in batch]
        words = _encode_words(tokenizer, list(compress(batch, word_mask)))
        others = _encode_each(
            tokenizer,
            [chunk for chunk, is_word in zip(batch, word_mask) if not is_word],
        )
        yield from [next(words if is_word else others) for is_word in word_mask]


def load_tokenizer(tokenizer_json: str) -> ChunkEncoder:
    """Build an encoder from a tokenizer's JSON, with truncation and padding disabled.

    Special token strings in the input are encoded as plain text, so documents cannot inject them.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    # Probe with per-chunk encoding first, since joining words would hide tokens that span them.
    per_chunk = ChunkEncoder(partial(_encode_each, tokenizer))
    return (
        ChunkEncoder(partial(_encode_batched, tokenizer))
        if per_chunk.chunked
        else per_chunk
    )


@dataclass
class _SharedTokenizer:
    definition: str

    @cached_property
    def encoder(self) -> ChunkEncoder:
        return load_tokenizer(self.definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors, where tasks use ``.value.encoder``.

    Each worker reuses the encoder and its cache across tasks of the same job. Both are released
    with the broadcast when the worker moves on to other work.
    """
    return spark.sparkContext.broadcast(
        _SharedTokenizer(Path(path).read_text(encoding="utf-8"))
    )
