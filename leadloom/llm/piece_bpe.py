"""Encoding and decoding with a SentencePiece BPE model (Kudo and Richardson, 2018).

A text starts as single characters. Adjacent pairs that form a vocabulary piece go into a priority
queue ordered by piece score, and the best pair is merged until none remain.

No merge can join two characters that are never adjacent in any piece. Texts are split into chunks
at these boundaries, and each worker caches encoded chunks to avoid merging them again. Long chunks,
such as gene sequences, are merged one window at a time. Results are validated against the
sentencepiece library in each Arrow batch.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadloom.llm.arrays import binary_array, lengths_to_offsets, byte_view, list_array
from leadloom.llm.frames import pack, make_text_udf, unpack, sanitized_text

# SentencePiece's whitespace marker.
SPACE = "▁"

# Constants from the sentencepiece protobuf schema: field numbers of ModelProto, SentencePiece,
# TrainerSpec and NormalizerSpec, followed by the piece types and the BPE model type.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE_FIELD = 3
_MODEL_KIND = 3
_SPACE_IS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_ADDS_SPACE, _TRIMS_SPACE = 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
# Append to a serialised model to override its normaliser so that no spaces are added or trimmed.
_PRESERVE_SPACES_SPEC = bytes(
    [_NORMALISER << 3 | 2, 4, _ADDS_SPACE << 3, 0, _TRIMS_SPACE << 3, 0]
)

_CACHED_CHUNKS = 600_000
_CACHED_CHUNK_BYTES = 40
_WINDOW_CHARACTERS = 1024
_OVERLAP_PIECES = 4
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _read_varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while data[at] & 0x80:
        value = value | (data[at] & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    return value | data[at] << shift, at + 1


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
        if tag & 7:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def merge_symbols(text: str, ranks: dict[str, float]) -> list[str]:
    """Apply BPE merges to a text's characters, lowest rank first and leftmost on a tie."""
    get_rank = ranks.get
    symbols = list(text)
    end = len(text)
    pairs = enumerate(map(add, text, text[1:]))
    heap = [
        (rank, left, pair)
        for left, pair in pairs
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    # A symbol is stored at its first character's index, so its length locates the next symbol.
    prev = list(range(-1, end))
    while heap:
        _, left, pair = heappop(heap)
        right = left + len(symbols[left])
        pair_end = left + len(pair)
        if not left < right < pair_end or right + len(symbols[right]) != pair_end:
            continue  # Stale entry: one of the two symbols has already been merged.
        symbols[left], symbols[right], prev[pair_end] = pair, "", left
        if (
            left
            and (rank := get_rank(merged := symbols[prev[left]] + pair)) is not None
        ):
            heappush(heap, (rank, prev[left], merged))
        if (
            pair_end < end
            and (rank := get_rank(merged := pair + symbols[pair_end])) is not None
        ):
            heappush(heap, (rank, left, merged))
    return [symbol for symbol in symbols if symbol]


def merge_in_windows(
    text: str, ranks: dict[str, float], window: int = _WINDOW_CHARACTERS
) -> list[str]:
    """Return the same result as :func:`merge_symbols`, merging about one window at a time.

    A sequence of pieces is the BPE encoding of its text if and only if the same holds for every
    adjacent pair. Each window is therefore merged together with the last few pieces before it. The
    overlap doubles until its first piece is unchanged, since that piece is already known to form a
    valid pair with its predecessor.
    """
    if len(text) <= window:
        return merge_symbols(text, ranks)
    symbols: list[str] = []
    for start in range(0, len(text), window):
        overlap = _OVERLAP_PIECES
        while True:
            n_stable = max(len(symbols) - overlap, 0)
            merged = merge_symbols(
                "".join(symbols[n_stable:]) + text[start : start + window], ranks
            )
            if not n_stable or merged[0] == symbols[n_stable]:
                break
            overlap *= 2
        symbols[n_stable:] = map(intern, merged)
    return symbols


class Vocabulary:
    """The pieces of a serialised model, with its whitespace and unknown-token settings."""

    def __init__(self, model: bytes):
        fields = list(_read_fields(model))
        trainer, normaliser = (
            dict(
                _read_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        piece_protos = [
            dict(_read_fields(value)) for number, value in fields if number == _PIECES
        ]
        self.kinds = np.array(
            [piece.get(_PIECE_TYPE_FIELD, _NORMAL) for piece in piece_protos]
        )
        if trainer.get(_MODEL_KIND) != _BPE_MODEL_TYPE:
            raise ValueError("The model is not of the merging (BPE) kind")
        if trainer.get(_SPACE_IS_SUFFIX) or _UNUSED in self.kinds:
            raise ValueError(
                "Models with unused pieces or trailing spaces are not supported"
            )
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = self.library.id_to_piece(list(range(len(piece_protos))))
        self.unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.adds_space = normaliser.get(_ADDS_SPACE, True)
        self.trims_space = normaliser.get(_TRIMS_SPACE, True)

    def of_kind(self, *kinds: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            self.pieces[i]: i
            for i in np.flatnonzero(np.isin(self.kinds, kinds)).tolist()
        }


class PieceEncoder:
    """Encodes batches of texts as token ids, with a bounded cache for short chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._library = processor = vocabulary.library
        self._ids = vocabulary.of_kind(_NORMAL, _USER_DEFINED)
        self._turns = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = {
            int(piece[3:5], 16): i for piece, i in vocabulary.of_kind(_BYTE).items()
        }
        custom = sorted(vocabulary.of_kind(_USER_DEFINED), key=len, reverse=True)
        self._set_apart = (
            re.compile(f"({'|'.join(map(re.escape, custom))})") if custom else None
        )
        self._known: dict[bytes, bytes] = {}

        # Indexed by adjacent bytes: true at a character boundary that no merge can cross.
        self._is_seam = np.ones((256, 256), bool)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        self._is_seam[piece_bytes[:-1], piece_bytes[1:]] = self._is_seam[
            :, 0x80:0xC0
        ] = False

        chunk_model = processor.serialized_model_proto() + _PRESERVE_SPACES_SPEC
        self._chunk_library = SentencePieceProcessor(model_proto=chunk_model)

    def _symbols(self, chunk: str) -> list[str]:
        if not self._set_apart:
            return merge_in_windows(chunk, self._turns)
        # Odd-indexed parts are user-defined pieces, which are never merged.
        symbols = []
        for index, part in enumerate(self._set_apart.split(chunk)):
            symbols += [part] if index % 2 else merge_in_windows(part, self._turns)
        return symbols

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for symbol in self._symbols(chunk):
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        texts = [chunks[index].decode() for index in cache_misses]
        merged = list(map(self._encode_chunk, texts))
        _assert_matches_library(
            "merging", merged, self._chunk_library.encode(texts, num_threads=1)
        )
        for index, ids in zip(cache_misses, merged):
            results[index] = array("i", ids).tobytes()
            # Frequent chunks appear early, so a full cache stops growing rather than evicting.
            if (
                len(self._known) < _CACHED_CHUNKS
                and len(chunks[index]) <= _CACHED_CHUNK_BYTES
            ):
                self._known[chunks[index]] = results[index]
        return results

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the model's normalisation and return the flat token ids and per-text offsets."""
        normalised = pa.array(map(self._library.normalize, texts), pa.large_string())
        data, text_bounds = byte_view(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_seam[data[:-1], data[1:]]
        is_boundary[text_bounds] = True
        splits = np.flatnonzero(is_boundary)
        chunks = binary_array(data, splits).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(distinct), pa.large_binary()).take(
            chunks.indices
        )
        raw, chunk_bounds = byte_view(encoded)
        ids = raw.view(np.int32)
        bounds = chunk_bounds[np.searchsorted(splits, text_bounds)] // 4
        if self._byte_ids:
            return ids, bounds
        # Collapse consecutive unknown tokens into one, even across chunk boundaries.
        is_unknown = ids == self._library.unk_id()
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, bounds
        )
        return np.delete(ids, repeats), bounds - np.searchsorted(repeats, bounds)


class PieceDecoder:
    """Decodes batches of token ids into texts."""

    def __init__(self, vocabulary: Vocabulary):
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == _BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {_CONTROL: b"", _UNKNOWN: vocabulary.unknown_surface}
            return special_surfaces.get(kind, piece.replace(SPACE, " ").encode())

        self._vocabulary = vocabulary
        surfaces = map(decode_piece, vocabulary.pieces, vocabulary.kinds)
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the model rather than the original text."""
        vocabulary, num_spaces = self._vocabulary, 0
        for piece_id in ids if vocabulary.adds_space or vocabulary.trims_space else ():
            if vocabulary.kinds[piece_id] != _CONTROL:
                num_spaces += vocabulary.pieces[piece_id].startswith(SPACE)
                if not vocabulary.trims_space or vocabulary.pieces[piece_id] != SPACE:
                    break
        return num_spaces

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
        """Decode each list of ids, replacing each byte piece that is invalid UTF-8 with U+FFFD."""
        data, offsets = byte_view(self._surfaces.take(ids))
        for first, last in zip(bounds[:-1], bounds[1:]):
            start = offsets[first] + self._leading_spaces(ids[first:last])
            # Control pieces produce no text, but a multi-byte character cannot span one.
            controls = first + np.flatnonzero(
                self._vocabulary.kinds[ids[first:last]] == _CONTROL
            )
            splits = np.maximum(start, offsets[[first, *controls, last]])
            yield "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in zip(splits, splits[1:])
            )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _assert_matches_library(step: str, actual: list, expected: list) -> None:
    for got, want in zip(actual, expected):
        if got != want:
            raise ValueError(
                f"The library disagrees on {step}: {got[:50]!r}, not {want[:50]!r}"
            )


@dataclass
class PieceCodec:
    """A serialised model, from which each worker builds its own encoder and decoder."""

    model: bytes

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.model)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        return PieceEncoder(self.vocabulary)

    @cached_property
    def _decoder(self) -> PieceDecoder:
        return PieceDecoder(self.vocabulary)

    def encode(
        self, texts: pa.Array, add_start: bool, add_end: bool, check_every: int
    ) -> pa.Array:
        """Encode texts as id lists, validating one in ``check_every`` against sentencepiece."""
        processor = self.vocabulary.library
        text_list = texts.to_pylist()
        ids, bounds = self._encoder.encode(text_list)
        shifts = np.arange(len(bounds))
        if add_start:
            ids = np.insert(ids, bounds[:-1], processor.bos_id())
            bounds = bounds + shifts
        if add_end:
            ids = np.insert(ids, bounds[1:], processor.eos_id())
            bounds = bounds + shifts
        id_lists = list_array(ids, bounds)
        options = {"add_bos": add_start, "add_eos": add_end}
        expected = processor.encode(text_list[::check_every], num_threads=1, **options)
        _assert_matches_library(
            "encoding", _sample_id_lists(check_every, ids, bounds), expected
        )
        return id_lists

    def decode(self, id_lists: pa.Array, check_every: int) -> list[str]:
        """Decode id lists into texts, validating one in ``check_every`` against sentencepiece."""
        if id_lists.flatten().null_count:
            raise IndexError("An id is null")
        ids = id_lists.flatten().to_numpy()
        bounds = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = list(self._decoder.decode(ids, bounds))
        expected = map(
            self.vocabulary.library.decode, _sample_id_lists(check_every, ids, bounds)
        )
        _assert_matches_library(
            "decoding", texts[::check_every], [text or "" for text in expected]
        )
        return texts


def _sample_id_lists(step: int, ids: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    return [
        ids[first:last].tolist() for first, last in zip(bounds[::step], bounds[1::step])
    ]


def _broadcast_codec(
    spark: SparkSession, model_file: str, check_every: int
) -> Broadcast:
    if check_every < 1:
        raise ValueError(f"check_every must be at least 1, not {check_every}")
    model = Path(model_file).read_bytes()
    # Validate on the driver so that an unsupported model fails before any task starts.
    Vocabulary(model)
    return spark.sparkContext.broadcast(PieceCodec(model))


def with_piece_ids(
    docs: DataFrame,
    model_file: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
    check_every: int = 16,
) -> DataFrame:
    """Add each text's token ``ids``, matching the sentencepiece library, without a shuffle.

    With ``round_trip``, the same pass adds the text ``decoded`` from those ids. The job fails if
    the library's output differs for any merged chunk or sampled text. The sample is the first text
    of each batch and then one in ``check_every``.

    Null or empty text produces only the requested BOS and EOS ids. Long texts are encoded in full,
    using memory proportional to their length. Pairs with equal scores are merged leftmost first.
    All rows are preserved regardless of id, and empty input returns no rows.
    """
    codec_bc = _broadcast_codec(docs.sparkSession, model_file, check_every)

    def encode(texts: pa.Array) -> list:
        ids = codec_bc.value.encode(texts, add_start, add_end, check_every)
        return [ids, codec_bc.value.decode(ids, check_every)] if round_trip else [ids]

    output_types = {
        "ids": "array<int>",
        **({"decoded": "string"} if round_trip else {}),
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    encoded = pack(docs, encoded=make_text_udf(encode, schema)(sanitized_text()))
    return unpack(encoded, **{name: F.col("encoded")[name] for name in output_types})


def with_decoded_text(
    encoded: DataFrame, model_file: str, check_every: int = 16
) -> DataFrame:
    """Add the text ``decoded`` from each row's ``ids``, validated as in :func:`with_piece_ids`.

    A null or empty list decodes to an empty string. A null or out-of-vocabulary id raises an
    error. All rows are preserved, and empty input returns no rows.
    """
    codec_bc = _broadcast_codec(encoded.sparkSession, model_file, check_every)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(codec_bc.value.decode(id_lists, check_every), pa.string())

    decoded = pack(encoded, decoded=decode(F.col("ids").cast("array<int>")))
    return unpack(decoded, decoded=F.col("decoded"))
