"""Byte-level BPE tokenization from a token ranks file, backed by SentencePiece.

SentencePiece merges characters by descending score, and byte-level BPE merges bytes by ascending
rank. A model that maps each byte to one character, scores pieces by negative rank and disables
normalization therefore produces identical merges. The model is serialized directly, not trained.
"""

import base64
import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from leadloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    list_array,
    split_text_batches,
)
from leadloom.llm.frames import select_id_and_text
from leadloom.llm.tokenizing import ENCODING_SLICE_BYTES, ChunkEncoder

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the letter U+0100 + b. None of these has special meaning in SentencePiece.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {code_point: byte for byte, code_point in _TO_LETTERS.items()}

# Enum values from the SentencePiece model protobuf schema.
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _encode_varint(value: int) -> bytes:
    groups = [
        value >> shift & 0x7F for shift in range(0, max(1, value.bit_length()), 7)
    ]
    return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a vocabulary as a SentencePiece model, using each token's rank as its id."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    tokens = {rank: token for token, rank in ranks.items()}
    if len(tokens) < len(ranks) or not 0 <= min(tokens) <= max(tokens) < 1 << 24:
        raise ValueError(
            "Ranks must differ and lie in [0, 2^24), where scores are exact"
        )
    pieces = [
        (
            _encode_field(1, _token_to_piece(tokens[rank]))
            + _encode_field(2, float(-rank))
            if tokens.get(rank)
            else _encode_field(1, f"<unused {rank}>") + _encode_field(3, _CONTROL_PIECE)
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(_encode_field(1, "<unk>") + _encode_field(3, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = (
        _encode_field(1, "identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    encoded_pieces = b"".join(_encode_field(1, piece) for piece in pieces)
    return (
        encoded_pieces
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


class ByteCodec:
    """Encodes and decodes batches with a model from :func:`serialise_model`."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = SentencePieceProcessor(model_proto=model)
        self._split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        tokens = [
            (
                None
                if self._model.is_control(rank)
                else piece.translate(_TO_BYTES).encode("latin-1")
            )
            for rank, piece in enumerate(pieces)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoder = ChunkEncoder(lambda chunks: map(self._encode_chunk, chunks))

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for token in (match.encode() for match, _ in self._split(chunk)):
            # An in-vocabulary pre-token maps to a single id, even if no merges would produce it.
            rank = self._ranks.get(token)
            ids += (
                self._model.encode(_token_to_piece(token)) if rank is None else [rank]
            )
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encoder.encode(texts)
        return list_array(ids.view(np.int32), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, token_offsets = byte_view(tokens)
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return binary_array(data, token_offsets[lengths_to_offsets(lengths)])


@lru_cache(maxsize=1)
def _load_codec(model: bytes, pattern: str) -> ByteCodec:
    return ByteCodec(model, pattern)


def encode_documents(
    docs: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``, encoding each ``pattern`` match separately.

    If ``round_trip`` is set, the same pass adds a ``decoded`` binary column. No special tokens are
    added and no shuffle is needed. Null or empty text yields no token ids. Rows with a null or
    duplicate ``doc_id`` are encoded normally. Long texts are not truncated, and empty input gives
    no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ENCODING_SLICE_BYTES):
            codec = _load_codec(broadcast_model.value, pattern)
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The result is binary because a token sequence may end mid-character. A null or empty list
    decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _load_codec(broadcast_model.value, SPLIT_PATTERN).decode(
                batch["ids"]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    projected_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return projected_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
