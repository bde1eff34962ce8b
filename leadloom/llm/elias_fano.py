"""Elias-Fano encoding of sorted integers (Elias 1974; Vigna, "Quasi-succinct indices", 2013)."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Value count, low bits per value, size of the high-bits vector in bytes.
_HEADER = struct.Struct("<IBI")
_SELECT_STEP = 256


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    """Unpack the bits in ``[start, end)`` into one byte each."""
    bits = np.unpackbits(packed[start // 8 : end // 8 + 1], bitorder="little")
    return bits[start % 8 :][: end - start]


@dataclass(frozen=True)
class EliasFano:
    """Stores ``n`` non-decreasing integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of the values are packed contiguously. Value ``i`` also sets bit ``i + its high
    part`` of ``highs``, so a *select* query for that set bit recovers the high part. ``marks``
    holds the position of every 256th set bit, which limits a select to scanning a few dozen bytes.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit values, which must be non-decreasing."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in rising order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros((max_value >> low_bits) + count, bool)
        highs[positions] = True
        packed = [np.packbits(bits, bitorder="little") for bits in (lows, highs)]
        return cls(count, low_bits, *packed, positions[::_SELECT_STEP].astype("<u4"))

    def __len__(self) -> int:
        return self.count

    def _select(self, rank: int) -> int:
        block, rank_in_block = divmod(rank, _SELECT_STEP)
        start = int(self.marks[block])
        end = (
            int(self.marks[block + 1])
            if block + 1 < len(self.marks)
            else 8 * len(self.highs)
        )
        return start + int(
            np.flatnonzero(_unpack_bits(self.highs, start, end))[rank_in_block]
        )

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.decode(index, index + 1)[0])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode only the values in ``[start, stop)``, locating them with two select queries."""
        indices = np.arange(
            start, self.count if stop is None else min(stop, self.count)
        )
        if not len(indices):
            return np.zeros(0, np.uint64)
        first = self._select(start)
        last = self._select(int(indices[-1]))
        positions = first + np.flatnonzero(_unpack_bits(self.highs, first, last + 1))
        unpacked_lows = _unpack_bits(
            self.lows, start * self.low_bits, (start + len(indices)) * self.low_bits
        )
        padded_lows = np.zeros((len(indices), 64), np.uint8)
        padded_lows[:, : self.low_bits] = unpacked_lows.reshape(
            len(indices), self.low_bits
        )
        lows = np.packbits(padded_lows, bitorder="little").view("<u8")
        return (positions - indices).astype(np.uint64) << self.low_bits | lows

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and select index, in that order."""
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.marks.tobytes()
        )

    @classmethod
    def read(cls, source: BinaryIO) -> "EliasFano":
        """Deserialise the output of :meth:`to_bytes`, leaving the stream positioned after it."""
        count, low_bits, high_bytes = _HEADER.unpack(source.read(_HEADER.size))

        def read_array(length: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                source.read(length * np.dtype(dtype).itemsize), dtype, length
            )

        lows = read_array(-(-count * low_bits // 8), "u1")
        highs = read_array(high_bytes, "u1")
        return cls(
            count, low_bits, lows, highs, read_array(-(-count // _SELECT_STEP), "<u4")
        )
