"""Vector compression with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors (parts), and each subvector is encoded as the
index of the nearest entry in that part's codebook. All arithmetic uses integers, so codebooks and
codes are deterministic regardless of partitioning or task retries.

Nearest entries are found by slicing (Nene and Nayar, 1997): an entry within some radius of a point
is also within that radius in every dimension, which is a range lookup on sorted coordinates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import binary_array, byte_view, list_array
from leadloom.llm.frames import pack, unpack

_MAX_DISTANCE = np.iinfo(np.int64).max
_MAX_ENTRIES = 256


class SlicedCodebook:
    """The codebook for one part, indexed for exact nearest-entry search.

    Entries are sorted along each dimension, and each prefix of that order has a bitmask of its
    entries, using one 64-bit word per 64 entries. A range is the XOR of two prefix masks.
    """

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        num_entries = len(entries)
        order = np.argsort(entries.T, axis=1)
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)
        one_hot = np.eye(num_entries, 64 * math.ceil(num_entries / 64), dtype=bool)
        masks = np.packbits(one_hot, axis=1, bitorder="little").view("<u8")
        self._prefixes = np.insert(
            np.bitwise_or.accumulate(masks[order], axis=1), 0, 0, axis=1
        )
        # The spacing between entries approximates the distance from a point to its nearest entry.
        nearest_sq_dists = [
            np.sort(np.square(entries - entry).sum(axis=1))[:2].max()
            for entry in entries
        ]
        self.initial_radius = max(1, math.isqrt(int(np.median(nearest_sq_dists))))

    def candidates(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, entry) index pairs within the point's radius in every dimension."""
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self._coordinates, self._prefixes
        ):
            starts = coordinates.searchsorted(values - radii, "left")
            ends = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[ends] ^ prefixes[starts]
        return np.nonzero(
            np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance, breaking ties by lowest index.

        The best candidate is final if it lies within the search radius. Otherwise the search
        repeats with its distance as the radius, or with double the radius if there is no candidate.
        """
        indexes, errors = np.zeros((2, len(points)), np.int64)
        pending = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        while len(pending):
            pending_points = points[pending]
            point_idx, entry_idx = self.candidates(pending_points, radii)
            diffs = pending_points[point_idx] - self._entries[entry_idx]
            sq_dists = np.full((len(pending_points), len(self._entries)), _MAX_DISTANCE)
            sq_dists[point_idx, entry_idx] = np.einsum("ij,ij->i", diffs, diffs)
            min_sq_dists = sq_dists.min(axis=1)
            indexes[pending], errors[pending] = sq_dists.argmin(axis=1), min_sq_dists
            next_radii = np.where(
                min_sq_dists == _MAX_DISTANCE,
                2 * radii,
                np.sqrt(min_sq_dists).astype(np.int64) + 1,
            )
            pending = pending[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return indexes, errors


@dataclass(frozen=True)
class Codebooks:
    """Integer ``entries`` of shape (parts, entries per part, width), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @cached_property
    def _sliced(self) -> list[SlicedCodebook]:
        return [SlicedCodebook(entries) for entries in self.entries]

    def cut(self, embeddings: pa.Array) -> np.ndarray:
        """Split vectors into zero-padded integer subvectors of shape (parts, rows, width)."""
        parts, _, width = self.entries.shape
        lengths = pc.list_value_length(embeddings).to_numpy()
        values = np.asarray(embeddings.flatten(), np.float64)
        if lengths.max(initial=0) > parts * width:
            raise ValueError(
                f"The codebooks cover {parts * width} components, not {lengths.max()}"
            )
        if (
            np.abs(values).max(initial=0)
            >= (math.isqrt(_MAX_DISTANCE // (parts * width)) // 2) / self.scale
        ):
            raise ValueError(
                f"Squared distances would overflow at a scale of {self.scale}"
            )
        padded = np.zeros((len(lengths), parts * width), np.int64)
        padded[np.arange(parts * width) < lengths[:, None]] = np.floor(
            values * self.scale
        )
        return padded.reshape(len(lengths), parts, width).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-entry indexes and squared errors by part and row for :meth:`cut` output."""
        indexes, errors = zip(
            *[codebook.nearest(points) for codebook, points in zip(self._sliced, parts)]
        )
        return np.array(indexes), np.array(errors)

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct a vector from each row of codes and return them as one flat array."""
        return self.entries[np.arange(len(self.entries)), codes].ravel() / self.scale


def _filter_finite(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    )


def _run_kmeans_step(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each task emits partial sums about the size of the codebooks."""
    broadcast_codebooks = embeddings.sparkSession.sparkContext.broadcast(codebooks)
    parts, num_entries, width = codebooks.entries.shape
    # The last axis holds an entry's component sums followed by its cluster size.
    shape = parts, num_entries, width + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            subvectors = broadcast_codebooks.value.cut(batch["embedding"])
            for part_sums, points, indexes in zip(
                sums, subvectors, broadcast_codebooks.value.assign(subvectors)[0]
            ):
                np.add.at(part_sums, indexes, np.insert(points, width, 1, axis=1))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    partial_sums = embeddings.mapInArrow(sum_partition, "cell long, total long")
    totals = np.zeros(shape, object)
    for cell, total in (
        partial_sums.groupBy("cell").agg(F.expr("sum(total::decimal(38))")).collect()
    ):
        totals.flat[cell] = int(total)
    broadcast_codebooks.destroy()
    sums = totals[..., :width]
    cluster_sizes = totals[..., width:]
    means = np.where(
        cluster_sizes > 0, sums // np.maximum(cluster_sizes, 1), codebooks.entries
    )
    return Codebooks(means.astype(np.int64), codebooks.scale)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit one codebook per part with k-means, scanning all vectors once per round.

    Each component x is quantised to floor(``scale`` * x). Codebooks are seeded from the vectors
    with the smallest ids, with ties broken by embedding and null ids last. Each round replaces an
    entry with the floor of its cluster mean; entries with empty clusters are unchanged.

    Vectors that are null or have null or non-finite components are skipped. Rows are not
    deduplicated. Vectors are zero-padded to the largest dimension, rounded up to a multiple of
    ``parts``. With fewer vectors than ``entries`` there is one entry per vector, so empty input
    gives none. Components whose squared distances would overflow 64 bits raise an error; lower
    ``scale`` to avoid this.
    """
    if parts < 1 or scale < 1 or not 1 <= entries <= _MAX_ENTRIES:
        raise ValueError(
            f"Parts and scale must be positive, and entries 1 to {_MAX_ENTRIES}"
        )
    valid_vectors = _filter_finite(vectors.select("vec_id", "embedding"))
    max_dimension = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    empty_codebooks = Codebooks(
        np.zeros((parts, 0, math.ceil(max_dimension / parts)), np.int64), scale
    )
    seed_rows = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(
        entries
    )
    seeds = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
    codebooks = Codebooks(empty_codebooks.cut(seeds), scale)
    for _ in range(rounds if seed_rows else 0):
        codebooks = _run_kmeans_step(valid_vectors.select("embedding"), codebooks)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each vector's ``code`` (one byte per part) and squared ``error``, without a shuffle.

    Rows whose vector is null or has null or non-finite components are dropped, as are all rows if
    the codebooks are empty. All other rows are encoded regardless of id. Ties are broken by lowest
    entry index. A vector longer than the codebooks' dimension raises an error.
    """
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        indexes, errors = broadcast_codebooks.value.assign(
            broadcast_codebooks.value.cut(embeddings)
        )
        offsets = np.arange(len(embeddings) + 1) * len(indexes)
        codes = binary_array(indexes.T.astype(np.uint8).ravel(), offsets)
        return pa.StructArray.from_arrays(
            [codes, errors.sum(axis=0)], ["code", "error"]
        )

    valid_vectors = _filter_finite(vectors).filter(F.lit(codebooks.entries.size > 0))
    encoded = pack(valid_vectors, coded=encode("embedding"))
    return unpack(encoded, code=F.col("coded.code"), error=F.col("coded.error"))


def with_decoded_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``embedding`` reconstructed from each row's ``code``, or null if the code is null."""
    broadcast_codebooks = encoded.sparkSession.sparkContext.broadcast(codebooks)
    parts, _, width = codebooks.entries.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        valid_codes = codes.drop_null()
        is_valid = np.asarray(codes.is_valid())
        values = broadcast_codebooks.value.restore(
            byte_view(valid_codes)[0].reshape(len(valid_codes), parts)
        )
        decoded = list_array(values, np.arange(len(valid_codes) + 1) * parts * width)
        return decoded.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return unpack(pack(encoded, restored=decode("code")), embedding=F.col("restored"))
