"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), for multi-index hashing."""

import math
from dataclasses import dataclass

import numpy as np

from leadloom.llm.vectors import normalise_rows

# Number of leading bits used for Hamming distances, regardless of code length.
HEAD_BITS = 256

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
# Centring balances the bits, but a centre close to the unit sphere separates near neighbours.
_MAX_CENTRE_NORM = 0.6


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimises the binary quantisation error of centred points.

    Starts from a random rotation, then alternates between assigning the nearest hypercube vertices
    and solving the orthogonal Procrustes problem. Few points end up near a bit's hyperplane.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise towards the current rotation to stabilise directions the points do not span.
        u, _, vt = np.linalg.svd(points.T @ vertices + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _pack_substrings(bits: np.ndarray, n_tables: int, width: int) -> np.ndarray:
    weights = 1 << np.arange(width)
    return bits[:, : n_tables * width].reshape(len(bits), n_tables, width) @ weights


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes that start with ``tables`` substrings of ``width`` bits.

    Similar vectors are expected to match on at least one substring and to differ in at most
    ``radius`` of the first ``HEAD_BITS`` bits. Every code has at least ``HEAD_BITS`` bits.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    width: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes."""
        return np.packbits((vectors - self.centre) @ self.planes > 0, axis=1)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's key per hash table. Truncated codes give only their complete keys."""
        bits = np.unpackbits(codes, axis=1)
        return _pack_substrings(
            bits, min(self.tables, bits.shape[1] // max(self.width, 1)), self.width
        )

    def are_near(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of code prefixes within Hamming distance ``radius``."""
        prefixes = (
            x[:, : HEAD_BITS // 8].copy().view(np.uint64).T
            for x in (codes, other_codes)
        )
        distances = np.zeros((len(codes), len(other_codes)), np.uint16)
        for words, other_words in zip(*prefixes):
            distances += np.bitwise_count(words[:, None] ^ other_words)
        return distances <= self.radius


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector roughly towards another, to similarity ``cosine`` with the input."""
    if vectors.shape[1] == 1:
        return vectors
    tangents = rng.permutation(vectors) + normalise_rows(rng.normal(size=vectors.shape))
    tangents -= vectors * (tangents * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalise_rows(tangents)


def fit_quantiser(
    vectors: np.ndarray, cosine: float, recall: float, width: int, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on sampled unit vectors, with enough tables for ``recall`` at ``cosine``.

    Recall is higher for more similar pairs. Each rotation of the leading principal components
    gives up to 64 bits. Recall is measured on synthetic neighbours of a held-out half of the
    sample, because training vectors lie far from the hyperplanes and would inflate the estimate.
    If substrings of ``width`` bits cannot reach the target recall, the width is reduced. In the
    worst case it falls to zero, which compares all pairs.
    """
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(_MAX_CENTRE_NORM, np.linalg.norm(centre))
    centred = vectors[::2] - centre
    held_out = vectors[1::2] if len(vectors) > 1 else vectors
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]

    # Learn twice as many bits as random hyperplanes through the origin would need.
    collision_prob = (1 - math.acos(cosine) / math.pi) ** width
    n_bits = 2 * width * math.ceil(-math.log(1 - recall) / collision_prob)
    rotations = range(math.ceil(max(n_bits, HEAD_BITS) / axes.shape[1]))
    planes = np.hstack([axes @ learn_rotation(centred @ axes, rng) for _ in rotations])

    anchors = held_out[rng.integers(len(held_out), size=4096)]
    pair_bits = [
        (x - centre) @ planes > 0
        for x in (anchors, _rotate_to_cosine(anchors, cosine, rng))
    ]
    flipped = pair_bits[0] != pair_bits[1]
    for width in range(width, 0, -1):
        collisions = _pack_substrings(flipped, planes.shape[1] // width, width) == 0
        meets_recall = (
            np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= recall
        )
        if meets_recall.any():
            n_tables = int(meets_recall.argmax()) + 1
            radius = int(flipped[:, :HEAD_BITS].sum(axis=1).max())
            used_planes = planes[:, : max(n_tables * width, HEAD_BITS)]
            return Quantiser(centre, used_planes, n_tables, width, radius)
    return Quantiser(centre, planes[:, :HEAD_BITS], 1, 0, HEAD_BITS)
