"""Helpers for validating embeddings and converting them to normalised matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector() -> Column:
    """Return a predicate for rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count valid vectors per dimension, in ascending order of dimension."""
    return dict(
        sorted(
            vectors.filter(is_valid_vector())
            .groupBy(F.size("embedding"))
            .count()
            .collect()
        )
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to float64 unit rows, whose dot products are cosine similarities."""
    values = np.asarray(pc.list_flatten(embeddings), np.float64)
    return normalise_rows(values.reshape(len(embeddings), -1))
