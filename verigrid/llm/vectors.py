"""Shared helpers for embedding operators: vector validation and matrix conversion."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero_vector(column: str = "embedding") -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(column, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


def to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a `vector` column of equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    vectors = np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
