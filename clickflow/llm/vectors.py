"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of components in a block of vectors: 32 MiB in double precision.
_BLOCK_COMPONENTS = 1 << 22

# Distances computed from inner products have errors of up to about 1e-8, so all distance bounds allow this tolerance.
DISTANCE_TOLERANCE = 1e-6


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, is not all zeros, and has no null, NaN or infinite component."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    inf = float("inf")
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        has_no_nulls
        & (min_value > -inf)
        & (max_value < inf)
        & ((min_value != 0) | (max_value != 0)),
        F.lit(False),
    )


def rows_per_block(dimensions: Column, max_rows: int) -> Column:
    return F.greatest(
        F.least(F.lit(max_rows), F.floor(_BLOCK_COMPONENTS / dimensions)), F.lit(1)
    )


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension as the rows of a matrix, preserving their dtype."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in double precision. Rows are scaled first to avoid overflow or underflow when squaring."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
