"""Validation, normalisation and conversion of embedding columns that may hold invalid vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    hypot,
    lit,
    size,
    transform,
    try_divide,
    when,
)


def valid_vector_or_null(vector_col: str) -> Column:
    """Return the vector, or null if it is null, all zero, or has a null or non-finite component."""
    vector = col(vector_col)
    # Spark orders NaN above infinity, so min and max detect every invalid case except null elements.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return when((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, vector)


def normalise_vector(vector_col: str) -> Column:
    """L2-normalise the vector in double precision. A zero vector yields null components."""

    def divide_by_norm(norm: Column) -> Column:
        return transform(vector_col, lambda component: try_divide(component, norm))

    return aggregate(vector_col, lit(0.0), hypot, divide_by_norm)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def l2_norms(rows: np.ndarray) -> np.ndarray:
    """Compute L2 norms along the last axis, rescaling to avoid overflow and underflow."""
    scale = np.ldexp(0.5, np.frexp(np.abs(rows).max(axis=-1))[1])
    return scale * np.sqrt(np.square(rows / scale[..., None]).sum(axis=-1))


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = l2_norms(rows)[..., None]
    return rows / np.where(norms > 0, norms, 1)


def group_indices_by_length(vectors: pa.Array) -> list[np.ndarray]:
    """Return one array of row indices per distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
