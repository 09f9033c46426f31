"""Utilities for embedding columns and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(embedding: Column | str) -> Column:
    """Return a boolean column that is false if the vector is null or has a null, NaN or infinite component."""
    all_finite = F.forall(
        embedding, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix, zero-padding lists shorter than ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
