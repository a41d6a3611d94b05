"""Shared vector utilities for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flatten_lists


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. Never null."""
    min_value = F.array_min(column)
    max_value = F.array_max(column)
    has_no_nulls = F.size(F.array_compact(column)) == F.size(column)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return F.coalesce(
        has_no_nulls & is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
