"""Embedding vectors as whole numbers, whose products are exact in any order of summation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components are cut off here, so that products of vectors of up to 512 components fit into a long.
LARGEST = 1 << 24


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; beyond :data:`LARGEST` cut off there."""
    scaled = lambda x: F.floor(x.cast("double") * scale)
    return F.transform(vector, lambda x: F.least(F.greatest(scaled(x), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors of a list column as rows of a matrix, filled up with zeros to ``width`` or to the longest."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    width = width or int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out
