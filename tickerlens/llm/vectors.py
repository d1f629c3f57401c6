"""Embedding columns as numpy matrices, and which embeddings can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(embedding: str) -> Column:
    """True where a vector is not null, not empty, and has only finite components."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & whole, F.lit(False))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column of equally long rows without nulls as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
