"""Embedding vectors as whole numbers, for exact sums and products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger bounded components, of either sign, count as this much.
LARGEST = 1 << 26


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * component) of each component, as long integers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def bounded_components(vector: Column, scale: int) -> Column:
    """As `whole_components`, but integers of at most `LARGEST`, of either sign."""
    bounded = lambda c: F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(whole_components(vector, scale), lambda c: bounded(c).cast("int"))


def as_matrix(vectors: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """A row for each vector; zeros stand for the components that a shorter one lacks."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out
