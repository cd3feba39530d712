"""Vector checks and similarity formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_DIM = 384


def usable(vec: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Non-NULL with exactly ``dim`` elements."""
    return vec.isNotNull() & (F.size(vec) == dim)


def norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_nonzero(vec: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Usable and of non-zero norm (needed for cosine)."""
    return usable(vec, dim) & (norm(vec) > 0)


def similarity_from_distance(d: Column) -> Column:
    """``1 - d/2``: 1 for identical unit vectors, 0 for opposite ones."""
    return F.lit(1.0) - d / 2
