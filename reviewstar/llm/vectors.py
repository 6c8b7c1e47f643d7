"""Embedding vectors as whole numbers, so that distances and products are exact and repeatable."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors with a component of this size are left out: beyond it, sums of products don't fit 64 bits.
LARGEST = 1 << 15


def whole_vectors(rows: DataFrame, factor: int, id_col: str, vector_col: str) -> tuple[DataFrame, Column, int]:
    """The rows that hold a usable vector, its components as ``floor(factor * x)``, and their number.

    A vector is unusable if it is null or empty, if a component is null, not finite or too large, or if its
    length is not that of the vector with the smallest id.
    """
    vector = rows[vector_col]
    usable = rows.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size(vector) > 0))
    length = usable.agg(F.min(F.struct(F.col(id_col).isNull(), id_col, F.size(vector).alias("length"))).alias("first")).first()["first"]
    length = length["length"] if length else 0
    return usable.where(F.size(vector) == length), F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))), length


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, exact; fast where floating point is exact too."""
    largest = max(1, int(np.abs(a).max(initial=0))) * max(1, int(np.abs(b).max(initial=0)))
    if largest * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
