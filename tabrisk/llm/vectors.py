"""Vectors of a column as rows of a matrix, and conditions on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True if a vector is not null and holds neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int, kind=np.float64) -> np.ndarray:
    """One row per vector; a shorter vector ends in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    values = np.asarray(lists.flatten())
    if (lengths == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(lists), width), kind)
    row = np.repeat(np.arange(len(lists)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; floating-point units are used where they are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T
