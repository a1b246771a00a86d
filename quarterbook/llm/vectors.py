"""Embedding columns as arrays and bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True where a vector has a direction: not null, not all zero, every component finite."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def vector_type(df: DataFrame, vector: str) -> str:
    """The numpy type that holds the column's components exactly."""
    return "<f4" if "float" in dict(df.dtypes)[vector] else "<f8"


def rows_of(blobs: list[bytes], kind: str) -> np.ndarray:
    """Vectors stored as bytes, as unit rows in double precision."""
    found = np.frombuffer(b"".join(blobs), kind).reshape(len(blobs), -1).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return found / np.linalg.norm(found, axis=1, keepdims=True)
