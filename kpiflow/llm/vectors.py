"""Helpers for tables of vectors: which rows are usable, and packing rows into matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors that aren't null and hold only finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Rows of a vector column as a double matrix; shorter rows are padded with zeros."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def unpack(data: bytes, width: int, kind: str = "f8") -> np.ndarray:
    """The matrix of `width` columns that was stored row by row."""
    return np.frombuffer(data, dtype=kind).reshape(-1, width) if width else np.zeros((0, 0))
