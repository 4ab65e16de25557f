"""Vectors as whole numbers, and their passage between Spark and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vector: str, scale: int, shift: int = 0) -> Column:
    """floor(scale * c) + shift of every component c."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def is_finite(vector: str) -> Column:
    """Whether a vector has components, none of them NULL, NaN or infinite."""
    real = lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, real), F.lit(False))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors are finite and as long as that of the smallest ``vec_id``; no rows if there are none."""
    finite = rows.where(is_finite(vector))
    first = finite.select("vec_id", F.size(vector).alias("length")).orderBy(F.col("vec_id").asc_nulls_last(), "length").limit(1).collect()
    return finite.where(F.size(vector) == (first[0]["length"] if first else 0))


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_lists(matrix: np.ndarray, element: pa.DataType) -> pa.ListArray:
    """One array per row of the matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel(), element))
