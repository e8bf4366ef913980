"""Vectors as whole numbers, so that distances, means and products are exact and equal on every machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest_component(dims: int) -> int:
    """Whole numbers up to this size keep hundredfold products and fourfold squared distances of ``dims`` components within 64 bits."""
    return math.isqrt((2**63 - 1) // (100 * dims))


def usable(vector: Column, dims: int, scale: int) -> Column:
    """True for vectors of ``dims`` components that are all finite and, once scaled, no larger than :func:`largest_component`."""
    limit = largest_component(dims) / scale
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))), F.lit(False))


def select_usable(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int, **more: Column) -> DataFrame:
    """The usable rows as (vec_id, vector) and the columns ``more``."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *(c.alias(name) for name, c in more.items()))
    return rows.where(usable(F.col("vector"), dims, scale))


def whole_numbers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component x, one row per vector."""
    return np.floor(pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dims) * scale).astype(np.int64)
