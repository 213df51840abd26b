"""Reading embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Scaled components stay within this, so that squared distances of 64 of them fit a long.
LARGEST = 1 << 27


def finite(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(whole, F.lit(False))


def scaled_vectors(table: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, each component times ``scale`` rounded down; unusable vectors are left out.

    Components beyond ``LARGEST`` after scaling count as that.
    """
    vector = F.col(column).cast("array<double>")
    whole = F.transform(vector, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v * scale))).cast("int"))
    return table.where(finite(vector)).select(F.col("vec_id").cast("long"), whole.alias("x"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims).astype(np.int64)
