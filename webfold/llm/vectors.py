"""Valid embedding rows, as the vector jobs understand them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vectors: DataFrame) -> Column:
    """Condition on ``embedding``: the vector has a direction and the length that most have.

    False for null, empty and zero vectors, and for null or non-finite components.
    """
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    size = vectors.where(sound).groupBy(F.size("embedding").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    return sound & (F.size("embedding") == (size["size"] if size else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of one column as rows of a double-precision matrix."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit_rows(column: pd.Series) -> np.ndarray:
    """The vectors of one column scaled to length 1 (first by their largest component, against overflow)."""
    rows = matrix(column)
    if not len(rows):
        return rows
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
