"""Clean vectors for the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, *, vector: str = "embedding") -> DataFrame:
    """The rows whose vector can be compared, as array<double> in ``vector``.

    Left out are vectors that are null, empty or all zero, or that hold a null or
    non-finite component. Lengths may differ; only vectors of equal length compare.
    """
    infinite = F.lit(float("inf"))
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)) & F.exists(vector, lambda x: x != 0)
    return rows.withColumn(vector, F.col(vector).cast("array<double>")).where(sound)


def by_length(rows: pd.DataFrame, *, vector: str = "embedding") -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """(rows, matrix of their vectors) for each length of vector."""
    for _, part in rows.groupby(rows[vector].map(len)):
        yield part, np.stack(part[vector].to_numpy())


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)
