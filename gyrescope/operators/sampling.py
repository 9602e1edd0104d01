"""Repeatable sampling keyed by row identity, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def seeded_uniform(seed: int, key: str | Column) -> Column:
    """A value in [0, 1) determined only by ``seed`` and ``key``."""
    h = F.xxhash64(F.lit(int(seed)), key if isinstance(key, Column) else F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def sample_per_group(
    df: DataFrame, *, key: str, group: str, fraction: float = 0.1, cap: int = 2000, seed: int = 42
) -> DataFrame:
    """Bernoulli sample by a seeded hash of ``key``; at most ``cap`` rows per group.

    When a group keeps more than ``cap`` rows, the ones with the smallest
    second seeded hash remain. The per-group limit is a window that Spark
    trims map-side before the shuffle, so no task receives more than ``cap``
    rows per group from each input partition.
    """
    kept = df.where(seeded_uniform(seed, key) < F.lit(float(fraction)))
    order = Window.partitionBy(group).orderBy(seeded_uniform(seed + 1, key), F.col(key))
    return kept.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= cap).drop("_r")
