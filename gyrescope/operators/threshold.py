"""Hotspot threshold and labels.

The exact threshold is a nearest-rank quantile: the smallest observed value v
such that at least ``q`` of the rows are at most v. It is found by narrowing:
approximate quantiles bracket the wanted rank, one scan counts the rows below and
at each of them, and the next round looks inside the bracket. Only a few numbers
per round leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, col: str, q: float = 0.75, *, accuracy: int = 10_000) -> tuple[float | None, int]:
    """Nearest-rank ``q``-quantile of ``col`` and the row count; NULL values count as rows.

    Returns ``(None, 0)`` on empty input. Callers fill NULL beforehand when
    NULL should count as a value.

    Each round takes two scans: one for observed values just below, at and just
    above the wanted rank, one to count the rows below and at them. The next
    round looks between two of those values only, about three rows in
    ``accuracy``, so a second round mostly ends it. At least one distinct value
    drops out per round, so ties and infinite values end as well.
    """
    values = df.select(F.col(col).cast("double").alias("v"))
    n, known = values.agg(F.count(F.lit(1)), F.count("v")).first()
    if known == 0:
        return None, n
    rank = min(max(1, math.ceil(q * n)), known)
    window, below, inside = values.where("v IS NOT NULL"), 0, known
    while True:
        shares = [min(max((rank - below) / inside + step / accuracy, 0.0), 1.0) for step in (-1.5, 0, 1.5)]
        marks = sorted(set(window.agg(F.percentile_approx("v", shares, accuracy)).first()[0]))
        counts = window.agg(
            *[F.count(F.when(F.col("v") < F.lit(m), 1)) for m in marks], *[F.count(F.when(F.col("v") == F.lit(m), 1)) for m in marks]
        ).first()
        low, start, end = None, below, below + inside
        for mark, less, equal in zip(marks, counts, counts[len(marks) :]):
            if below + less < rank <= below + less + equal:
                return float(mark), n
            if rank <= below + less:
                window, end = window.where(F.col("v") < F.lit(mark)), below + less
                break
            low, start = mark, below + less + equal
        if low is not None:
            window = window.where(F.col("v") > F.lit(low))
        below, inside = start, end - start


def approx_quantile(df: DataFrame, col: str, q: float = 0.75, accuracy: int = 100) -> DataFrame:
    """One-row DataFrame: an observed value within ``1/accuracy`` rank error, and the row count."""
    return df.agg(
        F.percentile_approx(F.col(col), F.lit(q), F.lit(accuracy)).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("rows"),
    )


def hotspot_flag(concentration: str | Column, threshold: float | None) -> Column:
    """1 when concentration is strictly above the threshold, else 0."""
    c = F.col(concentration) if isinstance(concentration, str) else concentration
    if threshold is None:
        return F.lit(0)
    return F.when(c > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))


def label_hotspots(
    df: DataFrame, threshold: float | None, *, value: str = "concentration", out: str = "hotspot"
) -> DataFrame:
    """Add the binary hotspot label against a precomputed threshold."""
    return df.withColumn(out, hotspot_flag(value, threshold))
