"""Cleaning: zero fill of numeric columns and latest-delivery deduplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gyrescope.functions import fill_zero


def fill_nulls(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """NULL and NaN become 0 in every numeric column except ``exclude``.

    Integer columns get 0, floating columns 0.0; timestamps, dates and strings
    keep their NULLs. Idempotent.
    """
    skip = set(exclude)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in skip:
            cols.append(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(fill_zero(c).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def latest_per_key(df: DataFrame, key: str, order: str, *, copies: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, and in ``copies`` the number of rows with that key.

    Rows equal in key and order must be identical copies. One shuffle and one sort serve both. It suits keys with few rows each.
    """
    rows = Window.partitionBy(key)
    ranked = df.select("*", F.count(F.lit(1)).over(rows).alias(copies), F.row_number().over(rows.orderBy(F.col(order).desc())).alias("_place"))
    return ranked.where("_place = 1").drop("_place")
