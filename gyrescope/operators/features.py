"""Model features: 1-degree feature cells, seasonal index and the rolling current mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.functions import round_half_away, utc_date

_DAY = 86_400_000_000  # microseconds


def feature_grid(df: DataFrame, *, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``grid_lat``/``grid_lon``: coordinates rounded to whole degrees, halves away from zero."""
    return df.withColumn("grid_lat", round_half_away(lat)).withColumn("grid_lon", round_half_away(lon))


def seasonal_index(df: DataFrame, *, ts: str = "obs_ts") -> DataFrame:
    """Add ``obs_date`` (UTC date of ``ts``) and ``seasonal_index`` (month 1-12, 0 when unknown)."""
    return df.withColumn("obs_date", utc_date(ts)).withColumn(
        "seasonal_index", F.coalesce(F.month("obs_date"), F.lit(0)).cast("int")
    )


def rolling_mean(
    df: DataFrame,
    value: str,
    *,
    keys: Sequence[str] = ("grid_lat", "grid_lon"),
    date: str = "obs_date",
    days: int = 30,
    out: str = "rolling_current",
) -> DataFrame:
    """Trailing mean of ``value`` per key over ``[date - days, date]``, both ends included.

    Rows are first combined into one (sum, count) per key and day, so the
    window runs over at most one row per cell-day however hot a cell is, and
    the result joins back on (key, day). Rows with a NULL date share one frame
    per key.
    """
    keys = list(keys)
    daily = df.groupBy(*keys, date).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_cnt")
    )
    frame = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-days, 0)
    daily = daily.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(date).alias("_k_date"),
        (F.sum("_sum").over(frame) / F.sum("_cnt").over(frame)).alias(out),
    )
    cond = [df[k].eqNullSafe(daily[f"_k_{k}"]) for k in keys] + [df[date].eqNullSafe(daily["_k_date"])]
    joined = df.join(daily, on=cond, how="left")
    return joined.drop(*[f"_k_{k}" for k in keys], "_k_date")


def time_weighted_mean(
    df: DataFrame, value: str, *, keys: Sequence[str] = ("grid_lat", "grid_lon"), ts: str = "obs_ts", days: int = 30, out: str = "weighted_current"
) -> DataFrame:
    """Mean of ``value`` per key over the ``days`` before each row, weighted by how long each value was current.

    A value is current from its time until the key's next later one. Rows with equal times count as one, with
    their mean. Time before the key's first row doesn't count, and rows at that time get
    their own mean. Rows without a time get NULL and affect no others.

    A key's rows are split into periods of ``days``, and each period also gets the rows of the one before and
    the last row before that. So a task holds two periods of a key, not its whole history.
    """
    keys, span = list(keys), days * _DAY
    timed = df.select(*keys, F.unix_micros(ts).alias("_t"), value).where("_t IS NOT NULL")
    points = timed.groupBy(*keys, "_t").agg(F.avg(value).alias("_v")).withColumn("_period", F.floor(F.col("_t") / span))
    periods = points.groupBy(*keys, "_period").agg(F.max(F.struct("_t", "_v")).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rangeBetween(Window.unboundedPreceding, -2)
    opening = periods.withColumn("_open", F.last("_end").over(earlier)).where("_open IS NOT NULL").select(*keys, "_open._t", "_open._v", "_period")
    carried = points.withColumn("_period", F.col("_period") + 1).join(periods.select(*keys, "_period"), [*keys, "_period"], "left_semi")
    rows = points.withColumn("_own", F.lit(True)).unionByName(carried.unionByName(opening).withColumn("_own", F.lit(False)))

    frame = Window.partitionBy(*keys, "_period").orderBy("_t")
    step = F.lag("_v").over(frame) * (F.col("_t") - F.lag("_t").over(frame))
    areas = rows.withColumn("_step", F.coalesce(step, F.lit(0.0))).withColumn("_area", F.sum("_step").over(frame))
    before = F.last(F.struct("_t", "_v", "_area")).over(frame.rangeBetween(Window.unboundedPreceding, -span))
    found = areas.withColumns({"_before": before, "_first": F.min("_t").over(frame)}).where("_own")
    since = F.col("_t") - F.col("_first")
    skipped = F.col("_before._area") + F.col("_before._v") * (F.col("_t") - span - F.col("_before._t"))
    mean = F.when(F.col("_before").isNotNull(), (F.col("_area") - skipped) / span).when(since > 0, F.col("_area") / since).otherwise(F.col("_v"))
    found = found.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_t").alias("_k_t"), mean.alias(out))
    match = [df[k] == found[f"_k_{k}"] for k in keys] + [F.unix_micros(df[ts]) == found["_k_t"]]
    return df.join(found, match, "left").drop(*[f"_k_{k}" for k in keys], "_k_t")
