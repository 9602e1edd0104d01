"""Comparison of sensors with what others measured at the same place shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.operators.features import feature_grid
from gyrescope.sources.tables import MEASUREMENTS

_DAY = 86_400_000_000  # microseconds


def counterparts(readings: DataFrame) -> DataFrame:
    """Each reading with ``other``, the latest reading of another sensor in its 1-degree cell at most 24 hours before.

    ``readings`` has one row per reading_id, with sensor_id, obs_ts and a position.
    Equal times count as before, ties go to the greatest reading_id, and readings without a counterpart
    are left out. A task sorts two days of one cell: each reading takes part in its own day, and as a candidate in the next.
    """
    cell = ["grid_lat", "grid_lon", "_day"]
    day = F.floor(F.unix_micros("obs_ts") / _DAY)
    rows = feature_grid(readings).withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_day", day + F.col("_later"))
    rows = rows.withColumn("_own", F.struct("sensor_id", "obs_ts", *MEASUREMENTS))
    order = Window.partitionBy(*cell).orderBy("obs_ts", "reading_id")
    previous = F.lag("_own").over(order)
    changes = rows.withColumn("_change", F.when(previous["sensor_id"] != F.col("sensor_id"), previous))
    # The latest reading before the current series of readings by one sensor.
    before = F.last("_change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    same_time = Window.partitionBy(*cell, "obs_ts").orderBy("reading_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = changes.withColumn("_before", before).withColumn("_latest", F.last(F.struct("_own", "_before")).over(same_time))
    newest = F.col("_latest")["_own"]
    other = F.when(newest["sensor_id"] != F.col("sensor_id"), newest).otherwise(F.col("_latest")["_before"])
    found = latest.where("_later = 0").withColumn("other", other)
    recent = F.unix_micros("obs_ts") - F.unix_micros(F.col("other")["obs_ts"]) <= _DAY
    return found.where(recent).select(*readings.columns, "other")


def _value(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def sensor_bias(readings: DataFrame) -> DataFrame:
    """Per sensor and measurement: how far it is from its counterparts on average, and how sure that is."""
    pairs = counterparts(readings)
    differences = pairs.select("sensor_id", *[(_value(F.col(m)) - _value(F.col("other")[m])).alias(m) for m in MEASUREMENTS])
    figures = [
        F.struct(F.count(m).alias("pairs"), F.avg(m).alias("bias"), (F.stddev_samp(m) / F.sqrt(F.count(m))).alias("standard_error")).alias(m)
        for m in MEASUREMENTS
    ]
    each = F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("found")) for m in MEASUREMENTS])
    rows = differences.groupBy("sensor_id").agg(*figures).select("sensor_id", F.inline(each))
    return rows.select("sensor_id", "measurement", "found.*").where("pairs > 0")
